-- Monthly precision, mean reciprocal rank and NDCG of the served slates.
WITH entries AS (
    SELECT userid, tstamp, movieid,
           row_number() OVER (PARTITION BY userid, tstamp ORDER BY max(predictedrating) DESC, movieid) AS place
    FROM raw_user_recommendation_history
    WHERE userid IS NOT NULL AND movieid IS NOT NULL AND tstamp IS NOT NULL AND isfinite(predictedrating)
    GROUP BY 1, 2, 3
), slates AS (
    SELECT tstamp, count() AS movies, list(place) FILTER (is_hit) AS hits
    FROM (
        SELECT *, EXISTS (
            FROM ${valid_ratings} AS liked
            WHERE liked.userid = entries.userid AND liked.movieid = entries.movieid AND rating >= 4
              AND liked.tstamp > entries.tstamp AND liked.tstamp <= entries.tstamp + INTERVAL 720 HOURS
        ) AS is_hit
        FROM entries
    )
    GROUP BY userid, tstamp
)
SELECT year(tstamp) AS year, month(tstamp) AS month, count() AS slates, count(hits) AS slates_with_hit,
       mean(coalesce(len(hits), 0) / movies) AS mean_precision, mean(1 / list_min(hits)) AS mrr,
       mean(list_sum([1 / log2(p + 1) FOR p IN hits]) / list_sum([1 / log2(p + 2) FOR p IN range(len(hits))])) AS ndcg
FROM slates GROUP BY 1, 2
