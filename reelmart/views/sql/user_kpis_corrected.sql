-- Per-user KPIs with each rating counted once.
WITH movies AS ${dim_movie},
seen AS (
    SELECT userid, count(DISTINCT movie_sk) AS movies_seen
    FROM raw_belief_data JOIN movies USING (movieid) WHERE isseen = 1 GROUP BY userid
)
SELECT user_sk, count(rating) AS total_ratings, mean(rating) AS avg_rating,
       round(avg_rating * 100) / 100 + 0 AS avg_rating_round,
       CASE WHEN total_ratings > 1 THEN sqrt(sum(pow(rating - user_mean, 2)) / (total_ratings - 1)) END AS std_rating,
       min(tstamp) AS first_activity, max(tstamp) AS last_activity,
       count(DISTINCT movie_sk) AS total_movies_rated, coalesce(max(movies_seen), 0) AS total_movies_seen
FROM ${dim_user}
LEFT JOIN (
    SELECT *, mean(rating) OVER (PARTITION BY userid) AS user_mean FROM ${all_ratings} LEFT JOIN movies USING (movieid)
) USING (userid)
LEFT JOIN seen USING (userid)
GROUP BY user_sk
