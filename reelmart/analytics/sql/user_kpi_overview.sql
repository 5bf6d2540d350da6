-- User KPIs by the order of magnitude of each user's number of ratings.
WITH seen AS (SELECT userid, count(DISTINCT movieid) AS movies FROM raw_belief_data WHERE isseen = 1 GROUP BY ALL),
people AS (
    SELECT userid, count(rating) AS n, mean(rating) AS own_mean, coalesce(max(movies), 0) AS movies_seen
    FROM ${dim_user} LEFT JOIN ${on_scale_ratings} USING (userid) LEFT JOIN seen USING (userid)
    WHERE userid IS NOT NULL GROUP BY userid
)
SELECT (CASE WHEN n > 0 THEN 10 ** floor(log10(n)) ELSE 0 END)::BIGINT AS band, count() AS users,
       sum(n)::BIGINT AS total_ratings, median(n) AS median_ratings, mean(own_mean) AS avg_user_rating,
       mean(movies_seen) AS avg_movies_seen
FROM people GROUP BY 1
