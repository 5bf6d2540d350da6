-- The error metrics by the number of ratings that the movie had before the belief.
WITH evidenced AS (
    SELECT movieid, miss,
           (SELECT count() FROM ${on_scale_ratings} AS earlier
            WHERE earlier.movieid = belief.movieid AND earlier.tstamp < belief.tstamp) AS n
    FROM ${scorable_beliefs} AS belief WHERE movieid IS NOT NULL AND tstamp IS NOT NULL
)
SELECT (CASE WHEN n > 0 THEN 10 ** floor(log10(n)) ELSE 0 END)::BIGINT AS band, count() AS observations,
       count(DISTINCT movieid) AS movies, mean(abs(miss)) AS mae, sqrt(mean(miss * miss)) AS rmse,
       mean(miss) AS bias, mean((abs(miss) <= 0.5)::DOUBLE) AS accuracy_rate
FROM evidenced GROUP BY 1
