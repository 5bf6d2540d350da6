-- Recommendations per day and verdict.
WITH judged AS (
    SELECT tstamp, CASE WHEN userid IS NULL THEN 'null_user'
                        WHEN NOT EXISTS (FROM raw_movies WHERE raw_movies.movieid = served.movieid) THEN 'unknown_movie'
                        WHEN tstamp IS NULL THEN 'null_time'
                        WHEN predictedrating IS NULL THEN 'null_prediction'
                        WHEN predictedrating NOT BETWEEN 0.5 AND 5 THEN 'out_of_range'
                        WHEN row_number() OVER copies > 1 THEN 'repeated_grain'
                        ELSE 'clean'
                   END AS verdict
    FROM raw_user_recommendation_history AS served
    WINDOW copies AS (PARTITION BY userid, movieid, tstamp, predictedrating BETWEEN 0.5 AND 5)
)
SELECT tstamp::DATE AS full_date, verdict, count() AS qtd FROM judged GROUP BY ALL
