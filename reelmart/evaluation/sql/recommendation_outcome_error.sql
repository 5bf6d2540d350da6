-- The monthly error of the last prediction served before each rating.
WITH matched AS (
    SELECT rated.tstamp, first(predictedrating ORDER BY served.tstamp DESC, predictedrating DESC) - rating AS miss
    FROM (SELECT DISTINCT * FROM ${valid_ratings}) AS rated
    JOIN raw_user_recommendation_history AS served USING (userid, movieid)
    WHERE served.tstamp < rated.tstamp AND isfinite(predictedrating)
    GROUP BY userid, movieid, rated.tstamp, rating
)
SELECT year(tstamp) AS year, month(tstamp) AS month, count() AS observations, mean(abs(miss)) AS mae,
       sqrt(mean(miss * miss)) AS rmse, mean(miss) AS bias, mean((abs(miss) <= 0.5)::DOUBLE) AS accuracy_rate
FROM matched GROUP BY ALL
