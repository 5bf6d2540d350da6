-- The least-squares line through the earlier beliefs, and the error with and without it.
WITH usable AS (
    SELECT if(tstamp < '2024-07-01', 'train', 'holdout') AS split, systempredictrating AS x, userpredictrating AS y
    FROM ${finite_beliefs} WHERE userid IS NOT NULL AND movieid IS NOT NULL AND tstamp IS NOT NULL
), corrected AS (
    SELECT *,
           (SELECT if(count(DISTINCT x) > 1, regr_intercept(y, x), 0) FROM usable WHERE split = 'train') AS intercept,
           (SELECT if(count(DISTINCT x) > 1, regr_slope(y, x), 1) FROM usable WHERE split = 'train') AS slope
    FROM usable
)
SELECT split, count() AS observations, intercept, slope,
       mean(abs(x - y)) AS mae_before, sqrt(mean((x - y) ** 2)) AS rmse_before,
       mean(abs(z - y)) AS mae_after, sqrt(mean((z - y) ** 2)) AS rmse_after
FROM (SELECT *, least(greatest(intercept + slope * x, 0.5), 5) AS z FROM corrected)
GROUP BY ALL
