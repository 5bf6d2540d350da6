-- The shift of the half-star histogram of served predictions from each month to the next.
WITH served AS (
    SELECT date_trunc('month', tstamp) AS first_day, predictedrating
    FROM raw_user_recommendation_history WHERE tstamp IS NOT NULL AND predictedrating BETWEEN 0.5 AND 5
), shares AS (
    SELECT first_day, floor(2 * predictedrating) AS bucket,
           count() / sum(count()) OVER (PARTITION BY first_day) AS share
    FROM served GROUP BY 1, 2
), shifts AS (
    SELECT first_day, sum(abs(coalesce(share, 0) - coalesce(earlier, 0))) / 2 AS drift
    FROM shares
    FULL JOIN (SELECT first_day + INTERVAL 1 MONTH AS first_day, bucket, share AS earlier FROM shares)
        USING (first_day, bucket)
    GROUP BY 1 HAVING count(earlier) > 0
)
SELECT year(first_day) AS year, month(first_day) AS month, count() AS predictions,
       mean(predictedrating) AS avg_prediction, drift
FROM served LEFT JOIN shifts USING (first_day)
GROUP BY ALL
