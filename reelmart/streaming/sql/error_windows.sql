-- The error metrics of every seven-day window.
SELECT tstamp::DATE - age AS window_start, count() AS observations, mean(abs(miss)) AS mae,
       sqrt(mean(miss * miss)) AS rmse, mean(miss) AS bias, mean((abs(miss) <= 0.5)::DOUBLE) AS accuracy_rate
FROM (SELECT *, unnest(range(7))::INTEGER AS age FROM ${scorable_beliefs} WHERE tstamp IS NOT NULL)
GROUP BY ALL
