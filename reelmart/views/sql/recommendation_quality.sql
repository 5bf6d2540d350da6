-- The four error metrics at four decimals.
SELECT round(COLUMNS(* EXCLUDE (total_observations)) * 10000) / 10000 + 0, total_observations
FROM (
    SELECT mean(abs(miss)) AS mae_global, sqrt(mean(miss * miss)) AS rmse_global, mean(miss) AS bias_global,
           mean((abs(miss) <= 0.5)::DOUBLE) AS accuracy_rate, count() AS total_observations
    FROM ${scorable_beliefs} LEFT JOIN raw_movies USING (movieid)
)
