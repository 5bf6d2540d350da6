-- The error metrics for every way of splitting by study month, source list and certainty.
SELECT if(grouping(month_idx) = 1, 'all', coalesce(month_idx::VARCHAR, 'unknown')) AS study_month,
       if(grouping(src) = 1, 'all', coalesce(src::VARCHAR, 'unknown')) AS source_list,
       if(grouping(usercertainty) = 1, 'all', coalesce(usercertainty::VARCHAR, 'unknown')) AS certainty,
       count() AS observations, mean(abs(miss)) AS mae, sqrt(mean(miss * miss)) AS rmse,
       mean(miss) AS bias, mean((abs(miss) <= 0.5)::DOUBLE) AS accuracy_rate
FROM ${scorable_beliefs}
GROUP BY CUBE (month_idx, src, usercertainty) HAVING observations > 0
