-- Mean absolute error per movie key.
SELECT movie_sk, round(mean(abs(miss)) * 10000) / 10000 AS mae_movie, count() AS total_predictions
FROM ${scorable_beliefs} LEFT JOIN ${dim_movie} USING (movieid)
GROUP BY ALL
