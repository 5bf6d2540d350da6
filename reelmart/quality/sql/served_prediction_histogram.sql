-- Served predictions at one decimal with their frequencies.
SELECT round(predictedrating * 10) / 10 + 0 AS predicted_rating, count() AS qtd
FROM raw_user_recommendation_history LEFT JOIN raw_movies USING (movieid)
GROUP BY ALL ORDER BY 1 NULLS FIRST
