-- The twenty most frequent pairs of user and system prediction at one decimal.
SELECT round(userpredictrating * 10) / 10 + 0 AS user_prediction,
       round(systempredictrating * 10) / 10 + 0 AS system_prediction, count() AS qtd
FROM raw_belief_data LEFT JOIN raw_movies USING (movieid)
GROUP BY ALL ORDER BY 3 DESC, 1 NULLS FIRST, 2 NULLS FIRST LIMIT 20
