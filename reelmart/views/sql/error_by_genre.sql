-- Mean absolute error per genre name as written.
WITH pieces AS (SELECT movieid, unnest(string_split(ifnull(genres, ''), '|')) AS genre FROM raw_movies)
SELECT genre, round(mean(abs(miss)) * 10000) / 10000 AS mae_genre, count() AS total_predictions
FROM pieces JOIN ${scorable_beliefs} USING (movieid)
GROUP BY ALL
ORDER BY 2 DESC, 1
