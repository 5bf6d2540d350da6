-- Ratings below 0 or above 5 with their frequencies.
SELECT rating, count() AS qtd
FROM ${all_ratings} LEFT JOIN raw_movies USING (movieid)
WHERE rating NOT BETWEEN 0 AND 5 AND NOT isnan(rating)
GROUP BY ALL ORDER BY ALL
