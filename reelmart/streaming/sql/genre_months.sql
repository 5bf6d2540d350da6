-- Rating volume and mean per genre and month.
SELECT genre, year(tstamp) AS year, month(tstamp) AS month, count() AS total_ratings, mean(rating) AS avg_rating
FROM ${on_scale_ratings} JOIN ${movie_genres} USING (movieid)
WHERE tstamp IS NOT NULL
GROUP BY ALL
