-- The ten best-rated of the much rated movies of each genre.
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY mean(rating) DESC, movieid) AS place, movieid,
       mean(rating) AS avg_rating, count() AS total_ratings
FROM ${on_scale_ratings} JOIN ${movie_genres} USING (movieid)
GROUP BY genre, movieid HAVING total_ratings > 50 QUALIFY place <= 10
