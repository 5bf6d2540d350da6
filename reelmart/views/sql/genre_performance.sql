-- Rating figures per stripped genre name.
WITH pieces AS (SELECT movie_sk, movieid, unnest(string_split(genres, '|')) AS piece FROM ${dim_movie})
SELECT regexp_replace(piece, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS genre, mean(rating) AS avg_rating,
       count() AS total_ratings, count(DISTINCT movie_sk) AS total_movies
FROM pieces JOIN ${all_ratings} USING (movieid)
GROUP BY ALL
