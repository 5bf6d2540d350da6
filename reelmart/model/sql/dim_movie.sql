-- Every catalogue row, numbered.
SELECT row_number() OVER in_order AS movie_sk, *
FROM raw_movies
WINDOW in_order AS (ORDER BY movieid NULLS FIRST, title NULLS FIRST, genres NULLS FIRST)
