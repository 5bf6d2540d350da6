-- The top-ten chart with its places.
SELECT rank() OVER (ORDER BY avg_rating DESC NULLS LAST, title NULLS FIRST) AS place, * FROM ${top_movies} ORDER BY 1
