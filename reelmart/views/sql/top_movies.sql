-- The ten best-rated of the much rated titles.
SELECT title, avg_rating, avg_rating_round, total_ratings
FROM ${much_rated_movies}
ORDER BY avg_rating DESC NULLS LAST, title NULLS FIRST
LIMIT 10
