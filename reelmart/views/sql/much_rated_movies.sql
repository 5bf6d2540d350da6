-- Titles with more than fifty rating rows.
SELECT *, round(avg_rating * 100) / 100 + 0 AS avg_rating_round
FROM (
    SELECT title, count() AS total_ratings, mean(rating) AS avg_rating
    FROM raw_movies JOIN ${all_ratings} USING (movieid) GROUP BY ALL
)
WHERE total_ratings > 50
ORDER BY total_ratings DESC
