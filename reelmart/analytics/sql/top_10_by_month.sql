-- The chart of each month, computed afresh from all rows up to its end.
WITH counted AS (
    SELECT title, rating, date_trunc('month', tstamp) AS rated
    FROM ${all_ratings} JOIN raw_movies USING (movieid) WHERE tstamp IS NOT NULL
)
SELECT year(chart) AS year, month(chart) AS month,
       row_number() OVER (PARTITION BY chart ORDER BY mean(rating) DESC NULLS LAST, title NULLS FIRST) AS place,
       title, mean(rating) AS avg_rating, count() AS total_ratings
FROM (SELECT DISTINCT rated AS chart FROM counted) JOIN counted ON rated <= chart
GROUP BY chart, title HAVING total_ratings > 50 QUALIFY place <= 10
