-- Rating and recommendation facts per month.
SELECT CASE WHEN contains(feed, 'rating') THEN 'fact_user_rating' ELSE 'fact_recommendation' END AS fact_name,
       year(tstamp) AS year, month(tstamp) AS month, count() AS total_rows
FROM ${user_rows} LEFT JOIN raw_movies USING (movieid)
WHERE tstamp IS NOT NULL AND feed <> 'raw_belief_data'
GROUP BY ALL ORDER BY year, month, fact_name
