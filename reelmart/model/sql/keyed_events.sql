-- The rows of the four user feeds side by side, each with its three keys.
SELECT *
FROM (
    SELECT 'rating' AS event, * FROM ${all_ratings}
    UNION ALL BY NAME SELECT 'belief' AS event, * FROM raw_belief_data
    UNION ALL BY NAME SELECT 'recommendation' AS event, * FROM raw_user_recommendation_history
)
LEFT JOIN ${dim_user} USING (userid)
LEFT JOIN ${dim_movie} USING (movieid)
LEFT JOIN ${dim_date} ON full_date = tstamp::DATE
