-- Each recommendation with each rating of it that follows within thirty days.
SELECT DISTINCT userid, movieid, served.tstamp AS recommended_at, rated.tstamp AS rated_at, rating
FROM raw_user_recommendation_history AS served JOIN ${valid_ratings} AS rated USING (userid, movieid)
WHERE rated.tstamp > served.tstamp AND rated.tstamp <= served.tstamp + INTERVAL 720 HOURS
