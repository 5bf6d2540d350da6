-- User, movie and time of every row of the four user feeds.
SELECT 'raw_user_rating_history' AS feed, userid, movieid, tstamp FROM raw_user_rating_history
UNION ALL SELECT 'raw_user_additional_rating', userid, movieid, tstamp FROM raw_user_additional_rating
UNION ALL SELECT 'raw_belief_data', userid, movieid, tstamp FROM raw_belief_data
UNION ALL SELECT 'raw_user_recommendation_history', userid, movieid, tstamp FROM raw_user_recommendation_history
