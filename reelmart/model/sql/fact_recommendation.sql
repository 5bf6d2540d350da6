-- The recommendation fact.
SELECT user_sk, movie_sk, date_sk, predictedrating AS predicted_rating, tstamp AS recommendation_timestamp
FROM ${keyed_events} WHERE event = 'recommendation'
