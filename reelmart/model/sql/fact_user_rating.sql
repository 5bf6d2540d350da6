-- The rating fact.
SELECT user_sk, movie_sk, date_sk, rating, tstamp AS rating_timestamp, rating_source
FROM ${keyed_events} WHERE event = 'rating'
