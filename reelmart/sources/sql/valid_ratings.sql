-- Ratings on the scale that have a user, a movie and a time.
SELECT userid, movieid, rating, tstamp
FROM ${on_scale_ratings}
WHERE userid IS NOT NULL AND movieid IS NOT NULL AND tstamp IS NOT NULL
