-- Each verdict of a user on a movie against their previous rating of it, by occasion and time in between.
WITH verdicts AS (
    SELECT 'rating' AS occasion, userid, movieid, tstamp, rating FROM ${valid_ratings}
    UNION
    SELECT 'study', userid, movieid, tstamp, userelicitratin
    FROM raw_belief_data WHERE isseen = 1 AND userelicitratin BETWEEN 0.5 AND 5 AND tstamp NOTNULL
), earlier AS (
    SELECT userid, movieid, tstamp AS rated_at, max(rating) AS previous FROM ${valid_ratings} GROUP BY ALL
), compared AS (
    SELECT occasion, tstamp::DATE - rated_at::DATE AS days, previous - rating AS miss
    FROM verdicts AS v ASOF JOIN earlier AS e ON v.userid = e.userid AND v.movieid = e.movieid AND tstamp > rated_at
)
SELECT occasion, if(days = 0, 0, 10 ** (length(days::TEXT) - 1))::BIGINT AS days_band, count() AS observations,
       mean(abs(miss)) AS mae, sqrt(mean(miss * miss)) AS rmse, mean(miss) AS bias,
       mean((abs(miss) <= 0.5)::DOUBLE) AS accuracy_rate
FROM compared GROUP BY ALL
