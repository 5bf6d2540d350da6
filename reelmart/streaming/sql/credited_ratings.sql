-- Each distinct valid rating with the last recommendation strictly before it.
WITH served AS (
    SELECT userid, movieid, tstamp AS recommended_at,
           max(predictedrating) FILTER (isfinite(predictedrating)) AS predictedrating
    FROM raw_user_recommendation_history GROUP BY ALL
)
SELECT rated.userid, rated.movieid, tstamp AS rated_at, rating, recommended_at, predictedrating
FROM (SELECT DISTINCT * FROM ${valid_ratings}) AS rated
LEFT JOIN served ON served.userid = rated.userid AND served.movieid = rated.movieid AND recommended_at < tstamp
QUALIFY row_number() OVER (PARTITION BY rated.userid, rated.movieid, tstamp, rating ORDER BY recommended_at DESC) = 1
