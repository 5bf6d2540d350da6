-- What became of each first expectation of an unseen movie, by expected rating.
WITH cases AS (
    SELECT userid, movieid, tstamp AS stated_at, userpredictrating AS expected_rating
    FROM raw_belief_data
    WHERE isseen = 0 AND userid NOTNULL AND movieid NOTNULL AND tstamp NOTNULL AND userpredictrating BETWEEN 0.5 AND 5
    QUALIFY row_number() OVER (PARTITION BY userid, movieid ORDER BY tstamp, userpredictrating DESC) = 1
), viewings AS (
    SELECT userid, movieid, tstamp FROM ${valid_ratings}
    UNION ALL SELECT userid, movieid, tstamp FROM raw_belief_data WHERE isseen = 1
), watched AS (
    SELECT *, (
        SELECT min(tstamp) FROM viewings v WHERE v.userid = c.userid AND v.movieid = c.movieid AND tstamp > stated_at
    ) AS watched_at
    FROM cases c
), followed AS (
    SELECT expected_rating, watched_at NOTNULL AS is_watched, EXISTS (
        FROM raw_user_recommendation_history r
        WHERE r.userid = w.userid AND r.movieid = w.movieid
          AND tstamp > stated_at AND coalesce(tstamp < watched_at, true)
    ) AS is_served
    FROM watched w
)
SELECT expected_rating, count() AS cases, count() FILTER (is_served) AS recommended,
       count() FILTER (is_watched AND is_served) AS watched_recommended,
       count() FILTER (is_watched AND NOT is_served) AS watched_unprompted,
       count() FILTER (NOT is_watched AND NOT is_served) AS untouched, mean(is_watched::DOUBLE) AS watch_rate
FROM followed GROUP BY expected_rating
