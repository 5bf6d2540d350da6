-- The user's and the system's error against the first rating after the belief.
WITH judged AS (
    SELECT *, (SELECT first(rating ORDER BY later.tstamp, rating DESC) FROM ${valid_ratings} AS later
               WHERE later.userid = belief.userid AND later.movieid = belief.movieid
                 AND later.tstamp > belief.tstamp) AS outcome
    FROM ${scorable_beliefs} AS belief
    WHERE isseen = 0 AND userid IS NOT NULL AND movieid IS NOT NULL AND tstamp IS NOT NULL
)
SELECT usercertainty, count() AS beliefs, count(outcome) AS outcomes,
       mean(abs(userpredictrating - outcome)) AS user_mae, mean(userpredictrating - outcome) AS user_bias,
       mean(abs(systempredictrating - outcome)) AS system_mae, mean(systempredictrating - outcome) AS system_bias
FROM judged GROUP BY ALL
