-- Monthly counts of recommendations that were rated before, or within thirty days after.
WITH judged AS (
    SELECT served.tstamp, coalesce(bool_or(rated.tstamp <= served.tstamp), false) AS was_rated,
           min(epoch_us(rated.tstamp) - epoch_us(served.tstamp)) FILTER (rated.tstamp > served.tstamp) / 3.6e9 AS hours
    FROM raw_user_recommendation_history AS served LEFT JOIN ${valid_ratings} AS rated USING (userid, movieid)
    WHERE userid IS NOT NULL AND movieid IS NOT NULL AND served.tstamp IS NOT NULL
    GROUP BY userid, movieid, served.tstamp
)
SELECT year(tstamp) AS year, month(tstamp) AS month, count() AS recommendations,
       count() FILTER (was_rated) AS already_rated, count() FILTER (NOT was_rated AND hours <= 720) AS accepted,
       accepted / nullif(recommendations - already_rated, 0) AS acceptance_rate,
       mean(hours) FILTER (NOT was_rated AND hours <= 720) AS avg_hours_to_rating
FROM judged GROUP BY 1, 2
