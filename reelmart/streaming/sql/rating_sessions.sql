-- Runs of each user's rating rows without a pause of more than thirty minutes.
WITH paused AS (
    SELECT *, tstamp > lag(tstamp) OVER (PARTITION BY userid ORDER BY tstamp) + INTERVAL 30 MINUTES AS after_pause
    FROM ${all_ratings} WHERE userid IS NOT NULL AND tstamp IS NOT NULL
)
SELECT userid, min(tstamp) AS session_start, max(tstamp) AS session_end, count() AS total_rows,
       mean(rating) FILTER (rating BETWEEN 0.5 AND 5) AS avg_rating
FROM (SELECT *, count() FILTER (after_pause) OVER (PARTITION BY userid ORDER BY tstamp) AS sitting FROM paused)
GROUP BY userid, sitting
