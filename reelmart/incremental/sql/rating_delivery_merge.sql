-- The net changes that the delivered rating files make to one rating per user, movie and time.
WITH winners AS (
    SELECT * FROM ${delivered_ratings} JOIN (SELECT file_id, landed_at FROM landed_files) USING (file_id)
    WHERE userid IS NOT NULL AND movieid IS NOT NULL AND tstamp IS NOT NULL AND rating BETWEEN 0.5 AND 5
    QUALIFY row_number() OVER (PARTITION BY userid, movieid, tstamp ORDER BY (landed_at, file_id, rating) DESC) = 1
), stored AS (SELECT userid, movieid, tstamp, max(rating) AS old_rating FROM ${valid_ratings} GROUP BY ALL)
SELECT userid, movieid, tstamp, old_rating, rating, file_id
FROM winners LEFT JOIN stored USING (userid, movieid, tstamp)
WHERE rating IS DISTINCT FROM old_rating
