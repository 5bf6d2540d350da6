-- The user dimension after the second cohort is appended, with each user's rating facts.
WITH people AS (SELECT userid, bool_and(feed = 'raw_user_additional_rating') AS is_new FROM ${user_rows} GROUP BY ALL)
SELECT rank() OVER (ORDER BY is_new, userid NULLS FIRST) AS user_sk, userid, is_new,
       count() FILTER (rating_source = 'history') AS history_rows,
       count() FILTER (rating_source = 'additional') AS additional_rows
FROM people LEFT JOIN ${all_ratings} USING (userid) LEFT JOIN raw_movies USING (movieid)
GROUP BY userid, is_new
