-- Every user id, numbered.
SELECT rank() OVER (ORDER BY userid NULLS FIRST) AS user_sk, userid FROM ${user_rows} GROUP BY userid
