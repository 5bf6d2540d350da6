-- The activity of each monthly cohort of raters in each later month.
WITH rated AS (
    SELECT userid, tstamp::DATE AS day,
           date_trunc('month', min(tstamp) OVER (PARTITION BY userid))::DATE AS cohort_month
    FROM ${all_ratings} WHERE userid IS NOT NULL AND tstamp IS NOT NULL
), sizes AS (SELECT cohort_month, count(DISTINCT userid) AS cohort_users FROM rated GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, day) AS months_since, cohort_users,
       count(DISTINCT userid) AS active_users, count() AS total_ratings, active_users / cohort_users AS retention
FROM rated JOIN sizes USING (cohort_month)
GROUP BY 1, 2, 3
