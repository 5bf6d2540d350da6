-- Rows and distinct keys of each model table.
SELECT table_name, count(events.event) AS row_count, count(DISTINCT user_sk) AS user_keys,
       count(DISTINCT movie_sk) AS movie_keys, count(DISTINCT date_sk) AS date_keys
FROM ${fact_names} LEFT JOIN ${keyed_events} AS events USING (event) GROUP BY table_name
UNION ALL SELECT 'dim_user', count(*), count(DISTINCT user_sk), NULL, NULL FROM ${dim_user}
UNION ALL SELECT 'dim_movie', count(*), NULL, count(DISTINCT movie_sk), NULL FROM ${dim_movie}
UNION ALL SELECT 'dim_date', count(*), NULL, NULL, count(DISTINCT date_sk) FROM ${dim_date}
