-- The figures that are measured alike on all three facts.
WITH events AS ${keyed_events},
repeated AS (SELECT event FROM events GROUP BY event, user_sk, movie_sk, tstamp HAVING count() > 1)
SELECT event, table_name, count(events.event) AS fact_count,
       fact_count - count(user_sk) AS null_user_sk,
       fact_count - count(movie_sk) AS null_movie_sk,
       fact_count - count(date_sk) AS null_date_sk,
       fact_count - count(user_sk + movie_sk + date_sk) AS null_keys,
       fact_count - count(userpredictrating) AS null_user_predict_rating,
       fact_count - count(systempredictrating) AS null_system_predict_rating,
       count() FILTER (coalesce(rating, predictedrating) NOT BETWEEN 0 AND 5
                       AND NOT isnan(coalesce(rating, predictedrating))) AS impossible,
       (SELECT count() FROM repeated WHERE repeated.event = facts.event) AS repeated_keys
FROM ${fact_names} AS facts LEFT JOIN events USING (event)
GROUP BY event, table_name
