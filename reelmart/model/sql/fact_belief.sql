-- The belief fact.
SELECT user_sk, movie_sk, date_sk, isseen AS is_seen,
       CASE WHEN regexp_full_match(watchdate, '\d{4}-\d\d?-\d\d?') AND watchdate >= '0001'
            THEN try_cast(watchdate AS DATE)
       END AS watch_date,
       userelicitratin AS user_elicit_rating, userpredictrating AS user_predict_rating, usercertainty AS user_certainty,
       month_idx, src, systempredictrating AS system_predict_rating, tstamp AS belief_timestamp
FROM ${keyed_events} WHERE event = 'belief'
