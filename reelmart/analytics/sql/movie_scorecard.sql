-- Ratings, expectations, error, exposure and study picks of each catalogue id.
WITH ratings AS ${on_scale_ratings}, beliefs AS ${scorable_beliefs}
SELECT id AS movieid, title,
       (SELECT count() FROM ratings WHERE movieid = id) AS total_ratings,
       (SELECT mean(rating) FROM ratings WHERE movieid = id) AS avg_rating,
       (SELECT count() FROM beliefs WHERE movieid = id) AS total_predictions,
       (SELECT mean(userpredictrating) FROM beliefs WHERE movieid = id) AS avg_expected,
       (SELECT mean(abs(miss)) FROM beliefs WHERE movieid = id) AS mae,
       (SELECT count() FROM raw_user_recommendation_history WHERE movieid = id) AS times_recommended,
       (SELECT count(DISTINCT userid) FROM raw_user_recommendation_history WHERE movieid = id) AS users_reached,
       (SELECT count(DISTINCT month_idx) FROM raw_movie_elicitation_set WHERE movieid = id) AS months_picked
FROM (SELECT movieid AS id, min(title) AS title FROM raw_movies WHERE movieid IS NOT NULL GROUP BY ALL)
