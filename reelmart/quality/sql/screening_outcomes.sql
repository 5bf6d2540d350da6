-- How many rows of each feed are kept, and how many are quarantined for each reason.
WITH everything AS (
    SELECT 'raw_movies' AS feed, * FROM raw_movies
    UNION ALL BY NAME SELECT 'raw_user_rating_history' AS feed, * FROM raw_user_rating_history
    UNION ALL BY NAME SELECT 'raw_user_additional_rating' AS feed, * FROM raw_user_additional_rating
    UNION ALL BY NAME SELECT 'raw_belief_data' AS feed, * FROM raw_belief_data
    UNION ALL BY NAME SELECT 'raw_movie_elicitation_set' AS feed, '' AS userid, * FROM raw_movie_elicitation_set
    UNION ALL BY NAME SELECT 'raw_user_recommendation_history' AS feed, * FROM raw_user_recommendation_history
), faulted AS (
    SELECT *, CASE
        WHEN movieid IS NULL OR if(feed = 'raw_movies', title IS NULL, userid IS NULL OR tstamp IS NULL)
            THEN 'null_field'
        WHEN movieid NOT IN (SELECT movieid FROM raw_movies WHERE movieid NOTNULL AND title NOTNULL)
            THEN 'unknown_movie'
        WHEN rating NOT BETWEEN 0.5 AND 5 OR predictedrating NOT BETWEEN 0.5 AND 5 OR isseen NOT IN (-1, 0, 1)
            OR nullif(userpredictrating, -1) NOT BETWEEN 0.5 AND 5 OR systempredictrating NOT BETWEEN 0.5 AND 5
            THEN 'out_of_range'
    END AS fault
    FROM everything
), placed AS (
    SELECT feed, fault, row_number() OVER (
        PARTITION BY replace(feed, 'additional_rating', 'rating_history'), fault, userid, movieid, tstamp
        ORDER BY feed DESC
    ) AS place
    FROM faulted
)
SELECT feed, coalesce(fault, if(place > 1 AND feed <> 'raw_movie_elicitation_set', 'repeated', 'kept')) AS outcome,
       count() AS row_count
FROM placed GROUP BY ALL
