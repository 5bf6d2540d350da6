-- The rows of the user feeds and of the elicitation set.
FROM ${user_rows}
UNION ALL BY NAME
SELECT 'raw_movie_elicitation_set' AS feed, movieid, tstamp FROM raw_movie_elicitation_set
