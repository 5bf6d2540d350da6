-- Both rating feeds, tagged by source.
SELECT *, 'history' AS rating_source FROM raw_user_rating_history
UNION ALL BY NAME
SELECT *, 'additional' AS rating_source FROM raw_user_additional_rating
