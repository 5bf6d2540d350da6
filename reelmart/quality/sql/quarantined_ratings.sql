-- Every rating row that is not clean, with its reason.
WITH judged AS (
    SELECT *, CASE WHEN userid IS NULL THEN 'null_user'
                   WHEN NOT EXISTS (FROM raw_movies WHERE raw_movies.movieid = ratings.movieid) THEN 'unknown_movie'
                   WHEN tstamp IS NULL THEN 'null_time'
                   WHEN rating IS NULL THEN 'null_rating'
                   WHEN rating NOT BETWEEN 0.5 AND 5 THEN 'out_of_range'
              END AS fault
    FROM ${all_ratings} AS ratings
)
SELECT * EXCLUDE (fault), coalesce(fault, 'repeated_grain') AS reason
FROM judged
WINDOW copies AS (PARTITION BY userid, movieid, tstamp, fault ORDER BY rating_source DESC, rating DESC)
QUALIFY fault IS NOT NULL OR row_number() OVER copies > 1
