-- Repeated keys, nulls and count parity of the movie dimension.
WITH dim AS ${dim_movie}
FROM (VALUES
    ('A_DUPLICATED_movieId', 'issues', (SELECT count() FROM (SELECT 1 FROM dim GROUP BY movieid HAVING count() > 1))),
    ('B_DUPLICATED_movie_sk', 'issues', (SELECT count() FROM (SELECT 1 FROM dim GROUP BY movie_sk HAVING count() > 1))),
    ('C_NULL_CHECK', 'null_movieId', (SELECT count() - count(movieid) FROM dim)),
    ('C_NULL_CHECK', 'null_movie_sk', (SELECT count() - count(movie_sk) FROM dim)),
    ('C_NULL_CHECK', 'null_title', (SELECT count() - count(title) FROM dim)),
    ('D_COUNT_COMPARISON', 'raw_distinct', (SELECT count(DISTINCT movieid) FROM raw_movies)),
    ('D_COUNT_COMPARISON', 'dim_count', (SELECT count() FROM dim))
) AS findings(check_type, measure, value)
