-- Null keys, range, sources, count parity and repeated grain of the rating fact.
SELECT unnest([
    {check_type: 'A_NULL_FOREIGN_KEYS', measure: 'null_user_sk', value: null_user_sk},
    ('A_NULL_FOREIGN_KEYS', 'null_movie_sk', null_movie_sk),
    ('A_NULL_FOREIGN_KEYS', 'null_date_sk', null_date_sk),
    ('B_INVALID_RATING_RANGE', 'issues', impossible),
    ('D_COUNT_COMPARISON', 'raw_count', (SELECT count() FROM ${all_ratings})),
    ('D_COUNT_COMPARISON', 'fact_count', fact_count),
    ('E_DUPLICATED_GRAIN', 'issues', repeated_keys)
], recursive := true)
FROM ${fact_findings} WHERE event = 'rating'
UNION ALL
SELECT 'C_INVALID_SOURCE', rating_source, count() FROM ${all_ratings} LEFT JOIN raw_movies USING (movieid) GROUP BY 2
