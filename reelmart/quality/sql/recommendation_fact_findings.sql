-- Null keys, prediction range, count parity and repeated grain of the recommendation fact.
SELECT unnest([
    {check_type: 'A_NULL_FOREIGN_KEYS', measure: 'null_user_sk', value: null_user_sk},
    ('A_NULL_FOREIGN_KEYS', 'null_movie_sk', null_movie_sk),
    ('A_NULL_FOREIGN_KEYS', 'null_date_sk', null_date_sk),
    ('B_INVALID_PREDICTED_RATING', 'issues', impossible),
    ('C_COUNT_COMPARISON', 'raw_count', (SELECT count() FROM raw_user_recommendation_history)),
    ('C_COUNT_COMPARISON', 'fact_count', fact_count),
    ('D_DUPLICATED_GRAIN', 'issues', repeated_keys)
], recursive := true)
FROM ${fact_findings} WHERE event = 'recommendation'
