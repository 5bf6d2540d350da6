-- Null keys, null predictions, count parity and repeated grain of the belief fact.
SELECT unnest([
    {check_type: 'A_NULL_FOREIGN_KEYS', measure: 'null_user_sk', value: null_user_sk},
    ('A_NULL_FOREIGN_KEYS', 'null_movie_sk', null_movie_sk),
    ('A_NULL_FOREIGN_KEYS', 'null_date_sk', null_date_sk),
    ('B_NULL_MEASURES', 'null_user_predict_rating', null_user_predict_rating),
    ('B_NULL_MEASURES', 'null_system_predict_rating', null_system_predict_rating),
    ('E_COUNT_COMPARISON', 'raw_count', (SELECT count() FROM raw_belief_data)),
    ('E_COUNT_COMPARISON', 'fact_count', fact_count),
    ('F_DUPLICATED_GRAIN', 'issues', repeated_keys)
], recursive := true)
FROM ${fact_findings} WHERE event = 'belief'
