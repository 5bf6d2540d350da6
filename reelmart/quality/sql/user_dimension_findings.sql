-- Repeated keys, nulls and count parity of the user dimension.
WITH dim AS ${dim_user}
FROM (VALUES
    ('A_DUPLICATED_userId', 'issues', (SELECT count() FROM (SELECT 1 FROM dim GROUP BY userid HAVING count() > 1))),
    ('B_DUPLICATED_user_sk', 'issues', (SELECT count() FROM (SELECT 1 FROM dim GROUP BY user_sk HAVING count() > 1))),
    ('C_NULL_CHECK', 'null_userId', (SELECT count() - count(userid) FROM dim)),
    ('C_NULL_CHECK', 'null_user_sk', (SELECT count() - count(user_sk) FROM dim)),
    ('D_COUNT_COMPARISON', 'raw_distinct', (SELECT count(DISTINCT userid) FROM ${user_rows})),
    ('D_COUNT_COMPARISON', 'dim_count', (SELECT count() FROM dim))
) AS findings(check_type, measure, value)
