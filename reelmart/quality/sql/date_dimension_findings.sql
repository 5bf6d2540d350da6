-- Repeated keys, nulls and count parity of the date dimension.
WITH dim AS ${dim_date}
FROM (VALUES
    ('A_DUPLICATED_full_date', 'issues',
        (SELECT count() FROM (SELECT 1 FROM dim GROUP BY full_date HAVING count() > 1))),
    ('B_DUPLICATED_date_sk', 'issues', (SELECT count() FROM (SELECT 1 FROM dim GROUP BY date_sk HAVING count() > 1))),
    ('C_NULL_CHECK', 'null_date_sk', (SELECT count() - count(date_sk) FROM dim)),
    ('C_NULL_CHECK', 'null_full_date', (SELECT count() - count(full_date) FROM dim)),
    ('D_COUNT_COMPARISON', 'raw_distinct_dates', (SELECT count(DISTINCT tstamp::DATE) FROM ${timed_rows})),
    ('D_COUNT_COMPARISON', 'dim_count', (SELECT count() FROM dim))
) AS findings(check_type, measure, value)
