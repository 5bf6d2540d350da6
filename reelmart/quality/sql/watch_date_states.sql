-- The number of study answers per seen code and state of their watch date.
WITH parsed AS (
    SELECT *, regexp_full_match(watchdate, '\d{4}-\d\d?-\d\d?') AND NOT watchdate ^@ '0000' AS is_plain,
           regexp_extract(replace(watchdate, '/', '-'), '^\s*(\d{4}-\d\d?-\d\d?)([T\s]|$)', 1) AS tidied,
           if(tidied ^@ '0000', NULL, try_cast(tidied AS DATE)) AS watched
    FROM raw_belief_data
)
SELECT isseen AS is_seen,
       CASE WHEN coalesce(watchdate, '') = '' THEN 'missing'
            WHEN watched ISNULL THEN 'unreadable'
            WHEN NOT is_plain THEN 'repairable'
            WHEN watched > tstamp::DATE THEN 'after_answer'
            ELSE 'sound' END AS state,
       count() AS answers
FROM parsed GROUP BY ALL
