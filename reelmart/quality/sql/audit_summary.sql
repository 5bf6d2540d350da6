-- The findings of the check suite per table.
WITH members AS (
    SELECT 'dim_movie' AS table_name, movieid AS member FROM raw_movies
    UNION ALL SELECT 'dim_user', userid FROM ${dim_user}
    UNION ALL SELECT 'dim_date', full_date::VARCHAR FROM ${dim_date}
), rules AS (
    SELECT CASE check_type WHEN 'RATING_RANGE_CHECK' THEN 'rating'
                           WHEN 'RECOMMENDATION_RANGE_CHECK' THEN 'recommendation' ELSE 'belief' END AS event,
           sum(issues)::BIGINT AS rule_issues
    FROM ${business_rule_issues} GROUP BY ALL
), findings AS (
    SELECT table_name, repeated_keys, null_keys,
           fact_count - (SELECT count() FROM ${user_rows} WHERE contains(feed, event)) AS count_gap, rule_issues
    FROM ${fact_findings} JOIN rules USING (event)
    UNION ALL
    SELECT table_name, count() FILTER (n > 1), coalesce(sum(n) FILTER (member IS NULL), 0)::BIGINT,
           (coalesce(sum(n), 0) - count(member))::BIGINT, 0
    FROM (VALUES ('dim_movie'), ('dim_user'), ('dim_date')) AS dimensions(table_name)
    LEFT JOIN (SELECT table_name, member, count() AS n FROM members GROUP BY ALL) USING (table_name)
    GROUP BY table_name
)
SELECT *, (repeated_keys, null_keys, count_gap, rule_issues) = (0, 0, 0, 0) AS passed FROM findings
