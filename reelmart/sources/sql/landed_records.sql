-- The data records of every well-quoted file, each as a list of fields in which empty ones are null.
WITH lines AS (
    SELECT file_id, feed, landed_at, kinds,
           [regexp_replace(line, '\r?\n$', '')
            FOR line IN regexp_extract_all(body || chr(13) || chr(10), '("[^"]*"|[^"\n])*\n')
            IF NOT regexp_full_match(line, '\r?\n')][2:] AS records
    FROM ${landed_texts}
    WHERE is_well_quoted
)
SELECT * EXCLUDE (record),
       [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
FROM (SELECT * EXCLUDE (records), unnest(records) AS record, generate_subscripts(records, 1) AS line FROM lines)
