-- Every landed file with its first fault, or the number of rows that it loads.
WITH cells AS (
    SELECT file_id, line, kinds, unnest(fields) AS field, generate_subscripts(fields, 1) AS place
    FROM ${landed_records}
), findings AS (
    SELECT file_id, max(line) AS records, bool_or(place > length(kinds)) AS has_extra,
           bool_or(field IS NOT NULL AND NOT CASE kinds[place]
               WHEN 'i' THEN regexp_full_match(field, '[+-]?\d+') AND try_cast(field AS BIGINT) IS NOT NULL
               WHEN 'd' THEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)')
               WHEN 't' THEN regexp_full_match(field, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                             AND field >= '0001' AND try_cast(field AS TIMESTAMP) IS NOT NULL
               ELSE true
           END) AS has_bad_value
    FROM cells GROUP BY file_id
)
SELECT file_id, feed,
       CASE WHEN kinds IS NULL THEN 'unknown_feed'
            WHEN NOT is_well_quoted THEN 'broken_quoting'
            WHEN has_extra THEN 'extra_field'
            WHEN has_bad_value THEN 'bad_value'
            ELSE 'loaded'
       END AS status,
       CASE WHEN status = 'loaded' THEN coalesce(records, 0) ELSE 0 END AS rows_loaded
FROM ${landed_texts} LEFT JOIN findings USING (file_id)
