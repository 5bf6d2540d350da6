-- The months that gain rows from the distinct delivered rating files.
SELECT year(tstamp) AS year, month(tstamp) AS month, count(rating_source) AS rows_before,
       count(file_id) AS rows_added, count() AS rows_after
FROM (
    FROM ${all_ratings}
    UNION ALL BY NAME
    FROM ${delivered_ratings} WHERE file_id IN (SELECT min(file_id) FROM landed_files GROUP BY feed, content)
)
GROUP BY 1, 2 HAVING rows_added > 0
