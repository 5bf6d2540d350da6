-- Files and rows per feed and day of landing.
SELECT feed, landed_at::DATE AS landed_date, count() FILTER (status = 'loaded') AS files_loaded,
       count() FILTER (status <> 'loaded') AS files_refused, sum(rows_loaded)::BIGINT AS rows_loaded
FROM ${landed_file_statuses} JOIN landed_files USING (file_id, feed)
GROUP BY ALL
