-- The data records of the files that load.
FROM ${landed_records} WHERE file_id IN (SELECT file_id FROM ${landed_file_statuses} WHERE status = 'loaded')
