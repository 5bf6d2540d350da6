-- The typed records of the good elicitation files.
SELECT file_id, fields[1] AS movieid, try_cast(fields[2] AS BIGINT) AS month_idx,
       try_cast(fields[3] AS BIGINT) AS src, try_cast(fields[4] AS TIMESTAMP) AS tstamp
FROM ${loaded_records} WHERE feed = 'raw_movie_elicitation_set'
