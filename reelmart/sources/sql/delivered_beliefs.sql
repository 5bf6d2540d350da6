-- The typed records of the good belief files.
SELECT file_id, fields[1] AS userid, fields[2] AS movieid, try_cast(fields[3] AS BIGINT) AS isseen,
       fields[4] AS watchdate, try_cast(fields[5] AS DOUBLE) AS userelicitratin,
       try_cast(fields[6] AS DOUBLE) AS userpredictrating, try_cast(fields[7] AS BIGINT) AS usercertainty,
       try_cast(fields[8] AS TIMESTAMP) AS tstamp, try_cast(fields[9] AS BIGINT) AS month_idx,
       try_cast(fields[10] AS BIGINT) AS src, try_cast(fields[11] AS DOUBLE) AS systempredictrating
FROM ${loaded_records} WHERE feed = 'raw_belief_data'
