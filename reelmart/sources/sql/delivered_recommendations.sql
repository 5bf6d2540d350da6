-- The typed records of the good recommendation files.
SELECT file_id, fields[1] AS userid, try_cast(fields[2] AS TIMESTAMP) AS tstamp, fields[3] AS movieid,
       try_cast(fields[4] AS DOUBLE) AS predictedrating
FROM ${loaded_records} WHERE feed = 'raw_user_recommendation_history'
