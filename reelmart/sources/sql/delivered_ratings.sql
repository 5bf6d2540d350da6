-- The typed records of the good files of both rating feeds.
SELECT file_id, feed, fields[1] AS userid, fields[2] AS movieid,
       try_cast(fields[3] AS DOUBLE) AS rating, try_cast(fields[4] AS TIMESTAMP) AS tstamp
FROM ${loaded_records} WHERE feed IN ('raw_user_rating_history', 'raw_user_additional_rating')
