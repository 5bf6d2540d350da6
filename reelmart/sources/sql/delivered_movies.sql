-- The typed records of the good catalogue files.
SELECT file_id, fields[1] AS movieid, fields[2] AS title, fields[3] AS genres
FROM ${loaded_records} WHERE feed = 'raw_movies'
