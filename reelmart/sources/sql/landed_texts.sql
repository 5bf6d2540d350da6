-- Each landed file without its byte order mark, with the types of its fields: text, integer, double or time.
SELECT file_id, feed, landed_at, content,
       regexp_replace(content, '^\x{FEFF}', '') AS body,
       regexp_full_match(body || chr(10), '(("([^"]|"")*"|[^",\n]*)(,|\r?\n))*') AS is_well_quoted,
       CASE feed
           WHEN 'raw_movies' THEN 'sss'
           WHEN 'raw_user_rating_history' THEN 'ssdt'
           WHEN 'raw_user_additional_rating' THEN 'ssdt'
           WHEN 'raw_belief_data' THEN 'ssisdditiid'
           WHEN 'raw_movie_elicitation_set' THEN 'siit'
           WHEN 'raw_user_recommendation_history' THEN 'stsd'
       END AS kinds
FROM landed_files
