-- The movie dimension after the delivered catalogue files are merged into it.
WITH winners AS (
    SELECT fields[1] AS movieid, fields[2] AS new_title, fields[3] AS new_genres, true AS is_delivered
    FROM ${loaded_records} WHERE feed = 'raw_movies' AND fields[1] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movieid ORDER BY landed_at DESC, file_id DESC, line DESC) = 1
)
SELECT movie_sk, movieid, if(is_delivered, new_title, stored.title) AS title,
       if(is_delivered, new_genres, stored.genres) AS genres,
       if(is_delivered AND (new_title IS DISTINCT FROM stored.title OR new_genres IS DISTINCT FROM stored.genres),
          'updated', 'unchanged') AS merge_action
FROM ${dim_movie} AS stored LEFT JOIN winners USING (movieid)
UNION ALL
SELECT (SELECT count() FROM raw_movies) + rank() OVER (ORDER BY movieid), movieid, new_title, new_genres, 'inserted'
FROM winners ANTI JOIN raw_movies USING (movieid)
