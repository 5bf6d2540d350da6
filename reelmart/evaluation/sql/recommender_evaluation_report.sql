-- The error metrics overall, per movie and per genre name as written.
WITH matched AS (
    SELECT raw_movies.movieid, genres, miss FROM ${scorable_beliefs} LEFT JOIN raw_movies USING (movieid)
), members AS (
    SELECT 'movie' AS level, movieid AS member, miss FROM matched
    UNION ALL SELECT 'genre', unnest(string_split(ifnull(genres, ''), '|')), miss FROM matched WHERE movieid IS NOT NULL
    UNION ALL SELECT 'global', NULL, miss FROM matched
    UNION ALL SELECT 'global', NULL, NULL
)
SELECT level, member, count(miss) AS observations, mean(abs(miss)) AS mae, sqrt(mean(miss * miss)) AS rmse,
       mean(miss) AS bias, mean((abs(miss) <= 0.5)::DOUBLE) AS accuracy_rate
FROM members GROUP BY ALL
