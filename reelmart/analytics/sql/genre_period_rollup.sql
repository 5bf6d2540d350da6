-- Genre figures for every source and period that a rating belongs to.
SELECT genre, source AS rating_source, period, count() AS total_ratings, mean(rating) AS avg_rating,
       count(DISTINCT userid) AS total_users, count(DISTINCT movieid) AS total_movies
FROM (
    SELECT *, strftime(tstamp, '%Y') AS year,
           unnest([strftime(tstamp, '%Y-%m'), year || '-Q' || quarter(tstamp), year, 'all']) AS period
    FROM (SELECT *, unnest([rating_source, 'all']) AS source FROM ${on_scale_ratings} WHERE tstamp IS NOT NULL)
)
JOIN ${movie_genres} USING (movieid)
GROUP BY 1, 2, 3
