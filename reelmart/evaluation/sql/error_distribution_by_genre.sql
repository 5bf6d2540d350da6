-- The half-star histogram of signed error per genre.
SELECT *, observations / sum(observations) OVER (PARTITION BY genre) AS share,
       sum(observations) OVER (PARTITION BY genre ORDER BY error_from) / sum(observations) OVER (PARTITION BY genre)
           AS cumulative_share
FROM (
    SELECT genre, floor(2 * miss) / 2 + 0 AS error_from, count() AS observations
    FROM ${finite_beliefs} JOIN ${movie_genres} USING (movieid) GROUP BY ALL
)
