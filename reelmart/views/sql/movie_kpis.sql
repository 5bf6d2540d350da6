-- Rating figures of every catalogue row.
SELECT movie_sk, title, count(rating) AS total_ratings, mean(rating) AS avg_rating,
       round(avg_rating * 100) / 100 + 0 AS avg_rating_round,
       CASE WHEN total_ratings > 1 THEN sqrt(sum(pow(rating - movie_mean, 2)) / (total_ratings - 1)) END AS std_rating,
       min(tstamp) AS first_rating, max(tstamp) AS last_rating
FROM (
    SELECT *, mean(rating) OVER (PARTITION BY movie_sk) AS movie_mean
    FROM ${dim_movie} LEFT JOIN ${all_ratings} USING (movieid)
)
GROUP BY movie_sk, title
