-- Movie ids that the catalogue lists more than once, and the fact rows that their later listings cause.
WITH listings AS (
    SELECT *, row_number() OVER (PARTITION BY movieid) AS listing FROM raw_movies WHERE movieid IS NOT NULL
)
SELECT movieid, max(listing) AS listings, count(DISTINCT (title, genres)) AS variants,
       count() FILTER (listing > 1 AND contains(feed, 'rating')) AS surplus_rating_rows,
       count() FILTER (listing > 1 AND contains(feed, 'belief')) AS surplus_belief_rows,
       count() FILTER (listing > 1 AND contains(feed, 'recommendation')) AS surplus_recommendation_rows
FROM listings LEFT JOIN ${user_rows} USING (movieid)
GROUP BY movieid HAVING max(listing) > 1
