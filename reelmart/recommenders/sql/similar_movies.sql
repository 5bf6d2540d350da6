-- Each movie's ten nearest neighbours, from all pairs of movies that a user likes.
WITH fans AS (
    SELECT userid, movieid, count() OVER (PARTITION BY movieid) AS n FROM ${latest_ratings} WHERE rating >= 4
),
pairs AS (
    SELECT a.movieid, b.movieid AS neighbor_id, count() AS common_fans, count() / (a.n + b.n - count()) AS similarity
    FROM fans AS a JOIN fans AS b USING (userid)
    WHERE a.movieid <> b.movieid
    GROUP BY 1, 2, a.n, b.n HAVING common_fans >= 3
)
SELECT movieid, row_number() OVER (PARTITION BY movieid ORDER BY similarity DESC, neighbor_id) AS place,
       neighbor_id, common_fans, similarity
FROM pairs QUALIFY place <= 10
