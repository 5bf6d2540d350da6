-- Monthly catalogue coverage and Gini coefficient, from the rank of every movie in every month.
WITH catalog AS (SELECT DISTINCT movieid FROM raw_movies WHERE movieid IS NOT NULL),
served AS (
    SELECT year(tstamp) AS year, month(tstamp) AS month, movieid, count() AS servings
    FROM raw_user_recommendation_history SEMI JOIN catalog USING (movieid) WHERE tstamp IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, (SELECT count() FROM catalog) AS n,
           row_number() OVER (PARTITION BY year, month ORDER BY servings DESC) AS place
    FROM served
)
SELECT year, month, sum(servings)::BIGINT AS recommendations, count() AS movies_served, count() / n AS catalog_coverage,
       sum(servings * (n + 1 - 2 * place)) / (n * recommendations) AS gini
FROM ranked GROUP BY year, month, n
