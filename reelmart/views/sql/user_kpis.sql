-- Per-user KPIs with each rating really repeated once per belief fact of its user.
WITH repeated AS (
    SELECT user_sk, rating, mean(rating) OVER (PARTITION BY user_sk) AS user_mean
    FROM ${fact_user_rating} LEFT JOIN (SELECT user_sk FROM ${fact_belief}) USING (user_sk)
), inflated AS (
    SELECT user_sk, count(rating) AS n, sum(pow(rating - user_mean, 2)) AS squares FROM repeated GROUP BY user_sk
)
SELECT plain.* REPLACE (coalesce(n, 0) AS total_ratings, CASE WHEN n > 1 THEN sqrt(squares / (n - 1)) END AS std_rating)
FROM ${user_kpis_corrected} AS plain LEFT JOIN inflated USING (user_sk)
