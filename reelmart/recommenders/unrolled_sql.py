"""Plain SQL for the two alternating-update models, with each iteration unrolled into CTEs."""

from __future__ import annotations

from reelmart.plain_sql import expand_includes

_OFFSET_STEP = """,
    movies{now} AS MATERIALIZED (
        SELECT movieid, count() AS n, sum(rating - mu - coalesce(shift, 0)) / (count() + 5) AS shift
        FROM kept LEFT JOIN users{before} USING (userid) GROUP BY movieid),
    users{now} AS MATERIALIZED (
        SELECT userid, count() AS n, sum(rating - mu - shift) / (count() + 5) AS shift
        FROM kept JOIN movies{now} USING (movieid) GROUP BY userid)"""

_WEIGHT_STEP = """,
    scores{now} AS MATERIALIZED (
        SELECT movieid, weighted_avg(rating, weight) AS score
        FROM (SELECT *, 1 / (0.25 + mean((rating - score) ** 2) OVER (PARTITION BY userid)) AS weight
              FROM kept JOIN scores{before} USING (movieid))
        GROUP BY movieid)"""


def _unroll_iterations(step_template: str) -> str:
    return "".join(step_template.format(before=i, now=i + 1) for i in range(10))


RATING_BASELINES = expand_includes(
    f"""
    WITH kept AS MATERIALIZED (SELECT *, mean(rating) OVER () AS mu FROM ${{latest_ratings}}),
    users0 AS (SELECT DISTINCT userid, 0 AS shift FROM kept){_unroll_iterations(_OFFSET_STEP)}
    SELECT entity_type, userid AS entity_id, n AS total_ratings, (SELECT max(mu) FROM kept) AS global_mean,
           (SELECT max(mu) FROM kept) + shift AS baseline
    FROM (SELECT 'user' AS entity_type, * FROM users10 UNION ALL SELECT 'movie', * FROM movies10)"""
)

RELIABILITY_WEIGHTED_SCORES = expand_includes(f"""
    WITH kept AS MATERIALIZED ${{latest_ratings}},
    scores0 AS (SELECT movieid, mean(rating) AS score FROM kept GROUP BY movieid){_unroll_iterations(_WEIGHT_STEP)}
    SELECT movieid, count() AS total_ratings, mean(rating) AS avg_rating, score AS weighted_rating
    FROM kept JOIN scores10 USING (movieid) GROUP BY ALL""")
