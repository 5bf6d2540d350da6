"""Definitions of the nine analytical views.

The views are written in Spark SQL because the catalog stores views as text. The same SQL also runs directly on
DataFrames. Each view pre-aggregates its fact table by user, movie or day before joining, so hot keys are
aggregated before any shuffle and genres are split once per movie rather than once per fact row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelmart.functions.genres import split_genres_sql, split_and_trim_genres_sql
from reelmart.functions.numeric import round_half_up_sql
from reelmart.functions.ratings import is_scorable_sql
from reelmart.model.star import MODEL_TABLES, Tables
from reelmart.operators.errors import TOLERANCE
from reelmart.storage.warehouse import Layer

# A title needs more than this many rating rows to appear in the rankings.
CHART_THRESHOLD = 50
CHART_SIZE = 10

_ERRORS_SQL = f"""
    SELECT *, system_predict_rating - user_predict_rating AS error
    FROM {{fact_belief}}
    WHERE {is_scorable_sql("system_predict_rating", "user_predict_rating")}"""


@dataclass(frozen=True)
class View:
    """A SQL template that references model tables through ``{table}`` placeholders."""

    sql: str

    def over(self, tables: Tables) -> DataFrame:
        """Run the query against the given DataFrames, keyed by table name."""
        referenced_tables = {
            name: tables[name] for name in MODEL_TABLES if f"{{{name}}}" in self.sql
        }
        return next(iter(referenced_tables.values())).sparkSession.sql(
            self.sql, **referenced_tables
        )


def user_kpis(corrected: bool = False, user_key: str = "user_sk") -> View:
    """Build the view of rating and viewing KPIs for every user.

    The published definition counts each rating once per belief row of its user, matching the fan-out of joining
    both fact tables on the user key. This inflates the total and lowers the standard deviation, but dashboards
    depend on those values. They are computed in closed form from per-user aggregates, so the fact tables are
    never joined. Set ``corrected`` to count each rating once.
    """
    copies = "1" if corrected else "coalesce(belief_rows, 1)"
    return View(f"""
        WITH rated AS (
            SELECT {user_key}, count(rating) AS ratings, avg(rating) AS avg_rating, var_pop(rating) AS spread,
                   min(rating_timestamp) AS first_activity, max(rating_timestamp) AS last_activity,
                   count(DISTINCT movie_sk) AS movies_rated
            FROM {{fact_user_rating}} GROUP BY {user_key}
        ), answered AS (
            SELECT {user_key}, count(*) AS belief_rows, count(DISTINCT if(is_seen = 1, movie_sk, NULL)) AS movies_seen
            FROM {{fact_belief}} GROUP BY {user_key}
        ), users AS (
            SELECT *, {copies} AS copies, double(ratings) * {copies} AS counted
            FROM {{dim_user}} LEFT JOIN rated USING ({user_key}) LEFT JOIN answered USING ({user_key})
        )
        SELECT user_sk, coalesce(ratings, 0) * copies AS total_ratings,
               avg_rating, {round_half_up_sql("avg_rating", 2)} AS avg_rating_round,
               sqrt(spread * try_divide(counted, counted - 1)) AS std_rating, first_activity, last_activity,
               coalesce(movies_rated, 0) AS total_movies_rated, coalesce(movies_seen, 0) AS total_movies_seen
        FROM users""")


def movie_kpis(movie_key: str = "movie_sk") -> View:
    """Build the view of rating count, mean, sample stddev and time range per movie, including unrated movies."""
    return View(f"""
        WITH rated AS (
            SELECT {movie_key}, count(rating) AS ratings, avg(rating) AS avg_rating, stddev_samp(rating) AS std_rating,
                   min(rating_timestamp) AS first_rating, max(rating_timestamp) AS last_rating
            FROM {{fact_user_rating}} GROUP BY {movie_key}
        )
        SELECT movie_sk, title, coalesce(ratings, 0) AS total_ratings,
               avg_rating, {round_half_up_sql("avg_rating", 2)} AS avg_rating_round, std_rating, first_rating, last_rating
        FROM {{dim_movie}} LEFT JOIN rated USING ({movie_key})""")


def top_movies(
    more_than: int = CHART_THRESHOLD, k: int = CHART_SIZE, movie_key: str = "movie_sk"
) -> View:
    """Build the view of the ``k`` highest-rated titles with over ``more_than`` rating rows. Ties sort by title."""
    return View(f"""
        SELECT title, avg_rating, avg_rating_round, total_ratings
        FROM ({_frequently_rated_titles_sql(more_than, movie_key)})
        ORDER BY avg_rating DESC NULLS LAST, title NULLS FIRST LIMIT {k:d}""")


def much_rated_movies(
    more_than: int = CHART_THRESHOLD, movie_key: str = "movie_sk"
) -> View:
    """Build the view of titles with over ``more_than`` rating rows, sorted by row count descending."""
    return View(
        f"{_frequently_rated_titles_sql(more_than, movie_key)} ORDER BY total_ratings DESC"
    )


def genre_performance(movie_key: str = "movie_sk") -> View:
    """Build the view of mean rating, rating row count and rated movie count per trimmed genre name.

    If a movie lists a genre twice, its ratings are counted twice but the movie is counted once.
    """
    return View(f"""
        WITH rated AS (
            SELECT *, {split_and_trim_genres_sql("genres")} AS names
            FROM ({_rating_totals_sql(movie_key)}) JOIN {{dim_movie}} USING ({movie_key})
        )
        SELECT genre, try_divide(sum(stars), sum(ratings)) AS avg_rating, sum(rating_rows) AS total_ratings,
               count_if(array_position(names, genre) = position + 1) AS total_movies
        FROM rated LATERAL VIEW posexplode(names) AS position, genre
        GROUP BY genre""")


def monthly_ratings() -> View:
    """Build the view of rating row counts per month, in chronological order. Months with no rows are omitted."""
    return View("""
        WITH daily AS (SELECT date_sk, count(*) AS rating_rows FROM {fact_user_rating} GROUP BY date_sk)
        SELECT year, month, sum(rating_rows) AS total_ratings
        FROM daily JOIN {dim_date} USING (date_sk)
        GROUP BY ALL ORDER BY ALL""")


def recommendation_quality(tolerance: float = TOLERANCE, copies: str = "1L") -> View:
    """Build the view of MAE, RMSE, bias and accuracy rate over all scorable beliefs.

    Each row is weighted by the SQL expression ``copies``. The metrics are null if no beliefs are scorable.
    """

    def weighted_mean(expr: str) -> str:
        return f"sum({expr} * {copies}) / sum({copies})"

    return View(f"""
        SELECT {round_half_up_sql(weighted_mean("abs(error)"), 4)} AS mae_global,
               {round_half_up_sql(f"sqrt({weighted_mean('error * error')})", 4)} AS rmse_global,
               {round_half_up_sql(weighted_mean("error"), 4)} AS bias_global,
               {round_half_up_sql(weighted_mean(f"int(abs(error) <= {float(tolerance)!r}D)"), 4)} AS accuracy_rate,
               coalesce(sum({copies}), 0) AS total_observations
        FROM ({_ERRORS_SQL})""")


def error_by_genre(movie_key: str = "movie_sk") -> View:
    """Build the view of MAE per untrimmed genre name, highest first. Movies without genres are grouped under ''."""
    return View(f"""
        SELECT genre, {round_half_up_sql("sum(absolute_sum) / sum(observations)", 4)} AS mae_genre,
               sum(observations) AS total_predictions
        FROM ({_error_totals_sql(movie_key)}) JOIN {{dim_movie}} USING ({movie_key})
        LATERAL VIEW explode({split_genres_sql("ifnull(genres, '')")}) AS genre
        GROUP BY genre ORDER BY mae_genre DESC, genre""")


def error_by_movie(movie_key: str = "movie_sk") -> View:
    """Build the view of MAE per movie surrogate key. Unknown movies are grouped under the null key."""
    key_lookup = (
        ""
        if movie_key == "movie_sk"
        else f"LEFT JOIN {{dim_movie}} USING ({movie_key})"
    )
    return View(f"""
        SELECT movie_sk, {round_half_up_sql("sum(absolute_sum) / sum(observations)", 4)} AS mae_movie,
               sum(observations) AS total_predictions
        FROM ({_error_totals_sql(movie_key)}) {key_lookup}
        GROUP BY movie_sk""")


def _rating_totals_sql(movie_key: str) -> str:
    return f"""
        SELECT {movie_key}, count(*) AS rating_rows, count(rating) AS ratings, sum(rating) AS stars
        FROM {{fact_user_rating}} GROUP BY {movie_key}"""


def _frequently_rated_titles_sql(more_than: int, movie_key: str) -> str:
    """Return SQL that aggregates ratings by title, merging same-title movies. Totals include null ratings."""
    mean_sql = "try_divide(sum(stars), sum(ratings))"
    return f"""
        SELECT title, sum(rating_rows) AS total_ratings, {mean_sql} AS avg_rating,
               {round_half_up_sql(mean_sql, 2)} AS avg_rating_round
        FROM ({_rating_totals_sql(movie_key)}) JOIN {{dim_movie}} USING ({movie_key})
        GROUP BY title HAVING total_ratings > {more_than:d}"""


def _error_totals_sql(movie_key: str) -> str:
    return f"""
        SELECT {movie_key}, count(*) AS observations, sum(abs(error)) AS absolute_sum
        FROM ({_ERRORS_SQL}) GROUP BY {movie_key}"""


# Views keyed by the names that SQL clients query.
PUBLISHED_VIEWS = {
    "vw_user_kpis": user_kpis(),
    "vw_movie_kpis": movie_kpis(),
    "vw_top_10_movies": top_movies(),
    "vw_genre_performance": genre_performance(),
    "vw_ratings_temporal": monthly_ratings(),
    "vw_movies_50_plus": much_rated_movies(),
    "vw_recommendation_quality_metrics": recommendation_quality(),
    "vw_recommendation_error_by_genre": error_by_genre(),
    "vw_recommendation_error_by_movie": error_by_movie(),
}


def publish_views(model: Layer) -> None:
    """Register the stored model tables and the nine views in the catalog."""
    model.publish_tables(MODEL_TABLES)
    qualified_names = {table: model.qualified(table) for table in MODEL_TABLES}
    for name, view in PUBLISHED_VIEWS.items():
        model.publish_view(name, view.sql.format(**qualified_names))
