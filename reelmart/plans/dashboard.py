"""Precompute the dashboard tables so that loading the dashboard does not scan the fact tables."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from reelmart.functions.numeric import magnitude_band
from reelmart.model.dimensions import DIM_MOVIE
from reelmart.model.star import Tables, read_model
from reelmart.operators.reshape import union_by_name
from reelmart.session import scaled_shuffle_partitions, run_concurrently
from reelmart.storage.tables import Snapshot
from reelmart.storage.warehouse import Layer
from reelmart.views import definitions


class Chart(NamedTuple):
    """A dashboard table definition: its panel, its query, and the SQL expression that labels each row."""

    panel: str
    rows: Callable[[Tables], DataFrame]
    item: str


def _user_overview(model: Tables) -> DataFrame:
    """Aggregate users by rating count band. Uses the corrected KPIs, as inflated totals would misclassify users."""
    user_kpis = definitions.user_kpis(corrected=True).over(model)
    return user_kpis.groupBy(magnitude_band("total_ratings").alias("band")).agg(
        count("*").alias("total_users"),
        F.sum("total_ratings").alias("total_ratings"),
        avg("avg_rating").alias("avg_user_rating"),
        avg("total_movies_seen").alias("avg_movies_seen"),
    )


def _movie_errors(model: Tables) -> DataFrame:
    titles = model[DIM_MOVIE].select("movie_sk", "title")
    return definitions.error_by_movie().over(model).join(titles, "movie_sk", "left")


CHARTS = {
    "dashboard_top_movies": Chart("top_movies", definitions.top_movies().over, "title"),
    "dashboard_genres": Chart("genres", definitions.genre_performance().over, "genre"),
    "dashboard_users": Chart("users", _user_overview, "'band ' || band"),
    "dashboard_months": Chart(
        "monthly_volume",
        definitions.monthly_ratings().over,
        "printf('%04d-%02d', year, month)",
    ),
    "dashboard_quality": Chart(
        "recommender_quality", definitions.recommendation_quality().over, "'overall'"
    ),
    "dashboard_genre_errors": Chart(
        "error_breakdowns", definitions.error_by_genre().over, "'genre ' || genre"
    ),
    "dashboard_movie_errors": Chart(
        "error_breakdowns",
        _movie_errors,
        "'movie ' || nvl(string(movie_sk), 'unknown')",
    ),
}

_LABEL_COLUMNS = {"title", "genre", "band", "year", "month", "movie_sk"}
_MODEL_VERSION = "dashboard_model_version"


def refresh_dashboard(model: Snapshot, reports: Layer) -> None:
    """Recompute all chart tables from a single model snapshot and commit them atomically."""
    tables = read_model(model)
    with reports.change() as txn, scaled_shuffle_partitions(
        reports.spark, tables.values()
    ):
        run_concurrently(
            reports.spark,
            lambda name: txn.replace(name, CHARTS[name].rows(tables)),
            CHARTS,
        )
        txn.properties[_MODEL_VERSION] = model.version
    reports.publish_tables(CHARTS)


def get_dashboard_metrics(reports: Snapshot) -> DataFrame:
    """Unpivot the stored dashboard tables into rows of ``panel``, ``item``, ``metric`` and ``value``."""
    metric_dfs = []
    for name, chart in CHARTS.items():
        chart_df = reports.read(name)
        metrics = [
            f"double({column}) AS {column}"
            for column in chart_df.columns
            if column not in _LABEL_COLUMNS
        ]
        labelled_df = chart_df.selectExpr(
            f"'{chart.panel}' AS panel", f"{chart.item} AS item", *metrics
        )
        metric_dfs.append(
            labelled_df.unpivot(["panel", "item"], None, "metric", "value")
        )
    return union_by_name(metric_dfs)
