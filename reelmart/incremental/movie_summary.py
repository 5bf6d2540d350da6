"""Per-movie KPIs, aggregated incrementally from one batch of ratings at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, var_pop, when

from reelmart.functions.ratings import is_on_scale
from reelmart.sources.usable import filter_not_null
from reelmart.storage.tables import TableStore

MOVIE_SUMMARY = "movie_summary"


def update_movie_summary(store: TableStore, ratings: DataFrame, batch_id: str) -> None:
    """Merge a batch into the stored summary without rescanning history. Skip an already applied ``batch_id``."""
    with store.change() as txn:
        if txn.is_first_offer(MOVIE_SUMMARY, batch_id):
            summary = _summarise_ratings(ratings)
            if MOVIE_SUMMARY in txn:
                summary = _merge_summaries(txn.read(MOVIE_SUMMARY), summary)
            txn.replace(MOVIE_SUMMARY, summary)


def get_movie_kpis(store: TableStore) -> DataFrame:
    """Return the count, mean, sample standard deviation and time span of each movie's in-range ratings."""
    return store.read(MOVIE_SUMMARY).selectExpr(
        "movieid",
        "ratings AS total_ratings",
        "try_divide(stars, ratings) AS avg_rating",
        "if(ratings > 1, sqrt(squared_deviations / (ratings - 1)), NULL) AS std_rating",
        "first_rating",
        "last_rating",
    )


def _summarise_ratings(ratings: DataFrame) -> DataFrame:
    """Aggregate ratings by movie. A movie with only out-of-range ratings still gets a row, with a count of 0."""
    masked_ratings = filter_not_null(ratings, "movieid").withColumns(
        {
            column: when(is_on_scale("rating"), col(column))
            for column in ("rating", "tstamp")
        }
    )
    return masked_ratings.groupBy("movieid").agg(
        count("rating").alias("ratings"),
        F.sum("rating").alias("stars"),
        (var_pop("rating") * count("rating")).alias("squared_deviations"),
        F.min("tstamp").alias("first_rating"),
        F.max("tstamp").alias("last_rating"),
    )


def _merge_summaries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merge two summaries, using the Chan-Golub-LeVeque pairwise variance update to avoid catastrophic cancellation."""

    def sum_sql(column: str) -> str:
        return f"coalesce(old.{column}, 0) + coalesce(new.{column}, 0)"

    mean_delta = (
        "try_divide(old.stars, old.ratings) - try_divide(new.stars, new.ratings)"
    )
    correction_term = f"try_divide(pow({mean_delta}, 2) * old.ratings * new.ratings, old.ratings + new.ratings)"
    return (
        old.alias("old")
        .join(new.alias("new"), "movieid", "full")
        .selectExpr(
            "movieid",
            f"{sum_sql('ratings')} AS ratings",
            f"{sum_sql('stars')} AS stars",
            f"{sum_sql('squared_deviations')} + coalesce({correction_term}, 0) AS squared_deviations",
            "least(old.first_rating, new.first_rating) AS first_rating",
            "greatest(old.last_rating, new.last_rating) AS last_rating",
        )
    )
