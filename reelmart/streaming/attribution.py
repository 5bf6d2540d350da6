"""Last-touch attribution of each incoming rating to the latest prior recommendation for the same user and movie.

There is one row per rating, so unlike the pairs in ``outcomes`` the result cannot grow faster than the input.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, last, lit, nullif, when
from pyspark.sql.streaming import StreamingQuery

from reelmart.functions.numeric import is_finite
from reelmart.operators.asof import asof_join
from reelmart.operators.reshape import union_by_name
from reelmart.sources.usable import (
    GRAIN,
    USER_MOVIE_KEY,
    filter_valid_ratings,
    filter_not_null,
)
from reelmart.storage.tables import Transaction
from reelmart.storage.upserts import UpsertTable
from reelmart.streaming.runtime import Sink

ATTRIBUTED_RATINGS = "credited_ratings"

# Sentinel for a null or non-finite prediction. It sorts below every finite value.
_NO_PREDICTION = -math.inf


def track_attribution(
    recommendations: DataFrame, ratings: DataFrame, sink: Sink
) -> StreamingQuery:
    """Start a stream that stores each distinct valid rating with its attributed recommendation, if any.

    Ratings are reattributed when a late-arriving recommendation is a better match.
    """
    prediction = when(is_finite("predictedrating"), col("predictedrating")).otherwise(
        _NO_PREDICTION
    )
    served_df = filter_not_null(recommendations, *GRAIN).select(
        *GRAIN, prediction.alias("prediction")
    )
    return sink.start(
        ATTRIBUTED_RATINGS,
        union_by_name([filter_valid_ratings(ratings), served_df]),
        _attribute_batch,
    )


def _attribute_batch(change: Transaction, events: DataFrame) -> None:
    """Recompute attribution for every bucket affected by the batch's ratings or recommendations."""
    served_table = UpsertTable(
        "served", USER_MOVIE_KEY, _get_max_predictions, _get_max_predictions
    )
    served_table.upsert(change, events.filter("rating IS NULL").drop("rating"))

    def union_with_recommendations(df: DataFrame) -> DataFrame:
        ratings = filter_not_null(df, "rating").selectExpr(
            *USER_MOVIE_KEY, "rated_at AS tstamp", "rating"
        )
        return union_by_name([ratings, served_table.read_buckets_of(change, ratings)])

    attributed_table = UpsertTable(
        ATTRIBUTED_RATINGS,
        USER_MOVIE_KEY,
        _attribute_across_partitions,
        _attribute_within_partitions,
        union_with_recommendations,
    )
    attributed_table.upsert(
        change, events.selectExpr(*USER_MOVIE_KEY, "tstamp AS rated_at", "rating")
    )


def _get_max_predictions(served: DataFrame) -> DataFrame:
    return served.groupBy(*GRAIN).agg(F.max("prediction").alias("prediction"))


def _attribute_across_partitions(events: DataFrame) -> DataFrame:
    ratings = filter_not_null(events, "rating").drop("prediction").distinct()
    return _select_attribution_columns(
        asof_join(
            ratings,
            events.filter("rating IS NULL"),
            USER_MOVIE_KEY,
            "tstamp",
            "prediction",
            "backward",
        )
    )


def _attribute_within_partitions(events: DataFrame) -> DataFrame:
    """Attribute ratings by forward-filling the latest recommendation for each user and movie.

    Ratings sort before recommendations on timestamp ties, so only a strictly earlier recommendation matches.
    """
    is_recommendation = isnull("rating")
    window = (
        Window.partitionBy(*USER_MOVIE_KEY)
        .orderBy("tstamp", is_recommendation)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    fill_cols = {
        "event_time": when(is_recommendation, col("tstamp")),
        "prediction": col("prediction"),
    }
    filled_df = events.withColumns(
        {
            name: last(value, ignorenulls=True).over(window)
            for name, value in fill_cols.items()
        }
    )
    return _select_attribution_columns(
        filled_df.filter(~is_recommendation).dropDuplicates([*GRAIN, "rating"])
    )


def _select_attribution_columns(matched_df: DataFrame) -> DataFrame:
    return matched_df.select(
        *USER_MOVIE_KEY,
        col("tstamp").alias("rated_at"),
        "rating",
        col("event_time").alias("recommended_at"),
        nullif("prediction", lit(_NO_PREDICTION)).alias("predictedrating"),
    )
