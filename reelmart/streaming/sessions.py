"""Incremental sessionization: group each user's ratings into sessions separated by an inactivity gap.

Spark's session windows either drop late rows or emit all sessions in every batch, and they send all rows of
a user to one task. Here rows are pre-aggregated into time buckets as long as the gap, so rows in one bucket
always share a session. This limits skew: a user has at most one row per bucket, regardless of rating volume.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when
from pyspark.sql.streaming import StreamingQuery

from reelmart.functions.dates import time_slot
from reelmart.functions.ratings import is_on_scale
from reelmart.sources.usable import filter_not_null
from reelmart.storage.tables import Transaction, TableStore
from reelmart.storage.upserts import UpsertTable
from reelmart.streaming.runtime import Sink

SESSION_GAP = timedelta(minutes=30)


def joined_sessions(parts: DataFrame) -> DataFrame:
    """Merge each user's full or partial sessions that overlap or are at most SESSION_GAP apart."""
    user_window = Window.partitionBy("userid").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        parts.withColumn("opens", col("session_start") > max_previous_end + SESSION_GAP)
        .withColumn("session", count_if("opens").over(user_window))
        .groupBy("userid", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *[
                F.sum(col_name).alias(col_name)
                for col_name in ("total_rows", "ratings", "stars")
            ],
        )
        .drop("session")
    )


SESSIONS = UpsertTable("rating_sessions", ["userid"], merge=joined_sessions)


def track_sessions(ratings: DataFrame, sink: Sink) -> StreamingQuery:
    """Start the streaming query that updates sessions. A late row may extend a session or merge two."""
    valid_ratings = filter_not_null(ratings, "userid", "tstamp").select(
        "userid", "tstamp", "rating"
    )
    return sink.start(SESSIONS.name, valid_ratings, add_to_sessions)


def add_to_sessions(change: Transaction, ratings: DataFrame) -> None:
    """Aggregate a micro-batch of ratings and upsert its sessions. Expects non-null userid and tstamp."""
    on_scale_rating = when(is_on_scale("rating"), col("rating"))
    partial_sessions = ratings.groupBy(
        "userid", time_slot(col("tstamp"), SESSION_GAP).alias("slot")
    ).agg(
        F.min("tstamp").alias("session_start"),
        F.max("tstamp").alias("session_end"),
        count("*").alias("total_rows"),
        count(on_scale_rating).alias("ratings"),
        F.sum(on_scale_rating).alias("stars"),
    )
    SESSIONS.upsert(change, partial_sessions.drop("slot"))


def current_sessions(store: TableStore) -> DataFrame:
    """Return every session with its start and end times, row count and average on-scale rating."""
    sessions = store.read(SESSIONS.name)
    return sessions.withColumn("avg_rating", try_divide("stars", "ratings")).drop(
        "stars", "ratings"
    )
