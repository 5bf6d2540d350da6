"""Load landed rating files into rating tables partitioned by month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, sha2, struct

from reelmart.functions.dates import year_and_month
from reelmart.operators.reshape import union_with_label
from reelmart.sources.deliveries import parse_delivered_records, get_unprocessed_files
from reelmart.sources.feeds import FEED_COLUMNS, HISTORY, RATING_FEEDS, RATING_SOURCES
from reelmart.sources.usable import (
    GRAIN,
    filter_in_range_ratings,
    filter_valid_ratings,
    filter_not_null,
)
from reelmart.storage.scratch import staged
from reelmart.storage.tables import Snapshot, TableStore, month_expr, collect_months

UNIQUE_RATINGS = "unique_ratings"
MONTHLY_RATINGS = "monthly_ratings"

_APPENDED_FILES = "appended_files"
_MERGED_FILES = "merged_files"
_MERGED_RECORDS = "merged_records"


def init_unique_ratings(store: TableStore, ratings: DataFrame) -> None:
    """Create the deduplicated ratings table, keeping the highest valid rating per user, movie and timestamp."""
    deduplicated = (
        filter_valid_ratings(ratings)
        .groupBy(*GRAIN)
        .agg(F.max("rating").alias("rating"))
    )
    with store.change() as txn:
        txn.create(UNIQUE_RATINGS, deduplicated, month_expr("tstamp"))
        txn.drop(_MERGED_FILES)
        txn.drop(_MERGED_RECORDS)


def merge_rating_files(store: TableStore, files: DataFrame) -> DataFrame:
    """Upsert the valid records of the landed files and return the net changes, each with its ``old_rating``.

    Conflicts resolve to the latest file, regardless of processing order, then to its highest rating. Only new files
    are parsed, only partitions with incoming records are read, and only those with an updated rating are rewritten.
    """
    with store.change() as txn:
        records = parse_delivered_records(
            get_unprocessed_files(txn, files, _MERGED_FILES, *RATING_FEEDS),
            *RATING_FEEDS,
        )
        latest_expr = F.max(struct("landed_at", "file_id", "rating")).alias("winner")
        incoming = staged(
            filter_not_null(filter_in_range_ratings(records), *GRAIN)
            .groupBy(*GRAIN)
            .agg(latest_expr)
        )
        txn.append(_MERGED_RECORDS, incoming, month_expr("tstamp"))
        candidates = txn.read(_MERGED_RECORDS, collect_months(incoming, "tstamp")).join(
            incoming, GRAIN, "left_semi"
        )
        latest = staged(
            candidates.groupBy(*GRAIN)
            .agg(F.max("winner").alias("winner"))
            .select(*GRAIN, "winner.*")
        )
        existing = txn.read(
            UNIQUE_RATINGS, collect_months(latest, "tstamp")
        ).withColumnRenamed("rating", "old_rating")
        joined = latest.join(existing.join(latest, GRAIN, "left_semi"), GRAIN, "left")
        changes = staged(
            joined.filter("NOT rating <=> old_rating").select(
                *GRAIN, "old_rating", "rating", "file_id"
            )
        )
        updates = filter_not_null(changes, "old_rating")
        txn.swap_rows(UNIQUE_RATINGS, GRAIN, updates, changes.select(*GRAIN, "rating"))
    return changes


def init_monthly_ratings(store: TableStore, ratings: DataFrame) -> None:
    """Create the table of all rating rows, partitioned by month."""
    with store.change() as txn:
        txn.create(MONTHLY_RATINGS, ratings, month_expr("tstamp"))
        txn.drop(_APPENDED_FILES)


def backfill_rating_files(store: TableStore, files: DataFrame) -> DataFrame:
    """Append all records of newly landed files to their event-month partitions and report those months' row counts.

    Files are deduplicated by feed and SHA-256 content hash, so a redelivered file is appended only once.
    """
    dedup_keys = ["feed", "digest"]
    rating_files = files.filter(col("feed").isin(*RATING_FEEDS)).withColumn(
        "digest", sha2("content", 256)
    )
    new_files = rating_files.groupBy(*dedup_keys).agg(F.min("file_id").alias("file_id"))
    before = store.snapshot()
    if _APPENDED_FILES in before:
        new_files = new_files.join(
            before.read(_APPENDED_FILES), dedup_keys, "left_anti"
        )
    new_files = staged(new_files)
    records = parse_delivered_records(
        files.join(new_files, "file_id", "left_semi"), *RATING_FEEDS
    )
    with_source = records.replace(RATING_SOURCES, subset="feed").withColumnRenamed(
        "feed", "rating_source"
    )
    if not new_files.isEmpty():
        with store.change() as txn:
            txn.append(_APPENDED_FILES, new_files)
            txn.append(
                MONTHLY_RATINGS,
                with_source.select(*FEED_COLUMNS[HISTORY], "rating_source"),
            )
    return _compare_monthly_counts(before, store.snapshot())


def _compare_monthly_counts(before: Snapshot, after: Snapshot) -> DataFrame:
    appended = after.appended_since(before, MONTHLY_RATINGS)
    months = collect_months(appended, "tstamp")
    rows_by_state = {
        "rows_before": before.read(MONTHLY_RATINGS, months),
        "rows_added": appended,
        "rows_after": after.read(MONTHLY_RATINGS, months),
    }
    counts = [count_if(col("state") == state).alias(state) for state in rows_by_state]
    return (
        union_with_label(rows_by_state, "state")
        .groupBy(*year_and_month("tstamp"))
        .agg(*counts)
    )
