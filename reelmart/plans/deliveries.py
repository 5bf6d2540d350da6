"""Incrementally load landed files into a persistent warehouse, updating its raw tables, model, checks and views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sha2, when

from reelmart.incremental.catalog import apply_corrections, merge_latest_corrections
from reelmart.operators.reshape import union_by_name
from reelmart.plans.refresh import publish_from_raw
from reelmart.session import run_concurrently
from reelmart.sources.deliveries import (
    LEDGER,
    get_file_statuses,
    parse_files,
    cast_records,
)
from reelmart.sources.feeds import ALL_FEEDS, FEED_COLUMNS, MOVIES
from reelmart.storage.scratch import split_for_block, staged
from reelmart.storage.tables import TableStore
from reelmart.storage.warehouse import Warehouse

RESENT = "resent"


def refresh_from_deliveries(warehouse: Warehouse, files: DataFrame) -> None:
    """Ingest new files, then update, audit and publish the model if the raw tables have changed.

    The model is updated incrementally, and existing rows are backfilled for late-arriving movies. It is rebuilt if
    another job has modified it or the raw tables, or if the previous run stopped after writing the raw tables.
    """
    base_snapshot = warehouse.raw.snapshot()
    ingest_new_files(warehouse.raw, files)
    publish_from_raw(warehouse, base_snapshot)


def ingest_new_files(raw: TableStore, files: DataFrame) -> None:
    """Load valid new files into the raw tables, and record every new file in the ledger.

    Catalogue records are upserted into the movies table. Records from other files are appended, unless identical
    content was already received for the same feed, in which case the file is marked ``resent``.
    """
    with raw.change() as txn:
        ledger = txn.read(LEDGER) if LEDGER in txn else None
        new_files = files.join(ledger, "file_id", "left_anti") if ledger else files
        if new_files.isEmpty():
            return
        # Partition the parsed rows by target table so that each load reads only its own partition.
        table = when(col("position") > 0, col("feed")).otherwise(LEDGER)
        with split_for_block(
            parse_files(new_files).withColumn("table", table),
            "table",
            len(ALL_FEEDS) + 1,
        ) as parsed:
            entries = staged(
                _build_ledger_entries(
                    new_files,
                    get_file_statuses(parsed.filter(col("table") == LEDGER)),
                    ledger,
                )
            )
            files_to_load = entries.filter("rows_loaded > 0")

            def load_feed(feed: str) -> None:
                feed_df = parsed.filter(col("table") == feed)
                records = cast_records(feed_df, feed).join(
                    files_to_load, "file_id", "left_semi"
                )
                if feed == MOVIES:
                    movies = txn.read(MOVIES)
                    updates = merge_latest_corrections(txn, records)
                    new_movies = updates.join(movies, "movieid", "left_anti")
                    txn.create(
                        MOVIES,
                        union_by_name([apply_corrections(movies, updates), new_movies]),
                    )
                else:
                    txn.append(feed, records.select(*FEED_COLUMNS[feed]))

            run_concurrently(
                raw.spark,
                load_feed,
                [feed for (feed,) in files_to_load.select("feed").distinct().collect()],
            )
        txn.append(LEDGER, entries)


def _build_ledger_entries(
    files: DataFrame, statuses: DataFrame, ledger: DataFrame | None
) -> DataFrame:
    dedup_keys = ["feed", "digest"]
    # Materialise the entries: they are used twice, and computing them reads and hashes every file's content.
    entries = staged(
        statuses.join(
            files.select("file_id", sha2("content", 256).alias("digest")), "file_id"
        )
    )
    first_file_ids = entries.groupBy(*dedup_keys).agg(
        F.min("file_id").alias("first_id")
    )
    if ledger:
        first_file_ids = first_file_ids.join(ledger, dedup_keys, "left_anti")
    is_resent = (col("feed") != MOVIES) & expr(
        "rows_loaded > 0 AND NOT file_id <=> first_id"
    )
    status_columns = {
        "status": when(is_resent, RESENT).otherwise(col("status")),
        "rows_loaded": when(is_resent, 0).otherwise(col("rows_loaded")),
    }
    return (
        entries.join(first_file_ids, dedup_keys, "left")
        .withColumns(status_columns)
        .select(*entries.columns)
    )
