"""Ingest landed deliveries from a table that stores the full content of each CSV file in one row.

Each file is either loaded or rejected in full. Because a file is a single row, validation needs no shuffle, and an
error in one file cannot affect another.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, posexplode_outer, when

from reelmart.functions import csv_text
from reelmart.session import run_concurrently
from reelmart.sources.feeds import ALL_FEEDS, FEED_COLUMNS, feed_path
from reelmart.storage.scratch import staged_for_block
from reelmart.storage.tables import Transaction
from reelmart.storage.warehouse import Layer

LANDED_FILES = "landed_files"
LANDED_FILES_SCHEMA = (
    "file_id bigint, feed string, landed_at timestamp_ntz, content string"
)

# The table that tracks every processed file, with its status and loaded row count.
LEDGER = "file_ledger"
LOADED = "loaded"

_FILE_COLUMNS = ["file_id", "feed", "landed_at"]
_LEDGER_COLUMNS = [*_FILE_COLUMNS, "status", "rows_loaded"]


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of landed files from ``data_dir``."""
    return spark.read.schema(LANDED_FILES_SCHEMA).parquet(
        feed_path(data_dir, LANDED_FILES)
    )


def parse_files(files: DataFrame, feeds: Sequence[str] = ALL_FEEDS) -> DataFrame:
    """Validate files and split the valid ones into records.

    Each row has the file's ``status`` and ``rows_loaded``, and one record's ``position`` and raw ``fields``.
    The header has position 0. A rejected or empty file produces one row with a null position.
    """
    # Repartition because text compresses well and is expensive to parse, so one input split can overload a task.
    contents = files.repartition("file_id").withColumn(
        "text", csv_text.strip_bom(col("content"))
    )
    return (
        contents.withColumn("status", _file_status(col("text"), feeds))
        .withColumn(
            "records",
            when(col("status") == LOADED, csv_text.split_records(col("text"))),
        )
        .withColumn("rows_loaded", expr("bigint(greatest(array_size(records) - 1, 0))"))
        .select(
            *_LEDGER_COLUMNS, posexplode_outer("records").alias("position", "record")
        )
        .select(
            *_LEDGER_COLUMNS,
            "position",
            csv_text.split_fields_once(col("record")).alias("fields"),
        )
    )


def get_file_statuses(parsed: DataFrame) -> DataFrame:
    """Return one status row per file from the output of :func:`parse_files`."""
    return parsed.filter("position IS NULL OR position = 0").select(*_LEDGER_COLUMNS)


def cast_records(parsed: DataFrame, *feeds: str) -> DataFrame:
    """Cast the records of ``feeds`` to their shared schema, keeping each record's file metadata and position."""
    typed_columns = [
        csv_text.cast_field(
            csv_text.unquote_field(f"get(fields, {index})"), data_type
        ).alias(name)
        for index, (name, data_type) in enumerate(FEED_COLUMNS[feeds[0]].items())
    ]
    return (
        parsed.filter(col("feed").isin(*feeds))
        .filter("position > 0")
        .select(*_FILE_COLUMNS, "position", *typed_columns)
    )


def parse_delivered_records(files: DataFrame, *feeds: str) -> DataFrame:
    """Return the typed records from the valid files of ``feeds``, which must share a schema."""
    return cast_records(parse_files(files, feeds), *feeds)


def get_unprocessed_files(
    txn: Transaction, files: DataFrame, ledger_table: str, *feeds: str
) -> DataFrame:
    """Return the files of ``feeds`` that are not yet in ``ledger_table``, and append them to it in ``txn``."""
    files = files.filter(col("feed").isin(*feeds))
    if ledger_table in txn:
        files = files.join(txn.read(ledger_table), _FILE_COLUMNS, "left_anti")
    if not files.isEmpty():
        txn.append(ledger_table, files.select(*_FILE_COLUMNS))
    return files


def append_files(txn: Transaction, files: DataFrame) -> None:
    """Append each new valid file to its feed's table, and record every new file in the ledger.

    Both writes commit atomically, so the load is idempotent across reruns and restarts.
    """
    if LEDGER in txn:
        files = files.join(txn.read(LEDGER), "file_id", "left_anti")
        if files.isEmpty():
            return
    _write_tables(txn.append, files, ALL_FEEDS, LEDGER)


def reload_feeds(
    layer: Layer, files: DataFrame, feeds: Sequence[str], status_table: str
) -> None:
    """Rebuild and publish the tables of ``feeds`` from all their files, writing file statuses to ``status_table``."""
    with layer.change() as txn:
        _write_tables(
            txn.create, files.filter(col("feed").isin(*feeds)), feeds, status_table
        )
    layer.publish_tables([*feeds, status_table])


def _write_tables(
    write: Callable[[str, DataFrame], None],
    files: DataFrame,
    feeds: Sequence[str],
    ledger_table: str,
) -> None:
    """Write the feed and ledger tables. Files are parsed once and staged by table, so each reads only its partition."""
    target_table = when(col("position") > 0, col("feed")).otherwise(ledger_table)
    with staged_for_block(
        parse_files(files, feeds).withColumn("table", target_table), "table"
    ) as parsed:

        def write_table(name: str) -> None:
            table_df = parsed.filter(col("table") == name)
            if name == ledger_table:
                write(name, get_file_statuses(table_df))
            else:
                write(
                    name,
                    cast_records(table_df, name).select("file_id", *FEED_COLUMNS[name]),
                )

        run_concurrently(files.sparkSession, write_table, [*feeds, ledger_table])


def _file_status(text: Column, feeds: Sequence[str]) -> Column:
    """Return ``loaded`` or a file's first validation error. Valid files take one pass; value ranges are not checked."""
    status = when(~col("feed").isin(*feeds), "unknown_feed")
    for feed in feeds:
        types = list(FEED_COLUMNS[feed].values())
        validation_status = (
            when(csv_text.matches_schema(text, types), LOADED)
            .when(~csv_text.is_well_quoted(text), "broken_quoting")
            .when(
                ~csv_text.matches_schema(text, ["string"] * len(types)), "extra_field"
            )
            .otherwise("bad_value")
        )
        status = status.when(col("feed") == feed, validation_status)
    return status
