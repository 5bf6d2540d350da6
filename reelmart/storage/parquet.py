"""Parquet compression, row group and I/O settings for stored tables."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from reelmart.session import get_conf_bytes, settings_applied

_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
_ROW_GROUPS_PER_SPLIT = 4


def compact_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for compact Parquet files. Zstandard compresses keys and timestamps far better than Snappy."""
    return df.write.option("compression", "zstd").option(
        "parquet.block.size", _row_group_bytes(df.sparkSession)
    )


def small_input_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit input splits to about one row group, so that each task's rows fit in memory."""
    return settings_applied(
        spark, {_MAX_PARTITION_BYTES_CONF: str(_row_group_bytes(spark))}
    )


def concurrent_file_writers(
    spark: SparkSession, max_writers: int
) -> AbstractContextManager[None]:
    """Temporarily let each task write up to ``max_writers`` output partitions at once instead of sorting first."""
    # Add 1 because Spark falls back to sorting as soon as the number of open files reaches the limit.
    return settings_applied(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(max_writers + 1)}
    )


def _row_group_bytes(spark: SparkSession) -> int:
    return get_conf_bytes(spark, _MAX_PARTITION_BYTES_CONF) // _ROW_GROUPS_PER_SPLIT
