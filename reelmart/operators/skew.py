"""Detect hot keys, which have too many rows for a single task.

Sampling affects only the execution strategy for a key. Every row is processed either way, with the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from reelmart.session import estimated_bytes, get_shuffle_partitions

# Session config for the row count below which a key is never worth splitting.
HOT_KEY_ROWS_CONF = "spark.reelmart.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 20_000

# The sampling fraction is chosen to yield about this many rows of the smallest hot key.
_SAMPLED_ROWS = 100

# Approximate row size in Parquet, used to skip sampling for inputs too small to contain a hot key.
_STORED_ROW_BYTES = 16


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count at which a key may be worth splitting."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))


def hot_key_condition(
    df: DataFrame, keys: Sequence[str], tasks: int | None = None
) -> Column | None:
    """Return a predicate matching keys with more than one task's share of ``df``, or None if there are none.

    Null is treated like any other key. There are at most ``tasks`` hot keys, which defaults to the shuffle partition
    count. Detection evaluates ``df`` once, so it should be a plain scan where possible.
    """
    spark = df.sparkSession
    tasks = tasks or get_shuffle_partitions(spark)
    min_rows = get_hot_key_threshold(spark)
    if estimated_bytes(df) < min_rows * _STORED_ROW_BYTES:
        return None
    fraction = min(1.0, _SAMPLED_ROWS / min_rows)

    # Cast so that equal keys have the same hash on both sides of a join.
    dtypes = dict(df.dtypes)
    key_hash_sql = (
        "xxhash64("
        + ", ".join(f"try_cast(`{key}` AS {dtypes[key]})" for key in keys)
        + ")"
    )
    sample_df = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .selectExpr(f"{key_hash_sql} AS key_hash")
    )
    counts = dict(
        sample_df.rollup("key_hash").count().orderBy(desc("count")).take(tasks + 1)
    )
    threshold = max(counts.pop(None, 0) / tasks, min_rows * fraction)
    hot_hashes = [
        f"{key_hash}L" for key_hash, count in counts.items() if count > threshold
    ]
    return expr(f"{key_hash_sql} IN ({', '.join(hot_hashes)})") if hot_hashes else None
