"""Top-k per group and duplicate flagging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, monotonically_increasing_id, row_number

from reelmart.operators.skew import hot_key_condition
from reelmart.storage.scratch import checkpoint_dataframe


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order_by``, with a 1-based rank in the ``place`` column.

    Spark rewrites the row number filter as a per-group limit on both sides of the shuffle, so each task shuffles
    at most ``k`` rows per group, regardless of group size.
    """
    row_num = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("place", row_num)
        .filter(col("place") <= k)
        .withColumn("place", col("place").cast("bigint"))
    )


def flag_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add an ``is_repeat`` flag that is true for all but the first row of each key by ``order_by``.

    Hot keys are never shuffled to a single task, even if their rows are exact duplicates. If ``df`` is expensive to
    compute, pass ``sample_from`` to detect hot keys there instead.
    """
    is_duplicate = row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) > 1
    is_hot = hot_key_condition(sample_from or df, keys)
    if is_hot is None:
        return df.withColumn("is_repeat", is_duplicate)
    non_hot_df = df.filter(~is_hot).withColumn("is_repeat", is_duplicate)
    return non_hot_df.unionByName(
        _flag_hot_key_duplicates(df.filter(is_hot), keys, order_by)
    )


def _flag_hot_key_duplicates(
    hot_df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Assign row ids, collect the id of each hot key's first row, and flag the other rows without shuffling them."""
    indexed_df = checkpoint_dataframe(
        hot_df.withColumn("_id", monotonically_increasing_id())
    )
    first_row_ids = [
        row["_id"]
        for row in top_per_group(indexed_df, keys, order_by, 1).select("_id").collect()
    ]
    return indexed_df.withColumn("is_repeat", ~col("_id").isin(first_row_ids)).drop(
        "_id"
    )
