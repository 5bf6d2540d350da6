"""Row numbering and running aggregates that never send a whole table or a hot key to a single task.

Spark processes each window partition in one task. These operators instead range-partition the rows into roughly
equal ranges, compute within each range, and carry a small offset or subtotal from each range to the next.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from reelmart.operators.skew import hot_key_condition
from reelmart.session import get_shuffle_partitions
from reelmart.storage.scratch import checkpoint_dataframe

_RANGE_ID_COLUMN = "_range"


class RunningAggregate(NamedTuple):
    """An input expression, its aggregate function, and a null-safe function that combines two partial results."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def cumulative_sum(value: Column) -> RunningAggregate:
    """Return the running sum of non-null values, including the current row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def max_so_far(value: Column) -> RunningAggregate:
    """Return the running maximum of non-null values, including the current row."""
    return RunningAggregate(value, F.max, greatest)


def min_so_far(value: Column) -> RunningAggregate:
    """Return the running minimum of non-null values, including the current row."""
    return RunningAggregate(value, F.min, least)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Prepend ``output_col`` with consecutive row numbers from ``start``, ordered by ``order_by`` with nulls first."""
    # The low 33 bits of this id are the row's position within its partition.
    position = monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    partitioned_df = checkpoint_dataframe(
        _range_partition(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_position", position)
    )
    range_sizes = dict(partitioned_df.groupBy(_RANGE_ID_COLUMN).count().collect())
    offsets = accumulate(
        (
            range_sizes.get(range_id, 0)
            for range_id in range(max(range_sizes, default=0))
        ),
        initial=start,
    )
    range_offset = expr(f"array({', '.join(map(str, offsets))})[{_RANGE_ID_COLUMN}]")
    return partitioned_df.select(
        (range_offset + col("_position")).alias(output_col), *df.columns
    )


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates, equivalent to a window partitioned by ``keys`` and ordered by ``order_by``.

    Ties in ``order_by`` are broken arbitrarily. Only hot keys are range-partitioned. If ``df`` is expensive to
    compute, pass ``sample_from`` to detect hot keys there instead.
    """
    is_hot = hot_key_condition(sample_from or df, keys)
    if is_hot is None:
        return _accumulate_over_window(df, keys, order_by, aggregates)
    non_hot_df = _accumulate_over_window(df.filter(~is_hot), keys, order_by, aggregates)
    return non_hot_df.unionByName(
        _accumulate_across_ranges(df.filter(is_hot), keys, order_by, aggregates)
    )


def _accumulate_over_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {
            name: agg.aggregate(agg.value).over(window)
            for name, agg in aggregates.items()
        }
    )


def _accumulate_across_ranges(
    hot_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute running aggregates within each range, then combine them with the key's subtotals from earlier ranges."""
    partition_cols = [_RANGE_ID_COLUMN, "_key"]
    # Set the range count explicitly: duplicate rows compress so well that Spark would otherwise coalesce the ranges.
    num_ranges = get_shuffle_partitions(hot_df.sparkSession)
    partitioned_df = checkpoint_dataframe(
        _range_partition(hot_df, [*keys, *order_by], num_ranges)
    ).withColumn("_key", struct(*keys))
    subtotals = partitioned_df.groupBy(*partition_cols).agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
    )
    preceding_window = (
        Window.partitionBy("_key")
        .orderBy(_RANGE_ID_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_totals = struct(
        *[
            agg.aggregate(name).over(preceding_window).alias(name)
            for name, agg in aggregates.items()
        ]
    )

    partial_df = _accumulate_over_window(
        partitioned_df.repartitionById(num_ranges, _RANGE_ID_COLUMN),
        partition_cols,
        order_by,
        aggregates,
    )
    # Safe to broadcast: one subtotal per range plus one per hot key is at most twice the shuffle partition count.
    joined_df = partial_df.join(
        broadcast(subtotals.select(*partition_cols, prefix_totals.alias("_carried"))),
        partition_cols,
    )
    total_cols = [
        agg.combine(col(name), col("_carried")[name]).alias(name)
        for name, agg in aggregates.items()
    ]
    return joined_df.select(*hot_df.columns, *total_cols)


def _range_partition(
    df: DataFrame, order_by: Sequence[Column | str], num_ranges: int | None = None
) -> DataFrame:
    """Range-partition ``df``. The bounds come from a sample, so callers must checkpoint before reading twice.

    The input partition id breaks ties, which lets a long run of equal rows span several ranges.
    """
    tagged_df = df.withColumn("_origin", spark_partition_id())
    range_cols = [*order_by, "_origin"]
    partitioned_df = (
        tagged_df.repartitionByRange(num_ranges, *range_cols)
        if num_ranges
        else tagged_df.repartitionByRange(*range_cols)
    )
    return partitioned_df.drop("_origin").withColumn(
        _RANGE_ID_COLUMN, spark_partition_id()
    )
