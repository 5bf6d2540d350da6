"""Bounded-size sketches that find distinct counts and heavy hitters without shuffling all keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

# HyperLogLog sketches with 2**15 registers take at most 32 KB and have a standard error below 0.6%.
_REGISTER_BITS = 15


def distinct_sketch(column: str) -> Column:
    """Return an aggregate expression that builds a HyperLogLog sketch of a column's non-null values.

    Values are hashed first because the sketch does not support doubles or timestamps and would skip empty strings.
    """
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _REGISTER_BITS)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's exact row and null counts and approximate distinct count in a single pass."""
    profiles = [
        struct(
            lit(column).alias("column_name"),
            count("*").alias("total_rows"),
            count_if(isnull(column)).alias("null_rows"),
            hll_sketch_estimate(distinct_sketch(column)).alias("approx_distinct"),
        )
        for column in df.columns
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline_outer("profiles"))


def find_heavy_hitters(
    df: DataFrame, columns: Mapping[str, str], min_support: float
) -> DataFrame:
    """Return the non-null string values found in at least a ``min_support`` fraction of rows, with their counts.

    ``columns`` maps each ``key_type`` to its column. A Misra-Gries pass yields at most ``2 / min_support``
    candidates per column, including every heavy hitter, and a second pass counts only those.
    """
    candidates = df.freqItems(list(columns.values()), min_support / 2).first()
    candidate_cols = [
        when(
            col(column).isin([value for value in values if value is not None]),
            col(column),
        ).alias(key_type)
        for (key_type, column), values in zip(columns.items(), candidates)
    ]
    key_counts = (
        df.select(*candidate_cols)
        .unpivot([], list(columns), "key_type", "key_value")
        .groupBy("key_type", "key_value")
        .agg(count("*").alias("approx_rows"))
    )
    # Non-candidate rows are counted under the null key, so each key type sums to the total row count.
    return (
        key_counts.withColumn(
            "all_rows", expr("sum(approx_rows) OVER (PARTITION BY key_type)")
        )
        .filter(
            isnotnull("key_value")
            & (col("approx_rows") / col("all_rows") >= min_support)
        )
        .drop("all_rows")
    )
