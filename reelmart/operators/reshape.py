"""Operators that union, label and explode rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from reelmart.session import get_shuffle_partitions


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        (df,) = dfs
        return df
    # Spark analyses the whole plan after every union, so a balanced tree is cheaper to build than a chain.
    middle = len(dfs) // 2
    return union_by_name(dfs[:middle]).unionByName(
        union_by_name(dfs[middle:]), allowMissingColumns=True
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Apply :func:`union_by_name`, prepending a ``label_col`` column that holds each DataFrame's key in ``dfs``."""
    return union_by_name(
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def add_placeholder_groups(
    df: DataFrame, column: str, values: Iterable[str]
) -> DataFrame:
    """Add an otherwise null row for each of ``values``, so that grouping by ``column`` includes empty groups."""
    return union_by_name(
        [
            df,
            df.sparkSession.range(1, numPartitions=1).select(
                explode(lit(list(values))).alias(column)
            ),
        ]
    )


def explode_sequence(
    df: DataFrame, stop_col: str, output_col: str, chunk: int = 4096
) -> DataFrame:
    """Explode each row into one row per ``output_col`` value from 1 through ``stop_col``, which must be positive.

    Long sequences are split into chunks and repartitioned across the cluster before they are exploded.
    """
    chunks_df = df.withColumn("_first", explode(sequence(lit(1), stop_col, lit(chunk))))
    partitioned_df = chunks_df.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks_df.columns
    )
    chunk_values = sequence("_first", least(stop_col, col("_first") + chunk - 1))
    return partitioned_df.withColumn(output_col, explode(chunk_values)).drop("_first")
