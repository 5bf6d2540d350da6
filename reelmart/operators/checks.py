"""Data-quality checks for any DataFrame.

Scalar checks return a :class:`Metric` for :func:`compute_metrics`, which evaluates all metrics that share a
DataFrame and grouping in one pass. Multi-row checks return a DataFrame.
If a DataFrame has a ``copies`` column, it is used as the row weight.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from reelmart.functions.literals import string_literal
from reelmart.functions.numeric import is_out_of_range, round_half_up
from reelmart.operators.reshape import union_by_name

COPIES = "copies"


class Metric(NamedTuple):
    """An aggregate over ``df`` or, if ``per`` is set, over the row ``count`` of ``df`` grouped by those columns."""

    df: DataFrame
    value: Column
    per: tuple[str, ...] = ()


def row_count(df: DataFrame) -> Metric:
    """Count the rows."""
    return Metric(df, _count(df))


def null_count(df: DataFrame, column: str) -> Metric:
    """Count the nulls in a column. Empty strings and NaN are not treated as null."""
    return Metric(df, _count(df, isnull(column)))


def range_violations(df: DataFrame, column: str, low: float, high: float) -> Metric:
    """Count the values outside the closed interval ``[low, high]``. Null and NaN are not violations."""
    return Metric(df, _count(df, is_out_of_range(column, low, high)))


def domain_violations(df: DataFrame, column: str, allowed: Sequence) -> Metric:
    """Count the non-null values that are not in ``allowed``."""
    return Metric(df, _count(df, ~col(column).isin(*allowed)))


def distinct_count_metric(
    df: DataFrame, column: str, is_grouped: bool = False
) -> Metric:
    """Count the distinct non-null values exactly. Set ``is_grouped`` if ``df`` already has one row per value."""
    if is_grouped:
        return Metric(df, count(column))
    # Referencing the count keeps this shuffle identical to that of the column's other checks, so Spark reuses it.
    return Metric(df, count_if(isnotnull(column) & (col("count") > 0)), per=(column,))


def duplicate_keys(df: DataFrame, *keys: str) -> Metric:
    """Count the distinct keys that occur more than once, not the duplicate rows. Nulls compare equal."""
    return Metric(df, count_if(col("count") > 1), per=keys)


def orphan_count_metric(
    fact_df: DataFrame, dimension_df: DataFrame, key: str
) -> Metric:
    """Count the fact rows for which ``key NOT IN (the dimension's keys)`` is true.

    SQL null semantics apply: null fact keys are not counted, any null dimension key makes the count 0, and every
    row counts if the dimension is empty. Spark would broadcast the dimension for ``NOT IN`` regardless of its size,
    so this aggregates both sides by key instead.
    """
    fact_counts = value_counts(fact_df, key, name="fact_rows")
    dimension_counts = dimension_df.groupBy(key).agg(count("*").alias("listings"))
    orphan_count_sql = f"""
        CASE WHEN count_if(listings > 0) = 0 THEN sum(fact_rows)
             WHEN count_if(listings > 0 AND {key} IS NULL) = 0
             THEN sum(fact_rows) FILTER (WHERE listings IS NULL AND {key} IS NOT NULL)
        END"""
    return Metric(
        fact_counts.join(dimension_counts, key, "full"),
        expr(f"coalesce({orphan_count_sql}, 0)"),
    )


def compute_metrics(
    metrics: Mapping[tuple[str | None, ...], Metric], labels: Sequence[str]
) -> DataFrame:
    """Return one row per metric, with its key parts in the ``labels`` columns and its result in ``value``."""
    metric_groups = defaultdict(dict)
    for key, metric in metrics.items():
        metric_groups[id(metric.df), metric.per][key] = metric
    return union_by_name(
        _compute_metric_group(group, labels) for group in metric_groups.values()
    )


def _compute_metric_group(
    metrics: Mapping[tuple[str | None, ...], Metric], labels: Sequence[str]
) -> DataFrame:
    df, _, group_cols = next(iter(metrics.values()))
    source_df = value_counts(df, *group_cols, name="count") if group_cols else df
    agg_df = source_df.agg(*[metric.value for metric in metrics.values()]).toDF(
        *[f"v{i}" for i in range(len(metrics))]
    )
    label_sqls = (
        "".join(
            f"{string_literal(part)} AS {label}, " for part, label in zip(key, labels)
        )
        for key in metrics
    )
    structs_sql = ", ".join(
        f"struct({label_sql}bigint(v{i}) AS value)"
        for i, label_sql in enumerate(label_sqls)
    )
    return agg_df.selectExpr(f"inline_outer(array({structs_sql}))")


def value_counts(
    df: DataFrame, *group_cols: Column | str, name: str = "qtd"
) -> DataFrame:
    """Count the rows for each distinct combination of ``group_cols``, including nulls."""
    return df.groupBy(*group_cols).agg(_count(df).alias(name))


def rounded_histogram(
    df: DataFrame, columns: Mapping[str, str], digits: int = 1, top: int | None = None
) -> DataFrame:
    """Count the rows per combination of rounded values, optionally keeping only the ``top`` most frequent.

    ``columns`` maps each output column to its source column. Ties for the top go to the lower values.
    """
    counts = value_counts(
        df,
        *[
            round_half_up(source_col, digits).alias(name)
            for name, source_col in columns.items()
        ],
    )
    return counts if top is None else counts.orderBy(desc("qtd"), *columns).limit(top)


def monthly_volume(
    fact_df: DataFrame, calendar_df: DataFrame, date_key: str, name: str
) -> DataFrame:
    """Count the fact rows per calendar ``year`` and ``month``. Rows without a matching date are excluded."""
    daily_counts = value_counts(fact_df, date_key, name="count").join(
        calendar_df, date_key
    )
    return daily_counts.groupBy("year", "month").agg(F.sum("count").alias(name))


def _count(df: DataFrame, condition: Column | None = None) -> Column:
    if COPIES not in df.columns:
        return count("*") if condition is None else count_if(condition)
    return coalesce(
        F.sum(col(COPIES) if condition is None else when(condition, col(COPIES))),
        lit(0),
    )
