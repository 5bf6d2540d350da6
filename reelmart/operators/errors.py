"""Prediction error metrics: mean absolute error, root mean squared error, bias and accuracy rate.

The metrics are derived from five additive sums, so a job can pre-aggregate at a fine grain, join or explode
the small result, and still get exact metrics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, sqrt, try_divide

# A prediction counts as accurate if it is off by at most half a star.
TOLERANCE = 0.5

ERROR_SUMS = ("observations", "absolute_sum", "squared_sum", "signed_sum", "accurate")
METRICS = ("mae", "rmse", "bias", "accuracy_rate")


def error_sum_aggregates(
    prediction_col: str, label_col: str, tolerance: float = TOLERANCE
) -> list[Column]:
    """Return the aggregate expressions for ``ERROR_SUMS``, ignoring rows where either value is null."""
    error = col(prediction_col) - col(label_col)
    abs_error = F.abs(error)
    sums = (
        count(error),
        F.sum(abs_error),
        F.sum(error * error),
        F.sum(error),
        count_if(abs_error <= tolerance),
    )
    return [agg.alias(name) for name, agg in zip(ERROR_SUMS, sums)]


def merge_error_sums() -> list[Column]:
    """Return the aggregate expressions that roll up partial error sums to a coarser grain."""
    return [F.sum(name).alias(name) for name in ERROR_SUMS]


def error_metrics() -> list[Column]:
    """Derive ``observations`` and the ``METRICS`` from the error sums. Positive bias means predictions are too high."""
    observations = col("observations")
    return [
        coalesce(observations, lit(0)).alias("observations"),
        try_divide("absolute_sum", observations).alias("mae"),
        sqrt(try_divide("squared_sum", observations)).alias("rmse"),
        try_divide("signed_sum", observations).alias("bias"),
        try_divide("accurate", observations).alias("accuracy_rate"),
    ]


def compute_prediction_error(
    df: DataFrame,
    prediction_col: str,
    label_col: str,
    by: Sequence[str] = (),
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute the metrics per group. Without ``by``, always return one row, with null metrics if ``df`` is empty."""
    return (
        df.groupBy(*by)
        .agg(*error_sum_aggregates(prediction_col, label_col, tolerance))
        .select(*by, *error_metrics())
    )
