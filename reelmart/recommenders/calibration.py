"""Linear recalibration of the current recommender's predictions, the cheapest way to improve them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    first,
    regr_intercept,
    regr_slope,
    sqrt,
    struct,
    when,
)

from reelmart.functions.ratings import clip_to_scale
from reelmart.recommenders.holdout import CUTOFF, complete_beliefs, is_before
from reelmart.sources.usable import USER_PREDICTION_COLUMN, SYSTEM_PREDICTION_COLUMN


def evaluate_recalibration(beliefs: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Fit a linear calibration on beliefs before ``cutoff`` and report train and holdout errors with and without it.

    If the training predictions are constant, the regression is undefined and no linear correction is applied.
    """
    complete_df = complete_beliefs(beliefs)
    has_variance = F.min(SYSTEM_PREDICTION_COLUMN) < F.max(SYSTEM_PREDICTION_COLUMN)
    coefficients = struct(
        when(
            has_variance,
            regr_intercept(USER_PREDICTION_COLUMN, SYSTEM_PREDICTION_COLUMN),
        )
        .otherwise(0.0)
        .alias("intercept"),
        when(has_variance, regr_slope(USER_PREDICTION_COLUMN, SYSTEM_PREDICTION_COLUMN))
        .otherwise(1.0)
        .alias("slope"),
    )
    fitted_df = complete_df.withColumn(
        "line", complete_df.filter(is_before(cutoff)).agg(coefficients).scalar()
    )
    calibrated = clip_to_scale(
        col("line.intercept") + col("line.slope") * col(SYSTEM_PREDICTION_COLUMN)
    )
    error_metrics = []
    for stage, prediction in {
        "before": col(SYSTEM_PREDICTION_COLUMN),
        "after": calibrated,
    }.items():
        error = prediction - col(USER_PREDICTION_COLUMN)
        error_metrics += [
            avg(F.abs(error)).alias(f"mae_{stage}"),
            sqrt(avg(error * error)).alias(f"rmse_{stage}"),
        ]
    return fitted_df.groupBy(
        when(is_before(cutoff), "train").otherwise("holdout").alias("split")
    ).agg(
        count("*").alias("observations"),
        first("line.intercept").alias("intercept"),
        first("line.slope").alias("slope"),
        *error_metrics,
    )
