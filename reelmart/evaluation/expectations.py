"""Recommender error metrics measured against users' expected ratings.

Error is the system prediction minus the user prediction, so a positive bias means that the system overpredicts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    floor,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    when,
)

from reelmart.functions.genres import split_genres_sql
from reelmart.functions.numeric import magnitude_band
from reelmart.operators.bootstrap import estimate_and_error, resampled_sums
from reelmart.operators.errors import (
    ERROR_SUMS,
    METRICS,
    merge_error_sums,
    error_metrics,
    error_sum_aggregates,
)
from reelmart.operators.joins import skew_aware_join
from reelmart.operators.ordered import add_running_totals, cumulative_sum
from reelmart.operators.reshape import union_by_name, add_placeholder_groups
from reelmart.sources.usable import (
    USER_PREDICTION_COLUMN,
    SYSTEM_PREDICTION_COLUMN,
    filter_finite_beliefs,
    get_movie_genres,
    filter_in_range_ratings,
    filter_scorable_beliefs,
    filter_not_null,
)

# Maps each segment name used in reports to its column in the belief feed.
_SEGMENTS = {
    "study_month": "month_idx",
    "source_list": "src",
    "certainty": "usercertainty",
}
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def build_evaluation_report(beliefs: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute global, per-movie and per-genre error metrics in a single scan of the beliefs.

    As in the published views, a belief counts once per matching catalogue row and once per raw genre name.
    Beliefs about movies missing from the catalogue are grouped under a null movie id and have no genre.
    """
    catalog = movies.selectExpr(
        "movieid",
        "movieid AS listed_id",
        split_genres_sql("ifnull(genres, '')") + " AS names",
    )
    report_groups = expr(
        """
        concat(array(struct('global' AS level, string(NULL) AS member), struct('movie' AS level, listed_id AS member)),
               transform(coalesce(names, array()), name -> named_struct('level', 'genre', 'member', name)))"""
    )
    per_movie = (
        filter_scorable_beliefs(beliefs)
        .groupBy("movieid")
        .agg(*error_sum_aggregates(SYSTEM_PREDICTION_COLUMN, USER_PREDICTION_COLUMN))
    )
    partial_sums = per_movie.join(catalog, "movieid", "left").select(
        inline(report_groups), *ERROR_SUMS
    )
    return (
        add_placeholder_groups(partial_sums, "level", ["global"])
        .groupBy("level", "member")
        .agg(*merge_error_sums())
        .select("level", "member", *error_metrics())
    )


def compute_error_by_segment(beliefs: DataFrame) -> DataFrame:
    """Compute error metrics over a cube of study month, source list and certainty; ``all`` marks a subtotal."""
    labels = [
        coalesce(col(column).cast("string"), lit("unknown")).alias(name)
        for name, column in _SEGMENTS.items()
    ]
    per_segment = (
        filter_scorable_beliefs(beliefs)
        .groupBy(*_SEGMENTS.values())
        .agg(*error_sum_aggregates(SYSTEM_PREDICTION_COLUMN, USER_PREDICTION_COLUMN))
    )
    cube = (
        per_segment.select(*labels, *ERROR_SUMS)
        .cube(*_SEGMENTS)
        .agg(*merge_error_sums())
    )
    return cube.fillna("all", subset=list(_SEGMENTS)).select(
        *_SEGMENTS, *error_metrics()
    )


def compute_error_by_popularity(beliefs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute error metrics by the order of magnitude of the movie's rating count strictly before each belief."""
    event_columns = ["movieid", "tstamp"]
    predictions = filter_not_null(
        filter_scorable_beliefs(beliefs), *event_columns
    ).select(*event_columns, SYSTEM_PREDICTION_COLUMN, USER_PREDICTION_COLUMN)
    rating_events = filter_in_range_ratings(ratings).select(*event_columns)
    belief_time_ranges = predictions.groupBy("movieid").agg(
        F.min("tstamp").alias("first_asked"), F.max("tstamp").alias("last_asked")
    )
    # Only ratings between a movie's first and last belief need their own timestamp. Earlier ones are aggregated
    # into one row with a null timestamp, which sorts first. Later ones cannot affect the result and are dropped.
    rating_counts = (
        skew_aware_join(rating_events, belief_time_ranges, ["movieid"])
        .filter("tstamp < last_asked")
        .groupBy(
            "movieid", expr("if(tstamp < first_asked, NULL, tstamp)").alias("tstamp")
        )
        .agg(count("*").alias("arrived"))
    )
    beliefs_first_order = ["tstamp", isnotnull("arrived")]
    running_totals = {"evidence": cumulative_sum(col("arrived"))}
    timeline = add_running_totals(
        union_by_name([predictions, rating_counts]),
        ["movieid"],
        beliefs_first_order,
        running_totals,
        union_by_name([predictions, rating_events]),
    )
    observations, *metrics = error_metrics()
    return (
        timeline.filter("arrived IS NULL")
        .groupBy(magnitude_band("evidence").alias("band"))
        .agg(
            count_distinct("movieid").alias("movies"),
            *error_sum_aggregates(SYSTEM_PREDICTION_COLUMN, USER_PREDICTION_COLUMN),
        )
        .select("band", observations, "movies", *metrics)
    )


def compute_error_distribution(beliefs: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute a histogram of signed error per genre in half-star buckets, with shares and cumulative shares."""
    error = col(SYSTEM_PREDICTION_COLUMN) - col(USER_PREDICTION_COLUMN)
    # Doubles of magnitude 2**52 or more are already integers, and flooring them could overflow a bigint.
    bucket = when(F.abs(error) < 2.0**52, floor(2 * error) / 2).otherwise(error)
    histogram = (
        filter_finite_beliefs(beliefs)
        .groupBy("movieid", bucket.alias("error_from"))
        .count()
        .join(get_movie_genres(movies), "movieid")
        .groupBy("genre", "error_from")
        .agg(F.sum("count").alias("observations"))
    )
    genre_window = Window.partitionBy("genre")
    genre_total = F.sum("observations").over(genre_window)
    return histogram.select(
        "*",
        (col("observations") / genre_total).alias("share"),
        (
            F.sum("observations").over(genre_window.orderBy("error_from")) / genre_total
        ).alias("cumulative_share"),
    )


def estimate_error_quantiles(beliefs: DataFrame, movies: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 absolute error per genre. Only small quantile summaries are shuffled."""
    errors = filter_finite_beliefs(beliefs).select(
        "movieid",
        F.abs(col(SYSTEM_PREDICTION_COLUMN) - col(USER_PREDICTION_COLUMN)).alias(
            "error"
        ),
    )
    quantiles = percentile_approx(
        "error", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        skew_aware_join(errors, get_movie_genres(movies), ["movieid"])
        .groupBy("genre")
        .agg(
            count("*").alias("observations"),
            *[quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)],
        )
    )


def estimate_standard_errors(beliefs: DataFrame) -> DataFrame:
    """Estimate each metric and its standard error. Bootstraps by user, since a user's answers are not independent."""
    per_user = (
        filter_not_null(filter_finite_beliefs(beliefs), "userid")
        .groupBy("userid")
        .agg(*error_sum_aggregates(SYSTEM_PREDICTION_COLUMN, USER_PREDICTION_COLUMN))
    )
    replicates = resampled_sums(
        per_user.withColumn("users", lit(1)), "userid", [*ERROR_SUMS, "users"]
    )
    replicate_metrics = replicates.select(
        "replicate", "users", *error_metrics()
    ).unpivot(["replicate", "users"], list(METRICS), "metric", "value")
    estimate, std_error = estimate_and_error("value")
    user_count, _ = estimate_and_error("users")
    return (
        add_placeholder_groups(replicate_metrics, "metric", METRICS)
        .groupBy("metric")
        .agg(
            estimate.alias("estimate"),
            coalesce(user_count, lit(0)).alias("users"),
            std_error.alias("std_error"),
        )
    )
