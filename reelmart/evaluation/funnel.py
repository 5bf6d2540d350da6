"""Conversion funnel for unseen movies: expected rating, optional recommendation, then watch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    struct,
    when,
)

from reelmart.functions.ratings import is_on_scale
from reelmart.operators.joins import skew_aware_join
from reelmart.operators.reshape import union_by_name, union_with_label
from reelmart.sources.usable import (
    USER_PREDICTION_COLUMN,
    GRAIN,
    USER_MOVIE_KEY,
    filter_in_range_ratings,
    filter_not_null,
)
from reelmart.storage.scratch import staged


def build_watch_funnel(
    beliefs: DataFrame, ratings: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Count recommended cases, and cases watched with or without a recommendation, per expected rating.

    A case is a user's earliest expected rating for an unseen movie, with timestamp ties broken by the highest rating.
    It counts as watched if the user later rates the movie or reports having seen it, and as recommended if the movie
    was served to them after the expectation and before any such watch event.
    """
    expectations = (
        filter_not_null(beliefs, *GRAIN)
        .filter("isseen = 0")
        .filter(is_on_scale(USER_PREDICTION_COLUMN))
    )
    first_expectation = F.min(
        struct("tstamp", (-col(USER_PREDICTION_COLUMN)).alias("negated"))
    ).alias("first")
    cases = staged(
        expectations.groupBy(*USER_MOVIE_KEY)
        .agg(first_expectation)
        .selectExpr(
            *USER_MOVIE_KEY, "first.tstamp stated_at", "-first.negated expected_rating"
        )
    )
    watch_events = union_by_name(
        [
            filter_in_range_ratings(ratings).select(*GRAIN),
            beliefs.filter("isseen = 1").select(*GRAIN),
        ]
    )
    steps = {"watched_at": watch_events, "served_at": recommendations.select(*GRAIN)}
    subsequent_events = skew_aware_join(
        filter_not_null(union_with_label(steps, "step"), *GRAIN), cases, USER_MOVIE_KEY
    ).filter("tstamp > stated_at")
    first_step_times = [
        F.min(when(col("step") == step, col("tstamp"))).alias(step) for step in steps
    ]
    funnel = cases.join(
        subsequent_events.groupBy(*USER_MOVIE_KEY).agg(*first_step_times),
        USER_MOVIE_KEY,
        "left",
    )

    is_watched = isnotnull("watched_at")
    is_recommended = isnotnull("served_at") & (
        ~is_watched | expr("served_at < watched_at")
    )
    return funnel.groupBy("expected_rating").agg(
        count("*").alias("cases"),
        count_if(is_recommended).alias("recommended"),
        count_if(is_watched & is_recommended).alias("watched_recommended"),
        count_if(is_watched & ~is_recommended).alias("watched_unprompted"),
        count_if(~is_watched & ~is_recommended).alias("untouched"),
        avg(is_watched.cast("double")).alias("watch_rate"),
    )
