"""User activity and retention metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    months_between,
    percentile,
    sequence,
    when,
)

from reelmart.functions.dates import day_of, month_of
from reelmart.functions.numeric import magnitude_band
from reelmart.functions.ratings import is_on_scale
from reelmart.operators.reshape import union_by_name
from reelmart.operators.sketches import distinct_sketch
from reelmart.sources.feeds import (
    BELIEFS,
    RECOMMENDATIONS,
    USER_FEEDS,
    Feeds,
    union_ratings,
    union_feeds,
)
from reelmart.sources.usable import filter_not_null


def summarise_activity_bands(feeds: Feeds) -> DataFrame:
    """Summarise user KPIs by the order of magnitude of each user's rating count."""
    activity = union_by_name(
        [
            union_ratings(feeds).select(
                "userid", when(is_on_scale("rating"), col("rating")).alias("rating")
            ),
            feeds[BELIEFS].select(
                "userid", expr("if(isseen = 1, movieid, NULL) AS seen_movie")
            ),
            feeds[RECOMMENDATIONS].select("userid"),
        ]
    )
    per_user = (
        filter_not_null(activity, "userid")
        .groupBy("userid")
        .agg(
            count("rating").alias("ratings"),
            avg("rating").alias("mean"),
            count_distinct("seen_movie").alias("seen"),
        )
    )
    # N ratings yield at most sqrt(2N) distinct per-user counts, so this small histogram is enough for an exact median.
    histogram = per_user.groupBy("ratings").agg(
        count("*").alias("members"),
        F.sum("mean").alias("means"),
        F.sum("seen").alias("seen"),
    )
    return histogram.groupBy(magnitude_band("ratings").alias("band")).agg(
        F.sum("members").alias("users"),
        F.sum(col("members") * col("ratings")).alias("total_ratings"),
        percentile("ratings", 0.5, col("members")).alias("median_ratings"),
        (F.sum("means") / F.sum("members")).alias("avg_user_rating"),
        (F.sum("seen") / F.sum("members")).alias("avg_movies_seen"),
    )


def build_engagement_cohorts(ratings: DataFrame) -> DataFrame:
    """Compute monthly active users and retention for cohorts defined by the month of each user's first rating."""
    user_months = (
        filter_not_null(ratings, "userid", "tstamp")
        .groupBy("userid", month_of("tstamp").alias("active"))
        .count()
    )
    cohort_activity = (
        user_months.withColumn(
            "cohort_month", F.min("active").over(Window.partitionBy("userid"))
        )
        .groupBy(
            "cohort_month",
            months_between("active", "cohort_month")
            .cast("bigint")
            .alias("months_since"),
        )
        .agg(count("*").alias("active_users"), F.sum("count").alias("total_ratings"))
    )
    # Every user is active in their cohort's first month, so the maximum active user count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_users"),
        "active_users",
        "total_ratings",
        (col("active_users") / cohort_size).alias("retention"),
    )


def build_daily_user_sketches(feeds: Feeds) -> DataFrame:
    """Aggregate the user feeds by date into an exact row count and an HLL sketch of user ids."""
    events = union_feeds(
        feeds, USER_FEEDS, "userid", day_of("tstamp").alias("full_date")
    )
    return (
        filter_not_null(events, "userid", "full_date")
        .groupBy("full_date")
        .agg(count("*").alias("total_rows"), distinct_sketch("userid").alias("users"))
    )


def estimate_active_users(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct users over rolling windows ending on each date, using only the daily sketches."""
    exploded_sketches = sketches.withColumn(
        "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(when(col("age") < days, col("users")))).alias(
            f"users_{days}d"
        )
        for days in window_days
    ]
    return (
        exploded_sketches.groupBy(date_add("full_date", "age").alias("full_date"))
        .agg(expr("max(total_rows) FILTER (WHERE age = 0) AS total_rows"), *estimates)
        .filter("total_rows IS NOT NULL")
    )
