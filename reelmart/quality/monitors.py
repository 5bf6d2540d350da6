"""Raw feed monitors for catalogue gaps, invalid watch dates, daily volume anomalies and prediction drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    floor,
    isnull,
    lead,
    least,
    lit,
    regexp_extract,
    sequence,
    struct,
    translate,
    unix_date,
    when,
)

from reelmart.functions.dates import day_of, month_of, parse_strict_date, year_and_month
from reelmart.functions.ratings import MAX_RATING, MIN_RATING, is_on_scale
from reelmart.operators.checks import value_counts
from reelmart.operators.joins import skew_aware_join
from reelmart.operators.reshape import union_with_label
from reelmart.sources.feeds import (
    BELIEFS,
    ELICITATION,
    MOVIES,
    RATING_FEEDS,
    RECOMMENDATIONS,
    TIMESTAMPED_FEEDS,
    USER_FEEDS,
    Feeds,
)
from reelmart.sources.usable import GRAIN, get_catalog_ids, filter_not_null

_ROW_COUNTS = {
    "rating_rows": RATING_FEEDS,
    "belief_rows": (BELIEFS,),
    "elicitation_rows": (ELICITATION,),
    "recommendation_rows": (RECOMMENDATIONS,),
}


def find_unknown_movies(feeds: Feeds) -> DataFrame:
    """Return usage statistics for each movie id, including null, that is in the feeds but not in the catalogue."""
    events = union_with_label(
        {feed: feeds[feed] for feed in TIMESTAMPED_FEEDS}, "feed"
    ).select("feed", *GRAIN)
    unmatched_df = skew_aware_join(
        events, get_catalog_ids(feeds[MOVIES]), ["movieid"], "left_anti"
    )
    return unmatched_df.groupBy("movieid").agg(
        *[
            count_if(col("feed").isin(*sources)).alias(name)
            for name, sources in _ROW_COUNTS.items()
        ],
        count_distinct("userid").alias("users"),
        F.min("tstamp").alias("first_seen"),
        F.max("tstamp").alias("last_seen"),
    )


def find_duplicate_movies(feeds: Feeds) -> DataFrame:
    """Return duplicate movie ids in the catalogue and the number of extra fact rows caused by the join fan-out.

    ``variants`` counts the distinct (title, genres) pairs per id; 1 means that the records are exact duplicates.
    """
    duplicates = (
        filter_not_null(feeds[MOVIES], "movieid")
        .groupBy("movieid")
        .agg(
            count("*").alias("listings"),
            count_distinct(struct("title", "genres")).alias("variants"),
        )
        .filter("listings > 1")
    )
    fact_sources = {
        name: sources
        for name, sources in _ROW_COUNTS.items()
        if ELICITATION not in sources
    }
    usage_counts = (
        union_with_label(
            {feed: feeds[feed].select("movieid") for feed in USER_FEEDS}, "feed"
        )
        .groupBy("movieid")
        .agg(
            *[
                count_if(col("feed").isin(*sources)).alias(name)
                for name, sources in fact_sources.items()
            ]
        )
    )
    surplus_columns = [
        expr(f"coalesce({name}, 0) * (listings - 1) AS surplus_{name}")
        for name in fact_sources
    ]
    return duplicates.join(usage_counts, "movieid", "left").select(
        *duplicates.columns, *surplus_columns
    )


def count_watch_date_states(beliefs: DataFrame) -> DataFrame:
    """Count answers by seen code and watch date ``state``. The belief fact silently nulls unparseable dates.

    A date is ``repairable`` if it fails to parse only because of slashes, padding or a trailing time, and
    ``after_answer`` if it parses but is later than the date of the answer.
    """
    normalised_date = regexp_extract(
        translate("watchdate", "/", "-"), r"\A\s*(\d{4}-\d\d?-\d\d?)(?:[T\s]|\z)", 1
    )
    state = (
        when(isnull("watchdate") | (col("watchdate") == ""), "missing")
        .when(parse_strict_date("watchdate") > day_of("tstamp"), "after_answer")
        .when(parse_strict_date("watchdate").isNotNull(), "sound")
        .when(parse_strict_date("tidied").isNotNull(), "repairable")
        .otherwise("unreadable")
    )
    answers = beliefs.withColumn("tidied", normalised_date).select(
        col("isseen").alias("is_seen"), state.alias("state")
    )
    return value_counts(answers, "is_seen", "state", name="answers").orderBy(
        "is_seen", "state"
    )


def daily_volume_alerts(
    feeds: Feeds, baseline_days: int = 28, factor: int = 3
) -> DataFrame:
    """Flag days on which a feed has no rows, or is over ``factor`` times above or below its trailing daily mean.

    No alert is raised when the baseline is less than one row per day.
    """
    days = union_with_label(
        {
            feed: feeds[feed].select(day_of("tstamp").alias("day"))
            for feed in USER_FEEDS
        },
        "feed",
    )
    daily_counts = filter_not_null(days, "day").groupBy("feed", "day").count()
    # An empty day can only alert while its baseline window contains rows, so long gaps need not be fully filled.
    next_day = lead("day").over(Window.partitionBy("feed").orderBy("day"))
    fill_to = least(
        coalesce(date_sub(next_day, 1), "day"), date_add("day", baseline_days)
    )
    gap_filled_counts = (
        daily_counts.withColumn("fill_to", fill_to)
        .withColumn("full_date", explode(sequence("day", "fill_to")))
        .select("feed", "full_date", expr("if(full_date = day, count, 0) AS day_rows"))
    )
    baseline_window = (
        Window.partitionBy("feed")
        .orderBy(unix_date("full_date"))
        .rangeBetween(-baseline_days, -1)
    )
    # Scale both sides to the full baseline window so that the comparisons use integer arithmetic.
    baseline_total = col("recent_rows")
    scaled_count = col("day_rows") * baseline_days
    is_drop = scaled_count * factor < baseline_total
    is_spike = scaled_count > baseline_total * factor
    alert = (
        when(scaled_count == 0, "missing").when(is_drop, "drop").when(is_spike, "spike")
    )
    return (
        gap_filled_counts.withColumn(
            "recent_rows", F.sum("day_rows").over(baseline_window)
        )
        .filter((baseline_total >= baseline_days) & alert.isNotNull())
        .select(
            "feed",
            "full_date",
            "day_rows",
            (baseline_total / baseline_days).alias("baseline"),
            alert.alias("alert"),
        )
    )


def prediction_drift(recommendations: DataFrame) -> DataFrame:
    """Compute the month-over-month total variation distance between half-star histograms of the predictions."""
    buckets = range(int(2 * MIN_RATING), int(2 * MAX_RATING) + 1)
    shares = array(
        *[expr(f"count_if(half_stars = {bucket}) / count(*)") for bucket in buckets]
    )
    monthly_stats = (
        filter_not_null(recommendations, "tstamp")
        .filter(is_on_scale("predictedrating"))
        .withColumn("half_stars", floor(2 * col("predictedrating")))
        .groupBy(month_of("tstamp").alias("served"))
        .agg(
            count("*").alias("predictions"),
            avg("predictedrating").alias("mean"),
            shares.alias("shares"),
        )
    )
    # Emit each month twice: as the current month (lag 0), and as the baseline for the next month (lag 1).
    month_pairs = (
        monthly_stats.withColumn("lag", explode(lit([0, 1])))
        .groupBy(add_months("served", "lag").alias("served"))
        .pivot("lag", [0, 1])
        .agg(F.max(struct("predictions", "mean", "shares")))
        .toDF("served", "now", "before")
    )
    l1_distance = expr(
        "aggregate(zip_with(now.shares, before.shares, (a, b) -> abs(a - b)), 0D, (a, b) -> a + b)"
    )
    return month_pairs.filter("now IS NOT NULL").select(
        *year_and_month("served"),
        "now.predictions",
        col("now.mean").alias("avg_prediction"),
        (l1_distance / 2).alias("drift"),
    )
