"""Entry points for data quality checks on the feeds in a data directory and the model built from them.

These reports group the suite's checks by subject. :mod:`reelmart.quality.single_checks` runs them individually.
If a warehouse is provided, they read its stored model and build only the missing tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring_index

from reelmart.model.dimensions import DIM_DATE, DIM_MOVIE, DIM_USER, DIMENSIONS
from reelmart.model.facts import (
    FACT_BELIEF,
    FACT_RATING,
    FACT_RECOMMENDATION,
    FACTS,
    count_rows_per_month,
)
from reelmart.model.star import (
    Tables,
    derive_dimensions,
    derive_model,
    ensure_model,
    get_referenced_keys,
)
from reelmart.operators.checks import compute_metrics, monthly_volume
from reelmart.operators.reshape import union_by_name, union_with_label
from reelmart.operators.sketches import find_heavy_hitters, profile_columns
from reelmart.quality import monitors
from reelmart.quality.audit import AuditResult, run_audit, load_audit_tables
from reelmart.quality.suite import CHECKS, METRIC_LABELS, build_check_metrics
from reelmart.sources.feeds import (
    BELIEFS,
    MOVIES,
    RATING_FEEDS,
    RECOMMENDATIONS,
    TIMESTAMPED_FEEDS,
    USER_FEEDS,
    read_feed,
    read_feeds,
    read_ratings,
)
from reelmart.storage.scratch import staged
from reelmart.storage.warehouse import Warehouse

# Minimum share of rating rows for a user or movie to count as a heavy hitter.
HEAVY_SHARE = 0.005


def quality_audit(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run all 41 checks on the stored model, persist the results and summarise them per table."""
    return _audit_model(spark, data_dir, warehouse).summary()


def quality_check_results(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run all 41 checks on the stored model and return their metrics by table and check."""
    return _audit_model(spark, data_dir, warehouse).all_results()


def dq_dim_movie(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check the movie dimension for duplicate keys, nulls and count parity with the catalogue."""
    tables = _load_tables_with_dimension(
        spark, data_dir, warehouse, DIM_MOVIE, [MOVIES]
    )
    return _build_report(
        tables, "movie_duplicate_id", "movie_duplicate_sk", "movie_nulls", "movie_count"
    )


def dq_dim_user(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check the user dimension for duplicate keys, nulls and count parity with the user feeds."""
    tables = _load_tables_with_dimension(
        spark, data_dir, warehouse, DIM_USER, USER_FEEDS
    )
    return _build_report(
        tables, "user_duplicate_id", "user_duplicate_sk", "user_nulls", "user_count"
    )


def dq_dim_date(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check the date dimension for duplicate keys, nulls and count parity with the timestamped feeds."""
    tables = _load_tables_with_dimension(
        spark, data_dir, warehouse, DIM_DATE, TIMESTAMPED_FEEDS
    )
    return _build_report(
        tables, "date_duplicate_date", "date_duplicate_sk", "date_nulls", "date_count"
    )


def dq_fact_user_rating(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check the rating fact for null keys, range, sources, count parity and grain uniqueness."""
    tables = _load_tables_with_fact(spark, data_dir, warehouse, FACT_RATING)
    counts = _build_report(
        tables, "rating_null_keys", "rating_range", "rating_count", "rating_grain"
    )
    return counts.union(CHECKS["rating_sources"].rows(tables))


def dq_fact_belief(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check the belief fact for null keys, null predictions, count parity and grain uniqueness."""
    tables = _load_tables_with_fact(spark, data_dir, warehouse, FACT_BELIEF)
    return _build_report(
        tables,
        "belief_null_keys",
        "belief_null_measures",
        "belief_count",
        "belief_grain",
    )


def dq_fact_recommendation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check the recommendation fact for null keys, prediction range, count parity and grain uniqueness."""
    tables = _load_tables_with_fact(spark, data_dir, warehouse, FACT_RECOMMENDATION)
    return _build_report(
        tables,
        "recommendation_null_keys",
        "recommendation_range",
        "recommendation_count",
        "recommendation_grain",
    )


def dq_belief_code_values(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List the seen codes and the certainty codes of the belief fact with their frequencies."""
    tables = _derive_model_without_keys(spark, data_dir, warehouse, BELIEFS)
    frequencies = [
        CHECKS[name].rows(tables)
        for name in ("belief_seen_values", "belief_certainty_values")
    ]
    return union_by_name(df.toDF("check_type", "code", "qtd") for df in frequencies)


def dq_business_rules(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count out-of-range ratings and invalid seen codes across all three fact tables."""
    tables = _derive_model_without_keys(spark, data_dir, warehouse, *USER_FEEDS)
    issues = _build_report(tables, "rating_rule", "belief_rules", "recommendation_rule")
    return issues.select("check_type", col("value").alias("issues"))


def dq_key_coverage(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compare the number of users, movies and dates referenced by each fact with each dimension's row count."""
    feeds = read_feeds(spark, data_dir)
    tables = (
        load_audit_tables(warehouse, data_dir)
        if warehouse
        else derive_dimensions(feeds, *DIMENSIONS)
    )
    metrics = {}
    for name, check in {
        DIM_USER: "user_coverage",
        DIM_MOVIE: "movie_coverage",
        DIM_DATE: "date_coverage",
    }.items():
        metrics.update(
            build_check_metrics(
                [check], {**get_referenced_keys(feeds, name, tables[name]), **tables}
            )
        )
    metrics_df = compute_metrics(metrics, METRIC_LABELS).withColumn(
        "side", substring_index("measure", "_", 1)
    )
    counts = (
        metrics_df.groupBy("check_type")
        .pivot("side", ["fact", "dim"])
        .agg(F.max("value"))
    )
    return counts.toDF("check_type", "fact_keys", "dim_keys")


def dq_monthly_volume(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return monthly row counts for the rating and recommendation facts."""
    facts = (FACT_RATING, FACT_RECOMMENDATION)
    if warehouse:
        tables = load_audit_tables(warehouse, data_dir)
        volumes = {
            name: monthly_volume(
                tables[name], tables[DIM_DATE], "date_sk", "total_rows"
            )
            for name in facts
        }
    else:
        feeds = read_feeds(spark, data_dir, MOVIES, *RATING_FEEDS, RECOMMENDATIONS)
        volumes = {
            name: count_rows_per_month(
                FACTS[name].events(feeds), feeds[MOVIES], "total_rows"
            )
            for name in facts
        }
    return union_with_label(volumes, "fact_name").orderBy("year", "month", "fact_name")


def dq_unknown_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unmatched movie ids that cause null movie keys, so that the catalogue can be corrected."""
    return monitors.find_unknown_movies(read_feeds(spark, data_dir))


def dq_repeated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate catalogue ids that cause the fact tables to have more rows than the feeds."""
    return monitors.find_duplicate_movies(
        read_feeds(spark, data_dir, MOVIES, *USER_FEEDS)
    )


def dq_watch_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why watch dates are null in the belief fact, and how many of them could be repaired."""
    return monitors.count_watch_date_states(read_feed(spark, data_dir, BELIEFS))


def dq_daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a feed is missing, or its volume drops or spikes relative to the previous four weeks."""
    return monitors.daily_volume_alerts(read_feeds(spark, data_dir, *USER_FEEDS))


def dq_prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the distribution of served predictions."""
    return monitors.prediction_drift(read_feed(spark, data_dir, RECOMMENDATIONS))


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed in one pass: row count, null count and approximate distinct count per column."""
    profiles = {
        name: profile_columns(feed)
        for name, feed in read_feeds(spark, data_dir).items()
    }
    return union_with_label(profiles, "table_name")


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and movies that each account for at least 0.5% of all rating rows."""
    return find_heavy_hitters(
        read_ratings(spark, data_dir),
        {"user": "userid", "movie": "movieid"},
        HEAVY_SHARE,
    )


def _audit_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> AuditResult:
    warehouse = warehouse or Warehouse.scratch(spark)
    feeds = read_feeds(spark, data_dir)
    return run_audit(warehouse.quality, ensure_model(warehouse.model, feeds), feeds)


def _load_tables_with_dimension(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    dimension: str,
    sources: Iterable[str],
) -> Tables:
    if warehouse:
        return load_audit_tables(warehouse, data_dir)
    feeds = read_feeds(spark, data_dir, *sources)
    return {**feeds, **derive_dimensions(feeds, dimension)}


def _load_tables_with_fact(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None, fact: str
) -> Tables:
    """Load the feeds and a fact table. A derived fact is materialised because its checks read it several times."""
    if warehouse:
        return load_audit_tables(warehouse, data_dir)
    feeds = read_feeds(spark, data_dir, MOVIES, *FACTS[fact].feeds)
    return {**feeds, fact: staged(derive_model(feeds, *DIMENSIONS)[fact])}


def _derive_model_without_keys(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None, *sources: str
) -> Tables:
    if warehouse:
        return load_audit_tables(warehouse, data_dir)
    return derive_model(read_feeds(spark, data_dir, MOVIES, *sources))


def _build_report(tables: Tables, *checks: str) -> DataFrame:
    return compute_metrics(build_check_metrics(checks, tables), METRIC_LABELS).select(
        "check_type", "measure", "value"
    )
