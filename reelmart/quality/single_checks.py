"""Entry points that run a single data quality check on the feeds in a data directory, to investigate one finding.

If a warehouse is given, the check reads the model stored there. Otherwise it derives only the dimensions and
keys it needs from the feeds.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from reelmart.model.dimensions import DIM_DATE, DIM_MOVIE, DIM_USER, DIMENSIONS
from reelmart.model.star import derive_model, get_referenced_keys
from reelmart.quality.audit import load_audit_tables
from reelmart.quality.suite import CHECKS
from reelmart.sources.feeds import (
    BELIEFS,
    MOVIES,
    RATING_FEEDS,
    RECOMMENDATIONS,
    TIMESTAMPED_FEEDS,
    USER_FEEDS,
    read_feeds,
)
from reelmart.storage.warehouse import Warehouse

_RATINGS = (MOVIES, *RATING_FEEDS)
_BELIEFS = (MOVIES, BELIEFS)
_RECOMMENDATIONS = (MOVIES, RECOMMENDATIONS)


def dq_movie_duplicate_id(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count duplicated movie IDs in the movie dimension."""
    return _run(spark, data_dir, warehouse, "movie_duplicate_id", [MOVIES], DIM_MOVIE)


def dq_movie_duplicate_sk(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count duplicated surrogate keys in the movie dimension."""
    return _run(spark, data_dir, warehouse, "movie_duplicate_sk", [MOVIES], DIM_MOVIE)


def dq_movie_nulls(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count null IDs, surrogate keys and titles in the movie dimension."""
    return _run(spark, data_dir, warehouse, "movie_nulls", [MOVIES], DIM_MOVIE)


def dq_movie_count(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compare the catalogue's distinct ID count with the movie dimension's row count."""
    return _run(spark, data_dir, warehouse, "movie_count", [MOVIES], DIM_MOVIE)


def dq_user_duplicate_id(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count duplicated user IDs in the user dimension."""
    return _run(spark, data_dir, warehouse, "user_duplicate_id", USER_FEEDS, DIM_USER)


def dq_user_duplicate_sk(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count duplicated surrogate keys in the user dimension."""
    return _run(spark, data_dir, warehouse, "user_duplicate_sk", USER_FEEDS, DIM_USER)


def dq_user_nulls(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count null IDs and surrogate keys in the user dimension."""
    return _run(spark, data_dir, warehouse, "user_nulls", USER_FEEDS, DIM_USER)


def dq_user_count(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compare the feeds' distinct user count with the user dimension's row count."""
    return _run(spark, data_dir, warehouse, "user_count", USER_FEEDS, DIM_USER)


def dq_date_duplicate_date(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count duplicated dates in the date dimension."""
    return _run(
        spark, data_dir, warehouse, "date_duplicate_date", TIMESTAMPED_FEEDS, DIM_DATE
    )


def dq_date_duplicate_sk(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count duplicated surrogate keys in the date dimension."""
    return _run(
        spark, data_dir, warehouse, "date_duplicate_sk", TIMESTAMPED_FEEDS, DIM_DATE
    )


def dq_date_nulls(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count null surrogate keys and dates in the date dimension."""
    return _run(spark, data_dir, warehouse, "date_nulls", TIMESTAMPED_FEEDS, DIM_DATE)


def dq_date_count(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compare the feeds' distinct date count with the date dimension's row count."""
    return _run(spark, data_dir, warehouse, "date_count", TIMESTAMPED_FEEDS, DIM_DATE)


def dq_rating_null_keys(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count null user, movie and date foreign keys in the rating fact table."""
    return _run(spark, data_dir, warehouse, "rating_null_keys", _RATINGS, *DIMENSIONS)


def dq_rating_range(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count ratings below 0 or above 5."""
    return _run(spark, data_dir, warehouse, "rating_range", _RATINGS)


def dq_rating_sources(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count rating facts by source."""
    return _run(spark, data_dir, warehouse, "rating_sources", _RATINGS)


def dq_rating_count(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compare the combined row count of both rating feeds with that of their fact table."""
    return _run(spark, data_dir, warehouse, "rating_count", _RATINGS, DIM_MOVIE)


def dq_rating_grain(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count duplicated (user, movie, timestamp) keys in the rating fact table."""
    return _run(
        spark, data_dir, warehouse, "rating_grain", _RATINGS, DIM_USER, DIM_MOVIE
    )


def dq_belief_null_keys(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count null user, movie and date foreign keys in the belief fact table."""
    return _run(spark, data_dir, warehouse, "belief_null_keys", _BELIEFS, *DIMENSIONS)


def dq_belief_null_measures(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count null user and system predictions in the belief fact table."""
    return _run(spark, data_dir, warehouse, "belief_null_measures", _BELIEFS)


def dq_belief_seen_values(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count belief facts by ``is_seen`` code."""
    return _run(spark, data_dir, warehouse, "belief_seen_values", _BELIEFS)


def dq_belief_certainty_values(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count belief facts by certainty code."""
    return _run(spark, data_dir, warehouse, "belief_certainty_values", _BELIEFS)


def dq_belief_count(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compare the row counts of the belief feed and its fact table."""
    return _run(spark, data_dir, warehouse, "belief_count", _BELIEFS, DIM_MOVIE)


def dq_belief_grain(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count duplicated (user, movie, timestamp) keys in the belief fact table."""
    return _run(
        spark, data_dir, warehouse, "belief_grain", _BELIEFS, DIM_USER, DIM_MOVIE
    )


def dq_recommendation_null_keys(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count null user, movie and date foreign keys in the recommendation fact table."""
    return _run(
        spark,
        data_dir,
        warehouse,
        "recommendation_null_keys",
        _RECOMMENDATIONS,
        *DIMENSIONS,
    )


def dq_recommendation_range(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count served predictions below 0 or above 5."""
    return _run(spark, data_dir, warehouse, "recommendation_range", _RECOMMENDATIONS)


def dq_recommendation_count(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compare the row counts of the recommendation feed and its fact table."""
    return _run(
        spark, data_dir, warehouse, "recommendation_count", _RECOMMENDATIONS, DIM_MOVIE
    )


def dq_recommendation_grain(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count duplicated (user, movie, timestamp) keys in the recommendation fact table."""
    return _run(
        spark,
        data_dir,
        warehouse,
        "recommendation_grain",
        _RECOMMENDATIONS,
        DIM_USER,
        DIM_MOVIE,
    )


def dq_user_coverage(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compare each fact table's distinct user count with the user dimension's row count."""
    return _run_coverage(spark, data_dir, warehouse, "user_coverage", DIM_USER)


def dq_movie_coverage(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compare each fact table's distinct movie count with the movie dimension's row count."""
    return _run_coverage(spark, data_dir, warehouse, "movie_coverage", DIM_MOVIE)


def dq_date_coverage(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compare each fact table's distinct date count with the date dimension's row count."""
    return _run_coverage(spark, data_dir, warehouse, "date_coverage", DIM_DATE)


def dq_orphan_users(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count rating facts whose user key is not in the dimension."""
    return _run(spark, data_dir, warehouse, "orphan_users", _RATINGS, DIM_USER)


def dq_orphan_movies(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count rating facts whose movie key is not in the dimension."""
    return _run(spark, data_dir, warehouse, "orphan_movies", _RATINGS, DIM_MOVIE)


def dq_orphan_dates(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count rating facts whose date key is not in the dimension."""
    return _run(spark, data_dir, warehouse, "orphan_dates", _RATINGS, DIM_DATE)


def dq_rating_rule(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count ratings outside the 0.5 to 5 rating scale."""
    return _run(spark, data_dir, warehouse, "rating_rule", _RATINGS)


def dq_rating_invalid_values(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List rating values below 0 or above 5 with their frequencies."""
    return _run(spark, data_dir, warehouse, "rating_invalid_values", _RATINGS)


def dq_belief_rules(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count predictions outside the rating scale and invalid ``is_seen`` codes in the belief fact table."""
    return _run(spark, data_dir, warehouse, "belief_rules", _BELIEFS)


def dq_recommendation_rule(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count served predictions outside the 0.5 to 5 rating scale."""
    return _run(spark, data_dir, warehouse, "recommendation_rule", _RECOMMENDATIONS)


def dq_belief_distribution(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the 20 most frequent pairs of user and system predictions, rounded to one decimal place."""
    return _run(spark, data_dir, warehouse, "belief_distribution", _BELIEFS)


def dq_recommendation_distribution(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return a histogram of served predictions, rounded to one decimal place."""
    return _run(
        spark, data_dir, warehouse, "recommendation_distribution", _RECOMMENDATIONS
    )


def dq_rating_monthly(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count rating facts by month."""
    return _run(spark, data_dir, warehouse, "rating_monthly", _RATINGS, DIM_DATE)


def dq_recommendation_monthly(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count recommendation facts by month."""
    return _run(
        spark, data_dir, warehouse, "recommendation_monthly", _RECOMMENDATIONS, DIM_DATE
    )


def _run(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    check: str,
    sources: Iterable[str],
    *keyed_by: str,
) -> DataFrame:
    if warehouse:
        return CHECKS[check].run(load_audit_tables(warehouse, data_dir))
    feeds = read_feeds(spark, data_dir, *sources)
    return CHECKS[check].run({**feeds, **derive_model(feeds, *keyed_by)})


def _run_coverage(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    check: str,
    name: str,
) -> DataFrame:
    if warehouse:
        return CHECKS[check].run(load_audit_tables(warehouse, data_dir))
    feeds = read_feeds(spark, data_dir)
    dimension = DIMENSIONS[name].build(feeds)
    return CHECKS[check].run(
        {name: dimension, **get_referenced_keys(feeds, name, dimension)}
    )
