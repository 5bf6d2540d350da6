"""Entry points that run user, movie and genre analytics on the feeds in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmart.analytics import genres, movies, study, users
from reelmart.sources.feeds import (
    BELIEFS,
    ELICITATION,
    MOVIES,
    USER_FEEDS,
    read_feed,
    read_feeds,
    read_ratings,
)
from reelmart.storage.warehouse import Warehouse


def user_kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise user KPIs by activity band: no ratings, 1 to 9, 10 to 99 and so on."""
    return users.summarise_activity_bands(read_feeds(spark, data_dir, *USER_FEEDS))


def user_engagement_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for user cohorts defined by the month of their first rating."""
    return users.build_engagement_cohorts(read_ratings(spark, data_dir))


def approx_active_users(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write daily HLL sketches of users and use them to estimate daily, weekly and monthly active users."""
    reports = (warehouse or Warehouse.scratch(spark)).reports
    sketches = users.build_daily_user_sketches(read_feeds(spark, data_dir, *USER_FEEDS))
    return users.estimate_active_users(reports.replace("daily_user_sketches", sketches))


def movie_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise ratings, expected ratings, recommender error, exposure and study picks per movie."""
    return movies.build_scorecard(read_feeds(spark, data_dir))


def top_movies_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated movies per genre among those with more than fifty ratings."""
    return movies.get_top_movies_by_genre(
        read_ratings(spark, data_dir), read_feed(spark, data_dir, MOVIES)
    )


def top_10_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the top-ten ranking as of the end of each month."""
    return movies.build_chart_history(
        read_ratings(spark, data_dir), read_feed(spark, data_dir, MOVIES)
    )


def genre_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up genre performance by month, quarter, year and all time, per rating source and overall."""
    return genres.rollup_by_period(
        read_ratings(spark, data_dir), read_feed(spark, data_dir, MOVIES)
    )


def elicitation_response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, response rates and watch rates for the selected movies per study month and source list."""
    return study.compute_response_rates(
        read_feed(spark, data_dir, ELICITATION), read_feed(spark, data_dir, BELIEFS)
    )
