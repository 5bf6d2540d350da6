"""Entry points that evaluate the current recommender on the feeds in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmart.evaluation import consistency, expectations, exposure, funnel
from reelmart.sources.feeds import (
    BELIEFS,
    MOVIES,
    RECOMMENDATIONS,
    read_feed,
    read_ratings,
)
from reelmart.storage.warehouse import Warehouse


def recommender_evaluation_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a report of recommender error against expected ratings: overall, per genre and per movie."""
    report = expectations.build_evaluation_report(
        read_feed(spark, data_dir, BELIEFS), read_feed(spark, data_dir, MOVIES)
    )
    return (warehouse or Warehouse.scratch(spark)).reports.replace(
        "recommender_evaluation", report
    )


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four error metrics for every combination of study month, source list and user certainty."""
    return expectations.compute_error_by_segment(read_feed(spark, data_dir, BELIEFS))


def error_by_movie_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the cold-start effect: error by a movie's rating count at prediction time."""
    return expectations.compute_error_by_popularity(
        read_feed(spark, data_dir, BELIEFS), read_ratings(spark, data_dir)
    )


def error_distribution_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of signed error per genre."""
    return expectations.compute_error_distribution(
        read_feed(spark, data_dir, BELIEFS), read_feed(spark, data_dir, MOVIES)
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 absolute error per genre."""
    return expectations.estimate_error_quantiles(
        read_feed(spark, data_dir, BELIEFS), read_feed(spark, data_dir, MOVIES)
    )


def approx_metric_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the four error metrics with bootstrap standard errors clustered by user."""
    return expectations.estimate_standard_errors(read_feed(spark, data_dir, BELIEFS))


def recommendation_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly catalogue coverage and Gini coefficient of recommendations."""
    return exposure.compute_concentration(
        read_feed(spark, data_dir, RECOMMENDATIONS), read_feed(spark, data_dir, MOVIES)
    )


def rating_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure irreducible error: how much users deviate from their own previous rating of a movie."""
    return consistency.compute_rating_consistency(
        read_ratings(spark, data_dir), read_feed(spark, data_dir, BELIEFS)
    )


def expectation_watch_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the expectation-to-watch funnel to show how often highly anticipated movies are never recommended."""
    beliefs = read_feed(spark, data_dir, BELIEFS)
    recommendations = read_feed(spark, data_dir, RECOMMENDATIONS)
    return funnel.build_watch_funnel(
        beliefs, read_ratings(spark, data_dir), recommendations
    )
