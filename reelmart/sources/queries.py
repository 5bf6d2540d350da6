"""Entry points that load landed files from a data directory into a warehouse (a scratch warehouse by default)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators.reshape import union_with_label
from reelmart.sources.deliveries import (
    LEDGER,
    append_files,
    read_landed_files,
    reload_feeds,
)
from reelmart.sources.feeds import (
    BELIEFS,
    FEED_COLUMNS,
    ELICITATION,
    HISTORY,
    MOVIES,
    RATING_FEEDS,
    RECOMMENDATIONS,
)
from reelmart.storage.warehouse import Layer, Warehouse


def landed_files_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally load new landed files into their feed tables, and return the status of every file."""
    layer = (warehouse or Warehouse.scratch(spark)).layer("landed")
    with layer.change() as txn:
        append_files(txn, read_landed_files(spark, data_dir))
    return layer.read(LEDGER).drop("landed_at")


def raw_movies_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the landed movie catalog files and publish the raw movie table."""
    return _reload_landed_tables(
        spark, data_dir, warehouse, [MOVIES], "movie_files"
    ).published(MOVIES)


def raw_ratings_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the landed rating files, publish a raw table per feed, and return the union of both tables."""
    layer = _reload_landed_tables(
        spark, data_dir, warehouse, list(RATING_FEEDS), "rating_files"
    )
    ratings = union_with_label(
        {feed: layer.published(feed) for feed in RATING_FEEDS}, "feed"
    )
    return ratings.select("file_id", "feed", *FEED_COLUMNS[HISTORY])


def raw_beliefs_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the landed study response files and publish the raw belief table."""
    return _reload_landed_tables(
        spark, data_dir, warehouse, [BELIEFS], "belief_files"
    ).published(BELIEFS)


def raw_elicitation_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the landed lists of movies selected for the study and publish the raw elicitation table."""
    return _reload_landed_tables(
        spark, data_dir, warehouse, [ELICITATION], "elicitation_files"
    ).published(ELICITATION)


def raw_recommendations_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the landed files of served recommendations and publish the raw recommendation table."""
    return _reload_landed_tables(
        spark, data_dir, warehouse, [RECOMMENDATIONS], "recommendation_files"
    ).published(RECOMMENDATIONS)


def _reload_landed_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    feeds: list[str],
    report: str,
) -> Layer:
    """Reload ``feeds`` into the delivered layer, which keeps landed data separate from the raw layer's full extracts."""
    layer = (warehouse or Warehouse.scratch(spark)).layer("delivered")
    reload_feeds(layer, read_landed_files(spark, data_dir), feeds, report)
    return layer
