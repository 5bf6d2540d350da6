"""Entry points that build the star schema from a data directory's feeds, using a scratch warehouse by default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from reelmart.model.dimensions import DIM_DATE, DIM_MOVIE, DIM_USER, DIMENSIONS
from reelmart.model.facts import FACT_BELIEF, FACT_RATING, FACT_RECOMMENDATION, FACTS
from reelmart.model.star import (
    MODEL_TABLES,
    extend_dimensions,
    rebuild,
    store_fact,
    read_model,
)
from reelmart.operators.reshape import union_with_label
from reelmart.sources.feeds import (
    MOVIES,
    TIMESTAMPED_FEEDS,
    USER_FEEDS,
    feed_path,
    read_feeds,
    get_feed_schema,
)
from reelmart.storage.warehouse import Warehouse

_KEY_COUNTS = {"user_sk": "user_keys", "movie_sk": "movie_keys", "date_sk": "date_keys"}


def star_schema_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild and publish all six model tables, and return each stored table's row and distinct key counts."""
    warehouse = warehouse or Warehouse.scratch(spark)
    feeds = read_feeds(spark, data_dir)
    missing_feeds = feeds.keys() - warehouse.raw.snapshot().tables.keys()
    warehouse.raw.publish_files(
        {
            feed: (get_feed_schema(feed), feed_path(data_dir, feed))
            for feed in missing_feeds
        }
    )
    rebuild(warehouse.model, feeds)
    warehouse.model.publish_tables(MODEL_TABLES)
    table_counts = {
        name: _count_rows_and_keys(table)
        for name, table in read_model(warehouse.model.snapshot()).items()
    }
    return union_with_label(table_counts, "table_name").select(
        "table_name", "row_count", *_KEY_COUNTS.values()
    )


def dim_movie(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Materialize the movie dimension: every catalog row, with surrogate keys ordered by id, title and genres."""
    return _materialize_dimension(spark, data_dir, warehouse, DIM_MOVIE, (MOVIES,))


def dim_user(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Materialize the user dimension: every distinct user id in the feeds, with surrogate keys ordered by id."""
    return _materialize_dimension(spark, data_dir, warehouse, DIM_USER, USER_FEEDS)


def dim_date(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Materialize the date dimension: every distinct date in the feeds, with its calendar attributes."""
    return _materialize_dimension(
        spark, data_dir, warehouse, DIM_DATE, TIMESTAMPED_FEEDS
    )


def fact_user_rating(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Materialize the dimensions and the fact table for both rating feeds."""
    return _materialize_fact(spark, data_dir, warehouse, FACT_RATING)


def fact_belief(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Materialize the dimensions and the fact table of belief study responses."""
    return _materialize_fact(spark, data_dir, warehouse, FACT_BELIEF)


def fact_recommendation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Materialize the dimensions and the fact table of served recommendations."""
    return _materialize_fact(spark, data_dir, warehouse, FACT_RECOMMENDATION)


def _count_rows_and_keys(table: DataFrame) -> DataFrame:
    key_counts = [
        count_distinct(key).alias(name)
        for key, name in _KEY_COUNTS.items()
        if key in table.columns
    ]
    return table.agg(count("*").alias("row_count"), *key_counts)


def _materialize_dimension(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    name: str,
    feeds: tuple[str, ...],
) -> DataFrame:
    """Overwrite just this dimension if no fact table depends on its keys; otherwise rebuild the model."""
    model = (warehouse or Warehouse.scratch(spark)).model
    if FACTS.keys() & model.snapshot().tables.keys():
        rebuild(model, read_feeds(spark, data_dir), facts=())
        return model.read(name)
    return model.replace(
        name, DIMENSIONS[name].build(read_feeds(spark, data_dir, *feeds))
    )


def _materialize_fact(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None, name: str
) -> DataFrame:
    """Write a fact table. Dimensions are only appended to, preserving their corrections and other facts' keys."""
    feeds = read_feeds(spark, data_dir)
    with (warehouse or Warehouse.scratch(spark)).model.change() as transaction:
        extend_dimensions(transaction, feeds)
        return store_fact(transaction, name, feeds)
