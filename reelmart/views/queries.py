"""Entry points that compute the views directly from the feeds in a data directory.

Each derives only the model tables its view needs. When a view aggregates by a key and then joins that key's
dimension, it uses the natural key: the result is the same, with no surrogate key lookup per fact row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from reelmart.model.dimensions import DIM_MOVIE, DIM_USER
from reelmart.model.facts import (
    FACT_BELIEF,
    FACT_RATING,
    belief_events,
    rating_events,
    count_rows_per_month,
)
from reelmart.model.star import (
    Tables,
    derive_dimensions,
    derive_facts,
    derive_model,
    rebuild,
)
from reelmart.operators.checks import COPIES
from reelmart.operators.reshape import union_with_label
from reelmart.sources.feeds import BELIEFS, MOVIES, RATING_FEEDS, USER_FEEDS, read_feeds
from reelmart.storage.warehouse import Warehouse
from reelmart.views import definitions


def gold_views_publish(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the stored model, publish the nine views and return the row count of each published view."""
    model = (warehouse or Warehouse.scratch(spark)).model
    rebuild(model, read_feeds(spark, data_dir))
    definitions.publish_views(model)
    row_count = count("*").alias("row_count")
    counts_by_view = {
        name: model.published(name).agg(row_count)
        for name in definitions.PUBLISHED_VIEWS
    }
    return union_with_label(counts_by_view, "view_name")


def vw_user_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published per-user KPIs, counting each rating once per belief row of its user."""
    return definitions.user_kpis(user_key="userid").over(
        _load_user_tables(spark, data_dir)
    )


def user_kpis_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-user KPIs, counting each rating once."""
    return definitions.user_kpis(corrected=True, user_key="userid").over(
        _load_user_tables(spark, data_dir)
    )


def vw_movie_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, mean, standard deviation and time range for every movie catalog row."""
    feeds = read_feeds(spark, data_dir, MOVIES, *RATING_FEEDS)
    tables = {**derive_dimensions(feeds, DIM_MOVIE), FACT_RATING: rating_events(feeds)}
    return definitions.movie_kpis(movie_key="movieid").over(tables)


def vw_top_10_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 highest-rated titles among those with more than 50 rating rows."""
    return definitions.top_movies(movie_key="movieid").over(
        _load_catalog_and_ratings(spark, data_dir)
    )


def vw_movies_50_plus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles with more than 50 rating rows, sorted by row count descending."""
    return definitions.much_rated_movies(movie_key="movieid").over(
        _load_catalog_and_ratings(spark, data_dir)
    )


def vw_genre_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating, rating row count and rated movie count per genre."""
    return definitions.genre_performance(movie_key="movieid").over(
        _load_catalog_and_ratings(spark, data_dir)
    )


def vw_ratings_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating row count per month."""
    feeds = read_feeds(spark, data_dir, MOVIES, *RATING_FEEDS)
    return count_rows_per_month(
        rating_events(feeds), feeds[MOVIES], "total_ratings"
    ).orderBy("year", "month")


def vw_recommendation_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommender's overall MAE, RMSE, bias and accuracy rate against user-predicted ratings."""
    tables = derive_model(read_feeds(spark, data_dir, MOVIES, BELIEFS))
    return definitions.recommendation_quality(copies=COPIES).over(tables)


def vw_recommendation_error_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommender's mean absolute error per genre, highest first."""
    feeds = read_feeds(spark, data_dir, MOVIES, BELIEFS)
    tables = {DIM_MOVIE: feeds[MOVIES], FACT_BELIEF: belief_events(feeds)}
    return definitions.error_by_genre(movie_key="movieid").over(tables)


def vw_recommendation_error_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommender's mean absolute error per movie surrogate key."""
    feeds = read_feeds(spark, data_dir, MOVIES, BELIEFS)
    tables = {**derive_dimensions(feeds, DIM_MOVIE), FACT_BELIEF: belief_events(feeds)}
    return definitions.error_by_movie(movie_key="movieid").over(tables)


def _load_catalog_and_ratings(spark: SparkSession, data_dir: str) -> Tables:
    feeds = read_feeds(spark, data_dir, MOVIES, *RATING_FEEDS)
    return {DIM_MOVIE: feeds[MOVIES], FACT_RATING: rating_events(feeds)}


def _load_user_tables(spark: SparkSession, data_dir: str) -> Tables:
    feeds = read_feeds(spark, data_dir, MOVIES, *USER_FEEDS)
    dimensions = derive_dimensions(feeds, DIM_USER, DIM_MOVIE)
    return {**dimensions, **derive_facts(feeds, {DIM_MOVIE: dimensions[DIM_MOVIE]})}
