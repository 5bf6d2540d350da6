"""The six source feeds and their declared schemas. All columns are nullable, and IDs are strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelmart.operators.reshape import union_by_name

Feeds = Mapping[str, DataFrame]

MOVIES = "raw_movies"
HISTORY = "raw_user_rating_history"
ADDITIONAL = "raw_user_additional_rating"
BELIEFS = "raw_belief_data"
ELICITATION = "raw_movie_elicitation_set"
RECOMMENDATIONS = "raw_user_recommendation_history"

_RATING_COLUMNS = {
    "userid": "string",
    "movieid": "string",
    "rating": "double",
    "tstamp": "timestamp_ntz",
}

# Each feed's columns, in CSV field order. The missing last letter in userelicitratin matches the upstream source.
FEED_COLUMNS = {
    MOVIES: {"movieid": "string", "title": "string", "genres": "string"},
    HISTORY: _RATING_COLUMNS,
    ADDITIONAL: _RATING_COLUMNS,
    BELIEFS: {
        "userid": "string",
        "movieid": "string",
        "isseen": "bigint",
        "watchdate": "string",
        "userelicitratin": "double",
        "userpredictrating": "double",
        "usercertainty": "bigint",
        "tstamp": "timestamp_ntz",
        "month_idx": "bigint",
        "src": "bigint",
        "systempredictrating": "double",
    },
    ELICITATION: {
        "movieid": "string",
        "month_idx": "bigint",
        "src": "bigint",
        "tstamp": "timestamp_ntz",
    },
    RECOMMENDATIONS: {
        "userid": "string",
        "tstamp": "timestamp_ntz",
        "movieid": "string",
        "predictedrating": "double",
    },
}

ALL_FEEDS = tuple(FEED_COLUMNS)
RATING_FEEDS = (HISTORY, ADDITIONAL)
USER_FEEDS = (*RATING_FEEDS, BELIEFS, RECOMMENDATIONS)
TIMESTAMPED_FEEDS = (*USER_FEEDS, ELICITATION)

# The value of rating_source for each rating feed.
RATING_SOURCES = {HISTORY: "history", ADDITIONAL: "additional"}


def get_feed_schema(feed: str) -> str:
    """Return a feed's schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in FEED_COLUMNS[feed].items()
    )


def feed_path(data_dir: str, feed: str) -> str:
    """Return the path of a feed's Parquet file or directory under ``data_dir``."""
    return f"{data_dir}/{feed}.parquet"


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed from ``data_dir`` using its declared schema."""
    return spark.read.schema(get_feed_schema(feed)).parquet(feed_path(data_dir, feed))


def read_feeds(spark: SparkSession, data_dir: str, *feeds: str) -> dict[str, DataFrame]:
    """Read the named feeds, or all six if none are given."""
    return {feed: read_feed(spark, data_dir, feed) for feed in feeds or ALL_FEEDS}


def union_feeds(
    feeds: Feeds, names: Iterable[str], *columns: Column | str
) -> DataFrame:
    """Union the given columns of the named feeds, skipping any missing feed."""
    return union_by_name(
        feeds[name].select(*columns) for name in names if name in feeds
    )


def union_ratings(feeds: Feeds) -> DataFrame:
    """Union the available rating feeds, tagging each row with its ``rating_source``."""
    return union_by_name(
        feeds[feed].withColumn("rating_source", lit(source))
        for feed, source in RATING_SOURCES.items()
        if feed in feeds
    )


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rating feeds from ``data_dir`` and combine them with :func:`union_ratings`."""
    return union_ratings(read_feeds(spark, data_dir, *RATING_FEEDS))
