"""Validity filters and deduplication for the source feeds.

The star schema keeps every row, including invalid ones. Analyses and models use these filtered subsets instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, struct

from reelmart.functions.genres import parse_genres
from reelmart.functions.numeric import is_finite
from reelmart.functions.ratings import is_on_scale, is_scorable_sql

USER_MOVIE_KEY = ["userid", "movieid"]
GRAIN = ["userid", "movieid", "tstamp"]

# A belief record pairs the recommender's prediction with the rating that the user expects to give.
SYSTEM_PREDICTION_COLUMN = "systempredictrating"
USER_PREDICTION_COLUMN = "userpredictrating"


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def filter_in_range_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows whose rating is within the rating scale."""
    return ratings.filter(is_on_scale("rating"))


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return in-range ratings with a non-null user, movie and timestamp."""
    return filter_not_null(filter_in_range_ratings(ratings), *GRAIN).select(
        *USER_MOVIE_KEY, "rating", "tstamp"
    )


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating for each user and movie, breaking ties by highest rating."""
    latest = F.max(struct("tstamp", "rating")).alias("latest")
    return (
        filter_valid_ratings(ratings)
        .groupBy(*USER_MOVIE_KEY)
        .agg(latest)
        .select(*USER_MOVIE_KEY, "latest.rating", "latest.tstamp")
    )


def filter_scorable_beliefs(beliefs: DataFrame) -> DataFrame:
    """Return beliefs that have both a system prediction and a user prediction."""
    return beliefs.filter(
        is_scorable_sql(SYSTEM_PREDICTION_COLUMN, USER_PREDICTION_COLUMN)
    )


def filter_finite_beliefs(beliefs: DataFrame) -> DataFrame:
    """Return scorable beliefs in which neither prediction is NaN or infinite."""
    return filter_scorable_beliefs(beliefs).filter(
        is_finite(SYSTEM_PREDICTION_COLUMN) & is_finite(USER_PREDICTION_COLUMN)
    )


def get_catalog_ids(movies: DataFrame) -> DataFrame:
    """Return the distinct non-null ``movieid`` values in the movie catalog."""
    return filter_not_null(movies, "movieid").select("movieid").distinct()


def get_movie_genres(movies: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``movieid`` and cleaned ``genre`` in the movie catalog."""
    movie_genres = filter_not_null(movies, "movieid").select(
        "movieid", explode(parse_genres("genres")).alias("genre")
    )
    return movie_genres.distinct()
