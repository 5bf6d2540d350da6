"""Test-retest consistency of user ratings, which sets the noise floor for any recommender's error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_diff

from reelmart.functions.dates import day_of
from reelmart.functions.numeric import magnitude_band
from reelmart.operators.asof import asof_join
from reelmart.operators.errors import compute_prediction_error
from reelmart.operators.reshape import union_with_label
from reelmart.sources.usable import USER_MOVIE_KEY, filter_valid_ratings


def compute_rating_consistency(ratings: DataFrame, beliefs: DataFrame) -> DataFrame:
    """Compute error metrics using a user's previous rating of a movie as the prediction of their next one.

    ``occasion`` is the source of the next rating: a new ``rating``, or a ``study`` answer about a seen movie.
    ``days_band`` is the order of magnitude of the calendar days between the two. Exact duplicates count once.
    """
    valid_ratings = filter_valid_ratings(ratings)
    elicited_ratings = filter_valid_ratings(
        beliefs.filter("isseen = 1").withColumnRenamed("userelicitratin", "rating")
    )
    all_ratings = union_with_label(
        {"rating": valid_ratings, "study": elicited_ratings}, "occasion"
    )
    previous_ratings = valid_ratings.withColumnRenamed("rating", "previous")
    rating_pairs = (
        asof_join(
            all_ratings,
            previous_ratings,
            USER_MOVIE_KEY,
            "tstamp",
            "previous",
            "backward",
            how="inner",
        )
        .distinct()
        .withColumn("days", date_diff(day_of("tstamp"), day_of("event_time")))
        .withColumn("days_band", magnitude_band("days"))
    )
    group_columns = ["occasion", "days_band"]
    return compute_prediction_error(
        rating_pairs, "previous", "rating", by=group_columns
    ).orderBy(*group_columns)
