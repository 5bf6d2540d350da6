"""Movie rankings and scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    explode,
    expr,
    lead,
    try_divide,
)

from reelmart.functions.dates import month_of, year_and_month
from reelmart.operators.ranking import top_per_group
from reelmart.sources.feeds import (
    BELIEFS,
    ELICITATION,
    MOVIES,
    RECOMMENDATIONS,
    Feeds,
    union_ratings,
)
from reelmart.sources.usable import (
    USER_PREDICTION_COLUMN,
    SYSTEM_PREDICTION_COLUMN,
    get_movie_genres,
    filter_in_range_ratings,
    filter_scorable_beliefs,
    filter_not_null,
)
from reelmart.storage.scratch import checkpoint_dataframe
from reelmart.views.definitions import CHART_SIZE, CHART_THRESHOLD

_SCORECARD_MEANS = ("avg_rating", "avg_expected", "mae")


def build_scorecard(feeds: Feeds) -> DataFrame:
    """Summarise ratings, expected ratings, recommender error, exposure and study picks per catalogue movie id.

    Each feed is pre-aggregated to one row per movie to avoid join fan-out.
    """
    summaries = [
        filter_in_range_ratings(union_ratings(feeds))
        .groupBy("movieid")
        .agg(count("*").alias("total_ratings"), avg("rating").alias("avg_rating")),
        filter_scorable_beliefs(feeds[BELIEFS])
        .groupBy("movieid")
        .agg(
            count("*").alias("total_predictions"),
            avg(USER_PREDICTION_COLUMN).alias("avg_expected"),
            avg(
                F.abs(col(SYSTEM_PREDICTION_COLUMN) - col(USER_PREDICTION_COLUMN))
            ).alias("mae"),
        ),
        feeds[RECOMMENDATIONS]
        .groupBy("movieid")
        .agg(
            count("*").alias("times_recommended"),
            count_distinct("userid").alias("users_reached"),
        ),
        feeds[ELICITATION]
        .groupBy("movieid")
        .agg(count_distinct("month_idx").alias("months_picked")),
    ]
    scorecard = (
        filter_not_null(feeds[MOVIES], "movieid")
        .groupBy("movieid")
        .agg(F.min("title").alias("title"))
    )
    for summary in summaries:
        scorecard = scorecard.join(summary, "movieid", "left")
    return scorecard.fillna(
        0,
        subset=[
            column for column in scorecard.columns if column not in _SCORECARD_MEANS
        ],
    )


def get_top_movies_by_genre(
    ratings: DataFrame,
    movies: DataFrame,
    count_threshold: int = CHART_THRESHOLD,
    k: int = CHART_SIZE,
) -> DataFrame:
    """Return the ``k`` top-rated movies per genre among those with more than ``count_threshold`` in-range ratings."""
    eligible_movies = (
        filter_in_range_ratings(ratings)
        .groupBy("movieid")
        .agg(avg("rating").alias("avg_rating"), count("*").alias("total_ratings"))
        .filter(col("total_ratings") > count_threshold)
    )
    genre_movies = eligible_movies.join(get_movie_genres(movies), "movieid")
    ranked = top_per_group(genre_movies, ["genre"], [desc("avg_rating"), "movieid"], k)
    return ranked.select("genre", "place", "movieid", "avg_rating", "total_ratings")


def build_chart_history(
    ratings: DataFrame,
    movies: DataFrame,
    count_threshold: int = CHART_THRESHOLD,
    k: int = CHART_SIZE,
) -> DataFrame:
    """Build a month-end snapshot of the top-rated titles for each month that has ratings.

    A title's running totals change only in months in which it is rated. Eligible totals are forward-filled
    until the next change, so titles that do not exceed the threshold are never exploded.
    """
    total_columns = ("rating_rows", "ratings", "stars")
    monthly_totals = checkpoint_dataframe(
        filter_not_null(ratings, "tstamp")
        .groupBy("movieid", month_of("tstamp").alias("rated"))
        .agg(
            count("*").alias("rating_rows"),
            count("rating").alias("ratings"),
            F.sum("rating").alias("stars"),
        )
        .join(movies, "movieid")
        .groupBy("title", "rated")
        .agg(*[F.sum(column).alias(column) for column in total_columns])
    )
    title_window = Window.partitionBy("title").orderBy("rated")
    running_totals = monthly_totals.select(
        "title",
        col("rated").alias("valid_from"),
        lead("rated").over(title_window).alias("valid_to"),
        try_divide(
            F.sum("stars").over(title_window), F.sum("ratings").over(title_window)
        ).alias("avg_rating"),
        F.sum("rating_rows").over(title_window).alias("total_ratings"),
    ).filter(col("total_ratings") > count_threshold)
    calendar = monthly_totals.agg(collect_set("rated")).scalar()
    valid_months = expr(
        "filter(calendar, month -> month >= valid_from AND (valid_to IS NULL OR month < valid_to))"
    )
    candidates = running_totals.withColumn("calendar", calendar).withColumn(
        "chart", explode(valid_months)
    )
    ranked = top_per_group(
        candidates, ["chart"], [desc_nulls_last("avg_rating"), "title"], k
    )
    return ranked.select(
        *year_and_month("chart"), "place", "title", "avg_rating", "total_ratings"
    )
