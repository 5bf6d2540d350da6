"""Streams that maintain small aggregates: monthly genre statistics, top-ten movies and recommender error metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    desc_nulls_last,
    explode,
    expr,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from reelmart.functions.dates import day_of, year_and_month
from reelmart.functions.numeric import round_half_up
from reelmart.operators.errors import (
    merge_error_sums,
    error_metrics,
    error_sum_aggregates,
)
from reelmart.sources.usable import (
    USER_PREDICTION_COLUMN,
    SYSTEM_PREDICTION_COLUMN,
    get_movie_genres,
    filter_in_range_ratings,
    filter_scorable_beliefs,
    filter_not_null,
)
from reelmart.storage.scratch import staged
from reelmart.storage.tables import Transaction, TableStore
from reelmart.streaming.runtime import Sink
from reelmart.views.definitions import CHART_SIZE, CHART_THRESHOLD

GENRE_MONTHS = "genre_months"
TOP_MOVIES = "top_movies"
ERROR_WINDOWS = "error_windows"


def track_genre_months(
    ratings: DataFrame, movies: DataFrame, sink: Sink
) -> StreamingQuery:
    """Maintain the count and sum of ratings per genre and month.

    Each batch is pre-aggregated by movie and month before the genre join, then merged into the
    stored totals. A late-arriving rating updates the month of its event time.
    """
    genres = staged(get_movie_genres(movies))

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        totals = (
            batch.groupBy("movieid", *year_and_month("tstamp"))
            .agg(count("*").alias("total_ratings"), F.sum("rating").alias("stars"))
            .join(genres, "movieid")
            .drop("movieid")
        )
        if GENRE_MONTHS in txn:
            totals = totals.unionByName(txn.read(GENRE_MONTHS))
        sum_exprs = [
            F.sum(column).alias(column) for column in ("total_ratings", "stars")
        ]
        txn.replace(
            GENRE_MONTHS, totals.groupBy("genre", "year", "month").agg(*sum_exprs)
        )

    valid_df = filter_not_null(
        filter_in_range_ratings(ratings), "movieid", "tstamp"
    ).select("movieid", "tstamp", "rating")
    return sink.start(GENRE_MONTHS, valid_df, process_batch)


def genre_months(store: TableStore) -> DataFrame:
    """Read the current rating count and average rating per genre and month."""
    return (
        store.read(GENRE_MONTHS)
        .withColumn("avg_rating", col("stars") / col("total_ratings"))
        .drop("stars")
    )


def track_top_movies(
    ratings: DataFrame,
    movies: DataFrame,
    sink: Sink,
    count_threshold: int = CHART_THRESHOLD,
    k: int = CHART_SIZE,
) -> StreamingQuery:
    """Publish the top ``k`` titles by average rating after every batch.

    The state is three aggregates per movie. All movies are reranked on each batch, because a top title's average
    can drop below that of a title with no new ratings.
    """
    movie_totals = (
        filter_not_null(ratings, "movieid")
        .groupBy("movieid")
        .agg(
            count("*").alias("rating_rows"),
            count("rating").alias("ratings"),
            F.sum("rating").alias("stars"),
        )
    )

    def process_batch(txn: Transaction, totals: DataFrame) -> None:
        top_titles = (
            totals.join(movies, "movieid")
            .groupBy("title")
            .agg(
                expr("try_divide(sum(stars), sum(ratings)) AS avg_rating"),
                F.sum("rating_rows").alias("rows"),
            )
            .filter(col("rows") > count_threshold)
            .orderBy(desc_nulls_last("avg_rating"), "title")
            .limit(k)
        )
        rank = expr(
            "bigint(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, title))"
        )
        ranked_df = top_titles.select(
            rank.alias("place"),
            "title",
            "avg_rating",
            round_half_up("avg_rating", 2).alias("avg_rating_round"),
            col("rows").alias("total_ratings"),
        )
        txn.replace(TOP_MOVIES, ranked_df)

    return sink.start(
        TOP_MOVIES,
        movie_totals,
        process_batch,
        output_mode="complete",
        state_on_disk=True,
    )


def top_movies(store: TableStore) -> DataFrame:
    """Read the current top movies, ordered by rank."""
    return store.read(TOP_MOVIES).orderBy("place")


def track_error_windows(
    beliefs: DataFrame, sink: Sink, window_days: int = 7
) -> StreamingQuery:
    """Maintain the four error metrics over sliding windows of ``window_days`` days, one starting on each date.

    The state is one row of sums per day. Days are exploded into their windows only after aggregation.
    """
    daily_sums = (
        filter_not_null(filter_scorable_beliefs(beliefs), "tstamp")
        .groupBy(day_of("tstamp").alias("day"))
        .agg(*error_sum_aggregates(SYSTEM_PREDICTION_COLUMN, USER_PREDICTION_COLUMN))
    )

    def process_batch(txn: Transaction, sums: DataFrame) -> None:
        windows = sums.withColumn(
            "window_start", explode(sequence(date_sub("day", window_days - 1), "day"))
        )
        metrics = (
            windows.groupBy("window_start")
            .agg(*merge_error_sums())
            .select("window_start", *error_metrics())
        )
        txn.replace(ERROR_WINDOWS, metrics)

    return sink.start(ERROR_WINDOWS, daily_sums, process_batch, output_mode="complete")
