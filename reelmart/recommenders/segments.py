"""User segmentation: cluster users by the genres they rate."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    min_by,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.types import StringType, StructType

from reelmart.operators.errors import (
    merge_error_sums,
    error_metrics,
    error_sum_aggregates,
)
from reelmart.operators.joins import estimate_fan_out_tasks, skew_aware_join
from reelmart.operators.ordered import add_row_numbers
from reelmart.sources.usable import (
    USER_PREDICTION_COLUMN,
    USER_MOVIE_KEY,
    SYSTEM_PREDICTION_COLUMN,
    get_movie_genres,
    filter_in_range_ratings,
    filter_scorable_beliefs,
    filter_not_null,
)
from reelmart.storage.scratch import (
    checkpoint_dataframe,
    stage_for_size_estimate,
    create_scratch_dir,
    staged,
)
from reelmart.storage.tables import Transaction, Snapshot

SEGMENT_PROFILES = "segment_profiles"
USER_SEGMENTS = "user_segments"


def fit_segments(
    model: Transaction, ratings: DataFrame, movies: DataFrame, num_segments: int = 8
) -> None:
    """Cluster users by the genre shares of their rated movies, and store the centroids and segment assignments."""
    shares = staged(_compute_genre_shares(ratings, movies))
    assignments = checkpoint_dataframe(
        shares.join(_cluster_users(shares, num_segments), "userid")
    )
    # Each user's shares sum to 1, so the sum of a segment's shares equals its user count.
    segment_window = Window.partitionBy("segment")
    totals = assignments.groupBy("segment", "genre").agg(F.sum("share").alias("total"))
    mean_share = col("total") / F.round(F.sum("total").over(segment_window))
    centroids = model.replace(
        SEGMENT_PROFILES,
        totals.select("segment", "genre", mean_share.alias("mean_share")),
    )

    centroid_stats = centroids.withColumns(
        {
            "genres": count("*").over(segment_window),
            "squares": F.sum(F.pow("mean_share", 2)).over(segment_window),
        }
    )
    rated_sq_distance = "sum(pow(share - mean_share, 2))"
    unrated_sq_distance = "if(count(*) = max(genres), 0, greatest(max(squares) - sum(pow(mean_share, 2)), 0))"
    distances = (
        skew_aware_join(assignments, centroid_stats, ["segment", "genre"])
        .groupBy("userid", "movies_rated", "segment")
        .agg(expr(f"sqrt({rated_sq_distance} + {unrated_sq_distance}) AS distance"))
    )
    model.replace(USER_SEGMENTS, distances)


def segment_kpis(model: Snapshot, ratings: DataFrame, beliefs: DataFrame) -> DataFrame:
    """Return the top genre, user count, rating statistics and current recommender's error for each stored segment."""
    rating_aggs = [count("*").alias("ratings"), F.sum("rating").alias("stars")]
    rating_totals = filter_in_range_ratings(ratings).groupBy("userid").agg(*rating_aggs)
    errors = (
        filter_scorable_beliefs(beliefs)
        .groupBy("userid")
        .agg(*error_sum_aggregates(SYSTEM_PREDICTION_COLUMN, USER_PREDICTION_COLUMN))
    )
    top_genre = min_by("genre", struct(-col("mean_share"), "genre")).alias("top_genre")
    return (
        model.read(USER_SEGMENTS)
        .join(rating_totals, "userid", "left")
        .join(errors, "userid", "left")
        .groupBy("segment")
        .agg(
            count("*").alias("users"),
            F.sum("ratings").alias("total_ratings"),
            expr("sum(stars) / sum(ratings) AS avg_rating"),
            *merge_error_sums(),
        )
        .join(model.read(SEGMENT_PROFILES).groupBy("segment").agg(top_genre), "segment")
        .select(
            "segment",
            "top_genre",
            "users",
            "total_ratings",
            "avg_rating",
            *error_metrics(),
        )
    )


def _compute_genre_shares(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each user's genre shares, with one row per user and genre."""
    is_first_genre = (
        row_number().over(Window.partitionBy("movieid").orderBy("genre")) == 1
    )
    genres = stage_for_size_estimate(
        get_movie_genres(movies).withColumn("is_first", is_first_genre)
    )
    rated_pairs = (
        filter_not_null(filter_in_range_ratings(ratings), *USER_MOVIE_KEY)
        .select(*USER_MOVIE_KEY)
        .distinct()
    )
    counts = (
        skew_aware_join(
            rated_pairs,
            genres,
            ["movieid"],
            sample_from=ratings,
            tasks=estimate_fan_out_tasks(ratings),
        )
        .groupBy("userid", "genre")
        .agg(count("*").alias("movies"), count_if("is_first").alias("firsts"))
    )
    user_window = Window.partitionBy("userid")
    return counts.select(
        "userid",
        "genre",
        F.sum("firsts").over(user_window).alias("movies_rated"),
        (col("movies") / F.sum("movies").over(user_window)).alias("share"),
    )


def _cluster_users(shares: DataFrame, num_segments: int) -> DataFrame:
    """Assign each user a segment by running k-means on sparse vectors with one feature per genre."""
    genres = stage_for_size_estimate(
        add_row_numbers(shares.select("genre").distinct(), ["genre"], "number", start=0)
    )
    num_features = genres.count()
    if num_features == 0:
        return shares.selectExpr("userid", "0L AS segment")
    entries = sort_array(collect_list(expr("struct(int(number) AS at, share)"))).alias(
        "entries"
    )
    profiles = (
        skew_aware_join(shares, genres, ["genre"])
        .groupBy("userid")
        .agg(entries)
        .sortWithinPartitions("userid")
    )
    # No SQL function builds a sparse vector, so write its Parquet struct representation and read it back as a vector.
    sparse_vector_sql = f"struct(0Y AS type, {num_features} AS size, entries.at AS indices, entries.share AS values) AS features"
    scratch_dir = create_scratch_dir(shares.sparkSession)
    schema = StructType().add("userid", StringType())
    profiles.selectExpr("userid", sparse_vector_sql).write.parquet(
        f"{scratch_dir}/profiles"
    )
    vectors = shares.sparkSession.read.schema(
        schema.add("features", VectorUDT())
    ).parquet(f"{scratch_dir}/profiles")
    kmeans_model = KMeans(k=num_segments, seed=0, maxIter=30, tol=2e-3).fit(vectors)
    return kmeans_model.transform(vectors).selectExpr(
        "userid", "bigint(prediction) AS segment"
    )
