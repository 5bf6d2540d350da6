"""Personalized recommendations based on movie popularity and each user's genre affinity.

A movie's score for a user is its popularity (``appeal``) times the user's highest affinity among its genres. Each
genre has a candidate list, and every movie is also in a global list, which gets the affinity of a genre the user
has never rated.

The ranking within a candidate list is the same for all users. If a user has rated n movies in a list, its top k
unrated movies are among the first n + k. The exact top k therefore needs only a few candidates per rating, and no
user is ever scored against the whole catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from reelmart.functions.ratings import LIKED_RATING
from reelmart.operators.joins import estimate_fan_out_tasks, skew_aware_join
from reelmart.operators.ordered import add_running_totals, cumulative_sum
from reelmart.operators.ranking import top_per_group
from reelmart.operators.reshape import explode_sequence, union_by_name
from reelmart.sources.usable import USER_MOVIE_KEY, get_catalog_ids, get_movie_genres
from reelmart.storage.scratch import stage_for_size_estimate, staged
from reelmart.storage.tables import Transaction, Snapshot

CANDIDATE_LISTS = "shelves"
AFFINITIES = "affinities"

# Sentinel genre for the global candidate list. Real genre names are never empty, so it cannot collide.
_ANY_GENRE = ""

# Candidate lists are joined in pages of this many movies, roughly what most users need from one list.
_PAGE_SIZE = 16


def fit_preferences(
    txn: Transaction, ratings: DataFrame, movies: DataFrame, prior_ratings: float = 5.0
) -> None:
    """Write the ranked candidate lists and each user's genre affinities. Expects one rating per user and movie.

    Affinity is the lift of how often the user rates a genre relative to all users, smoothed with a prior of
    ``prior_ratings`` average ratings.
    """
    popularity = ratings.groupBy("movieid").agg(
        count("*").alias("raters"),
        (count_if(col("rating") >= LIKED_RATING) + 0.5).alias("appeal"),
    )
    list_entries = union_by_name(
        [
            get_movie_genres(movies),
            get_catalog_ids(movies).withColumn("genre", lit(_ANY_GENRE)),
        ]
    )
    unranked = staged(list_entries.join(popularity, "movieid"))
    ranked = add_running_totals(
        unranked,
        ["genre"],
        [desc("appeal"), "movieid"],
        {"slot": cumulative_sum(lit(1))},
    )
    candidate_lists = txn.replace(CANDIDATE_LISTS, ranked)

    total_ratings = ratings.agg(count("*")).scalar()
    genre_totals = stage_for_size_estimate(
        candidate_lists.groupBy("genre").agg(
            F.sum("raters").alias("raters"), count("*").alias("length")
        )
    )
    movie_genres = candidate_lists.filter(col("genre") != _ANY_GENRE).select(
        "movieid", "genre"
    )
    genre_ratings = skew_aware_join(
        ratings, movie_genres, ["movieid"], tasks=estimate_fan_out_tasks(ratings)
    )
    user_genre_counts = (
        union_by_name([genre_ratings, ratings.withColumn("genre", lit(_ANY_GENRE))])
        .groupBy("userid", "genre")
        .agg(count("*").alias("picks"))
        .withColumn("ratings", F.max("picks").over(Window.partitionBy("userid")))
    )
    weighted_count = when(col("genre") == _ANY_GENRE, 0).otherwise(
        col("picks") / col("raters") * total_ratings
    )
    affinity = (
        (weighted_count + prior_ratings) / (col("ratings") + prior_ratings)
    ).alias("affinity")
    txn.replace(
        AFFINITIES,
        skew_aware_join(user_genre_counts, genre_totals, ["genre"]).select(
            "userid", "genre", "picks", "length", affinity
        ),
    )


def recommend(model: Snapshot, ratings: DataFrame, k: int = 10) -> DataFrame:
    """Return each user's top ``k`` catalogue movies, excluding those they rated in the training ``ratings``."""
    candidate_lists = model.read(CANDIDATE_LISTS)
    pages = candidate_lists.groupBy(
        "genre", ceil(col("slot") / _PAGE_SIZE).alias("page")
    ).agg(collect_list(struct("movieid", "appeal")).alias("movies"))
    affinities = model.read(AFFINITIES)
    required_pages = explode_sequence(
        _compute_search_bounds(affinities, candidate_lists, k), "pages", "page"
    )
    page_keys = affinities.select(
        "genre", explode(sequence(lit(1), _page_count(k))).alias("page")
    )
    # There are about two candidates for each rating.
    num_partitions = max(
        model.spark.sparkContext.defaultParallelism, 2 * estimate_fan_out_tasks(ratings)
    )
    candidates = (
        skew_aware_join(required_pages, pages, ["genre", "page"], sample_from=page_keys)
        .select("userid", "affinity", "assured", inline("movies"))
        .withColumn("score", expr("affinity * appeal"))
        .filter("score >= assured")
        .repartition(num_partitions, *USER_MOVIE_KEY)
        .groupBy(*USER_MOVIE_KEY)
        .agg(F.max("score").alias("score"))
        .join(ratings, USER_MOVIE_KEY, "left_anti")
    )
    top_k = top_per_group(candidates, ["userid"], [desc("score"), "movieid"], k)
    return top_k.select("userid", "place", "movieid", "score")


def _compute_search_bounds(
    affinities: DataFrame, candidate_lists: DataFrame, k: int
) -> DataFrame:
    """Compute how many ``pages`` of each list a user needs, and a lower bound (``assured``) on their k-th best score.

    A list has at least k unrated movies up to rank ``picks + k``, so candidates scoring below that rank can be pruned.
    """
    cutoff_ranks = affinities.withColumn("slot", col("picks") + k)
    return skew_aware_join(
        cutoff_ranks,
        candidate_lists.select("genre", "slot", "appeal"),
        ["genre", "slot"],
        "left",
    ).select(
        "userid",
        "genre",
        "affinity",
        _page_count(k).alias("pages"),
        expr(
            "coalesce(max(affinity * appeal) OVER (PARTITION BY userid), 0) AS assured"
        ),
    )


def _page_count(k: int) -> Column:
    return ceil(least(col("picks") + k, "length") / _PAGE_SIZE)
