"""Entry points that apply the deliveries in a data directory to stored tables.

If the target table does not exist in the warehouse, it is first built from the directory's feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from reelmart.incremental import catalog, cohorts, ratings
from reelmart.model.dimensions import DIM_MOVIE, DIM_USER, DIMENSIONS
from reelmart.model.facts import FACT_RATING
from reelmart.model.star import rebuild
from reelmart.sources.deliveries import read_landed_files
from reelmart.sources.feeds import ADDITIONAL, MOVIES, read_feeds, read_ratings
from reelmart.storage.warehouse import Warehouse


def movie_catalog_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert delivered catalogue corrections and new movies into the movie dimension, preserving surrogate keys."""
    model = (warehouse or Warehouse.scratch(spark)).model
    if DIM_MOVIE not in model.snapshot():
        model.replace(
            DIM_MOVIE, DIMENSIONS[DIM_MOVIE].build(read_feeds(spark, data_dir, MOVIES))
        )
    return catalog.merge_catalog_files(model, read_landed_files(spark, data_dir))


def additional_cohort_append(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append the additional cohort unless it is already loaded, and return each user's rating counts by source."""
    model = (warehouse or Warehouse.scratch(spark)).model
    feeds = read_feeds(spark, data_dir)
    cohort = {ADDITIONAL: feeds.pop(ADDITIONAL)}
    if FACT_RATING not in model.snapshot():
        rebuild(model, feeds, facts=[FACT_RATING])
    before = model.snapshot()
    cohorts.append_ratings(model, cohort)
    previous_max_sk = (
        before.read(DIM_USER).agg(coalesce(F.max("user_sk"), lit(0))).scalar()
    )
    return cohorts.count_ratings_per_user(model.snapshot()).select(
        "user_sk",
        "userid",
        (col("user_sk") > previous_max_sk).alias("is_new"),
        "history_rows",
        "additional_rows",
    )


def rating_delivery_merge(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert delivered rating files into the table keyed by user, movie and timestamp, and return the changes."""
    store = (warehouse or Warehouse.scratch(spark)).layer("curated")
    if ratings.UNIQUE_RATINGS not in store.snapshot():
        ratings.init_unique_ratings(store, read_ratings(spark, data_dir))
    return ratings.merge_rating_files(store, read_landed_files(spark, data_dir))


def late_ratings_backfill(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Backfill delivered ratings, however late, into their event-month partitions and report the changed row counts."""
    store = (warehouse or Warehouse.scratch(spark)).layer("curated")
    if ratings.MONTHLY_RATINGS not in store.snapshot():
        ratings.init_monthly_ratings(store, read_ratings(spark, data_dir))
    return ratings.backfill_rating_files(store, read_landed_files(spark, data_dir))
