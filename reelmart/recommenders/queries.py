"""Entry points that train and evaluate models on the feeds in a data directory.

Each writes its model to a dedicated layer of the given warehouse, or of a scratch warehouse, and scores from there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from reelmart.recommenders import personal, segments
from reelmart.recommenders.calibration import evaluate_recalibration
from reelmart.session import eager_shuffle_cleanup
from reelmart.sources.feeds import (
    BELIEFS,
    MOVIES,
    RECOMMENDATIONS,
    read_feed,
    read_ratings,
)
from reelmart.sources.usable import GRAIN, USER_MOVIE_KEY, latest_ratings
from reelmart.storage.scratch import staged
from reelmart.storage.tables import Transaction, Snapshot, TableStore
from reelmart.storage.warehouse import Warehouse

# Number of alternating iterations used for the published baselines and weighted scores.
ITERATIONS = 10


def prediction_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear bias correction for the current recommender and measure the improvement on later beliefs."""
    return evaluate_recalibration(read_feed(spark, data_dir, BELIEFS))


def user_taste_segments(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Segment users by the genres they rate and return each user's distance from their segment's centroid."""
    return _build_segment_snapshot(spark, data_dir, warehouse).read(
        segments.USER_SEGMENTS
    )


def taste_segment_kpis(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute rating KPIs and prediction error per segment to show where the recommender performs worst."""
    model = _build_segment_snapshot(spark, data_dir, warehouse)
    return segments.segment_kpis(
        model, read_ratings(spark, data_dir), read_feed(spark, data_dir, BELIEFS)
    )


def _get_store(
    spark: SparkSession, warehouse: Warehouse | None, layer: str
) -> TableStore:
    return (warehouse or Warehouse.scratch(spark)).layer(layer)


def _stage_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(latest_ratings(read_ratings(spark, data_dir)))


def _build_segment_snapshot(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> Snapshot:
    store = _get_store(spark, warehouse, "segments")
    with store.change() as txn:
        segments.fit_segments(
            txn, read_ratings(spark, data_dir), read_feed(spark, data_dir, MOVIES)
        )
    return store.snapshot()
