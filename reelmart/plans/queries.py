"""Entry points that run end-to-end warehouse pipelines on the feeds in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmart.model.star import ensure_model
from reelmart.plans.clean import SCREENED, publish_clean_model
from reelmart.plans.dashboard import get_dashboard_metrics, refresh_dashboard
from reelmart.quality.screening import count_outcomes
from reelmart.sources.feeds import read_feeds
from reelmart.storage.warehouse import Warehouse


def dashboard_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh all six dashboard panels from a single model snapshot and return their metrics.

    The warehouse's stored model is used if it has one; otherwise the model is built from the feeds first.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    ensure_model(warehouse.model, read_feeds(spark, data_dir))
    refresh_dashboard(warehouse.model.snapshot(), warehouse.reports)
    return get_dashboard_metrics(warehouse.reports.snapshot())


def clean_warehouse_publish(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish a model built from rows that pass the quality rules, and count each feed's rows by outcome."""
    warehouse = warehouse or Warehouse.scratch(spark)
    publish_clean_model(warehouse, read_feeds(spark, data_dir))
    return count_outcomes(warehouse.layer(SCREENED).snapshot())
