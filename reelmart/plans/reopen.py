"""Re-register a persisted warehouse. Without a metastore, the catalog starts empty in every Spark application."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from reelmart.model.star import MODEL_TABLES
from reelmart.operators.reshape import union_with_label
from reelmart.session import run_concurrently
from reelmart.sources.feeds import ALL_FEEDS
from reelmart.storage.files import Folder
from reelmart.storage.warehouse import Warehouse
from reelmart.views.definitions import PUBLISHED_VIEWS, publish_views


def register_warehouse(warehouse: Warehouse) -> None:
    """Register each layer's tables and each complete model's views in the catalog. No rows are read or written."""

    def register_layer(layer_name: str) -> None:
        layer = warehouse.layer(layer_name)
        tables = {
            name for name, table in layer.snapshot().tables.items() if table.folders
        }
        if tables >= set(MODEL_TABLES):
            publish_views(layer)
            tables -= set(MODEL_TABLES)
        layer.publish_tables(tables)

    root = Folder(warehouse.spark, warehouse.location)
    run_concurrently(
        warehouse.spark,
        register_layer,
        [name for name in root.subfolders() if name.isidentifier()],
    )


def build_inventory(warehouse: Warehouse) -> DataFrame:
    """Return the columns and row count of each raw table, model table and view, as seen by a SQL client."""
    table_groups = {
        "raw": (warehouse.raw, ALL_FEEDS),
        "model": (warehouse.model, MODEL_TABLES),
    }
    summaries = {}
    for object_type, (layer, names) in (
        table_groups | {"view": (warehouse.model, PUBLISHED_VIEWS)}
    ).items():
        for name in names:
            df = warehouse.spark.sql(f"SELECT * FROM {layer.qualified(name)}")
            columns = lit(",".join(df.columns).lower()).alias("column_names")
            summaries[name] = df.agg(
                lit(object_type).alias("layer"), columns, count("*").alias("row_count")
            )
    return union_with_label(summaries, "object_name")
