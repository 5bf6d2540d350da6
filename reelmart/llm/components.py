"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from reelmart.llm.corpus import Stage
from reelmart.operators.joins import skew_aware_join


def find_connected_components(pairs: DataFrame, stage: Stage) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest id in its component. Roots get no row.

    The number of iterations is logarithmic in the component size, and no task collects a node's adjacency list.
    """
    high = greatest(*pairs.columns).alias("high")
    low = least(*pairs.columns).alias("low")
    edges = stage(pairs.select(high, low).filter("high > low").distinct())
    while not _is_star_forest(edges):
        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        min_neighbours = stage(
            edges.groupBy(col("high").alias("low")).agg(
                F.min(edges["low"]).alias("least")
            )
        )
        edges = stage(
            skew_aware_join(edges, min_neighbours, ["low"], "left").select(
                "high", coalesce("least", "low").alias("low")
            )
        )
        # Small-star: connect each node and its smaller neighbours to its smallest neighbour.
        joined = skew_aware_join(
            edges, edges.groupBy("high").agg(F.min("low").alias("least")), ["high"]
        )
        new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
        edges = stage(
            joined.select(new_high.alias("high"), col("least").alias("low")).distinct()
        )
    return edges.toDF("node", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    return (
        endpoints.groupBy("node")
        .agg((bool_or("is_leaf") & (count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )
