"""Catalogue coverage and concentration of recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from reelmart.functions.dates import month_of, year_and_month
from reelmart.sources.usable import get_catalog_ids, filter_not_null


def compute_concentration(recommendations: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute monthly catalogue coverage and the Gini coefficient of impressions, including movies with none.

    In the sum of pairwise differences, a movie's count is added once per lower-ranked movie and subtracted once per
    higher-ranked movie. A histogram of counts is therefore sufficient, with at most sqrt(2R) rows for R impressions.
    """
    catalog = get_catalog_ids(movies)
    histogram = (
        filter_not_null(recommendations, "tstamp")
        .groupBy(month_of("tstamp").alias("served"), "movieid")
        .agg(count("*").alias("servings"))
        .join(catalog, "movieid", "left_semi")
        .groupBy("served", "servings")
        .agg(count("*").alias("movies"))
    )
    rank_window = Window.partitionBy("served").orderBy(desc("servings"))
    ranked = histogram.withColumns(
        {
            "above": F.sum("movies").over(rank_window) - col("movies"),
            "catalog": catalog.agg(count("*")).scalar(),
        }
    ).withColumn("below", expr("catalog - above - movies"))
    return ranked.groupBy(*year_and_month("served")).agg(
        expr("sum(movies * servings) AS recommendations"),
        expr("sum(movies) AS movies_served"),
        expr("sum(movies) / max(catalog) AS catalog_coverage"),
        expr(
            "sum(double(movies * servings) * (below - above)) / max(catalog) / sum(movies * servings) AS gini"
        ),
    )
