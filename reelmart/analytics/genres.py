"""Genre performance rollups for every level of a dashboard drill-down.

Grouping sets with exact distinct counts would shuffle each rating 24 times per genre. Instead, the months in
which a user or movie appears are aggregated into one bitmask per genre and year, with twelve bits per rating
source. A user or movie counts towards a month, quarter or year if and only if its mask overlaps that period's mask.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_or, count, explode, expr, inline, lit

from reelmart.functions.dates import day_of
from reelmart.operators.joins import estimate_fan_out_tasks, skew_aware_join
from reelmart.operators.reshape import union_by_name
from reelmart.sources.usable import (
    get_movie_genres,
    filter_in_range_ratings,
    filter_not_null,
)

_TOTAL_COLUMNS = ("total_ratings", "stars", "total_users", "total_movies")


def rollup_by_period(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute rating count, mean rating, and distinct users and movies per genre, rating source and period.

    A period is a month (``2024-03``), a quarter (``2024-Q1``), a year (``2024``) or ``all``; the source
    ``all`` combines both feeds.
    """
    genres = get_movie_genres(movies)
    valid_ratings = filter_not_null(filter_in_range_ratings(ratings), "tstamp")
    ratings_with_mask = valid_ratings.withColumn("day", day_of("tstamp")).selectExpr(
        "userid",
        "movieid",
        "rating",
        "year(day) AS year",
        "shiftleft(1, month(day) - 1 + if(rating_source = 'history', 0, 12)) AS months",
    )
    genre_ratings = skew_aware_join(
        ratings_with_mask, genres, ["movieid"], tasks=estimate_fan_out_tasks(ratings)
    )
    rating_totals = genre_ratings.groupBy("genre", "year", "months").agg(
        count("*").alias("total_ratings"), F.sum("rating").alias("stars")
    )
    partial_aggregates = [
        _add_all_time_rows(rating_totals),
        _build_month_masks(
            filter_not_null(genre_ratings, "userid"), ["genre", "userid"], "total_users"
        ),
        _build_month_masks(ratings_with_mask, ["movieid"], "total_movies").join(
            genres, "movieid"
        ),
    ]
    sum_exprs = [F.sum(column).alias(column) for column in _TOTAL_COLUMNS]
    return (
        union_by_name(partial_aggregates)
        .groupBy("genre", "year", "months")
        .agg(*sum_exprs)
        .select("*", inline(_build_period_masks()))
        .filter("months & covered != 0 AND (year IS NOT NULL OR suffix = '')")
        .groupBy("genre", "rating_source", "year", "suffix")
        .agg(*sum_exprs)
        .selectExpr(
            "genre",
            "rating_source",
            "if(year IS NULL, 'all', format_string('%04d%s', year, suffix)) AS period",
            "total_ratings",
            "stars / total_ratings AS avg_rating",
            "coalesce(total_users, 0) AS total_users",
            "total_movies",
        )
    )


def _add_all_time_rows(df: DataFrame) -> DataFrame:
    """Add a copy of each row with a null year, which represents the all-time period."""
    return df.withColumn("year", explode(array("year", lit(None))))


def _build_month_masks(df: DataFrame, keys: list[str], count_column: str) -> DataFrame:
    """Build yearly and all-time bitmasks of the active months for each key, with ``count_column`` set to 1."""
    mask = bit_or("months").alias("months")
    yearly = df.groupBy("year", *keys).agg(mask)
    all_time = yearly.groupBy(*keys).agg(mask)
    return union_by_name([yearly, all_time]).withColumn(count_column, lit(1))


def _build_period_masks() -> Column:
    """Build an array of structs with the bitmask of the full year, each quarter and each month per rating source."""
    period_masks = {"": 0xFFF}
    period_masks.update(
        {f"-Q{quarter + 1}": 0b111 << 3 * quarter for quarter in range(4)}
    )
    period_masks.update({f"-{month + 1:02d}": 1 << month for month in range(12)})
    struct_exprs = [
        f"named_struct('rating_source', '{source}', 'suffix', '{suffix}', 'covered', {source_mask})"
        for suffix, mask in period_masks.items()
        for source, source_mask in {
            "history": mask,
            "additional": mask << 12,
            "all": mask | mask << 12,
        }.items()
    ]
    return expr(f"array({', '.join(struct_exprs)})")
