"""Movie coverage and user response metrics for the belief elicitation study."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, lit, try_divide

from reelmart.operators.reshape import union_by_name
from reelmart.sources.usable import filter_not_null

_PICK_KEYS = ("month_idx", "src", "movieid")


def compute_response_rates(picks: DataFrame, beliefs: DataFrame) -> DataFrame:
    """Compute movie and answer counts, response rate and watch rate per study month and source list.

    Answers about movies not selected for that month and list count as ``stray_answers`` and are excluded from rates.
    """
    picks_and_beliefs = union_by_name(
        [
            picks.select(*_PICK_KEYS, lit(True).alias("is_pick")),
            beliefs.select(*_PICK_KEYS, lit(False).alias("is_pick"), "isseen"),
        ]
    )
    per_movie = (
        filter_not_null(picks_and_beliefs, *_PICK_KEYS)
        .groupBy(*_PICK_KEYS)
        .agg(
            bool_or("is_pick").alias("picked"),
            count_if(~col("is_pick")).alias("asked"),
            count_if(col("isseen").isin(0, 1)).alias("responded"),
            count_if(col("isseen") == 1).alias("watched"),
        )
    )
    asked, responded, watched = (
        expr(f"sum(if(picked, {name}, 0))")
        for name in ("asked", "responded", "watched")
    )
    return per_movie.groupBy("month_idx", "src").agg(
        count_if("picked").alias("movies_picked"),
        count_if(col("picked") & (col("asked") > 0)).alias("movies_asked"),
        asked.alias("answers"),
        (F.sum("asked") - asked).alias("stray_answers"),
        try_divide(responded, asked).alias("response_rate"),
        try_divide(watched, responded).alias("watch_rate"),
    )
