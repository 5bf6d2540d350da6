"""The movie, user and date dimensions.

Surrogate keys are consecutive and ordered by natural key. Ids are strings, so ``10`` sorts before ``2``, and null
is a member that sorts first. A new id therefore shifts all later keys: rebuild dimensions and facts
together, or use :meth:`Dimension.additions`, which preserves existing keys.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, quarter

from reelmart.functions.dates import day_of, sunday_week, year_and_month
from reelmart.operators.ordered import add_row_numbers
from reelmart.sources.feeds import (
    MOVIES,
    TIMESTAMPED_FEEDS,
    USER_FEEDS,
    Feeds,
    union_feeds,
)

DIM_MOVIE = "dim_movie"
DIM_USER = "dim_user"
DIM_DATE = "dim_date"


@dataclass(frozen=True)
class Dimension:
    """Defines how a dimension's members are extracted from the feeds and assigned surrogate keys."""

    key: str
    natural_key: str
    members: Callable[[Feeds], DataFrame]
    tie_breakers: tuple[str, ...] = ()

    def build(self, feeds: Feeds) -> DataFrame:
        """Build the full dimension from the feeds, with surrogate keys starting at 1."""
        return add_row_numbers(
            self.members(feeds), [self.natural_key, *self.tie_breakers], self.key
        )

    def additions(self, existing: DataFrame, feeds: Feeds) -> DataFrame:
        """Return the feed members missing from ``existing``, with surrogate keys continuing from its maximum."""
        existing_keys = existing.select(col(self.natural_key).alias("known")).distinct()
        new_members = self.members(feeds).join(
            existing_keys, col(self.natural_key).eqNullSafe(col("known")), "left_anti"
        )
        max_key = existing.agg(F.max(self.key)).first()[0] or 0
        return add_row_numbers(
            new_members,
            [self.natural_key, *self.tie_breakers],
            self.key,
            start=max_key + 1,
        )


def catalog_rows(feeds: Feeds) -> DataFrame:
    """Return all catalog rows. Duplicate ids are kept so that the quality checks can report them."""
    return feeds[MOVIES].select("movieid", "title", "genres")


def observed_users(feeds: Feeds) -> DataFrame:
    """Return the distinct user ids in the rating, belief and recommendation feeds."""
    return union_feeds(feeds, USER_FEEDS, "userid").distinct()


def observed_dates(feeds: Feeds) -> DataFrame:
    """Return the distinct dates in the feeds, with their calendar attributes. Gaps are not filled."""
    dates = union_feeds(
        feeds, TIMESTAMPED_FEEDS, day_of("tstamp").alias("full_date")
    ).distinct()
    return dates.select(
        "full_date",
        *year_and_month("full_date"),
        dayofmonth("full_date").cast("bigint").alias("day"),
        quarter("full_date").cast("bigint").alias("quarter"),
        sunday_week("full_date").alias("week"),
    )


# Listed in the order of the surrogate key columns in the fact tables.
DIMENSIONS = {
    DIM_USER: Dimension("user_sk", "userid", observed_users),
    DIM_MOVIE: Dimension(
        "movie_sk", "movieid", catalog_rows, tie_breakers=("title", "genres")
    ),
    DIM_DATE: Dimension("date_sk", "full_date", observed_dates),
}
