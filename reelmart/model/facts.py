"""The rating, belief and recommendation fact tables.

Facts are never filtered or deduplicated. A row with a null or unknown user, movie or date is kept with a null
surrogate key, and a movie id listed twice in the catalog produces two fact rows. The quality checks report both.

An *event* is a fact row before the surrogate key lookup: it has the fact's measures and natural keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from reelmart.functions.dates import day_of, parse_strict_date, year_and_month
from reelmart.model.dimensions import DIMENSIONS
from reelmart.operators.checks import COPIES, value_counts
from reelmart.operators.joins import Join, skew_aware_join, lookup_each
from reelmart.sources.feeds import (
    BELIEFS,
    RATING_FEEDS,
    RECOMMENDATIONS,
    Feeds,
    union_ratings,
)
from reelmart.storage.scratch import stage_for_size_estimate

FACT_RATING = "fact_user_rating"
FACT_BELIEF = "fact_belief"
FACT_RECOMMENDATION = "fact_recommendation"


def rating_events(feeds: Feeds) -> DataFrame:
    """Return the union of both rating feeds, with each row tagged by source."""
    return union_ratings(feeds).select(
        *_natural_keys(),
        "rating",
        col("tstamp").alias("rating_timestamp"),
        "rating_source",
    )


def belief_events(feeds: Feeds) -> DataFrame:
    """Return the belief study responses. Malformed or invalid watch dates become null."""
    return feeds[BELIEFS].select(
        *_natural_keys(),
        col("isseen").alias("is_seen"),
        parse_strict_date("watchdate").alias("watch_date"),
        col("userelicitratin").alias("user_elicit_rating"),
        col("userpredictrating").alias("user_predict_rating"),
        col("usercertainty").alias("user_certainty"),
        "month_idx",
        "src",
        col("systempredictrating").alias("system_predict_rating"),
        col("tstamp").alias("belief_timestamp"),
    )


def recommendation_events(feeds: Feeds) -> DataFrame:
    """Return the served recommendations."""
    return feeds[RECOMMENDATIONS].select(
        *_natural_keys(),
        col("predictedrating").alias("predicted_rating"),
        col("tstamp").alias("recommendation_timestamp"),
    )


@dataclass(frozen=True)
class Fact:
    """A fact table definition: its source feeds, the function that builds its events, and its event time column."""

    feeds: tuple[str, ...]
    events: Callable[[Feeds], DataFrame]
    time: str


FACTS = {
    FACT_RATING: Fact(RATING_FEEDS, rating_events, "rating_timestamp"),
    FACT_BELIEF: Fact((BELIEFS,), belief_events, "belief_timestamp"),
    FACT_RECOMMENDATION: Fact(
        (RECOMMENDATIONS,), recommendation_events, "recommendation_timestamp"
    ),
}


def resolve_keys(
    events: DataFrame,
    dimensions: Mapping[str, DataFrame],
    left_join: Join = partial(lookup_each, how="left"),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Replace natural keys with surrogate keys for the given dimensions.

    If the events are cheap to re-read, pass ``lookup_in_place`` as ``left_join`` to avoid shuffling most of them.
    Natural keys listed in ``keep`` are retained alongside their surrogate keys.
    """
    definitions = {
        name: dimension for name, dimension in DIMENSIONS.items() if name in dimensions
    }
    lookups = {
        dimension.natural_key: dimensions[name].select(
            dimension.natural_key, dimension.key
        )
        for name, dimension in definitions.items()
    }
    passthrough_columns = [
        column for column in events.columns if column not in lookups or column in keep
    ]
    return left_join(events, lookups).select(
        *[dimension.key for dimension in definitions.values()], *passthrough_columns
    )


def add_catalog_multiplicity(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``copies``, the number of rows each event would fan out to in the movie lookup.

    Only the few ids that are duplicated in the catalog are joined.
    """
    id_counts = (
        movies.filter("movieid IS NOT NULL")
        .groupBy("movieid")
        .agg(count("*").alias(COPIES))
    )
    return skew_aware_join(
        events,
        stage_for_size_estimate(id_counts.filter(col(COPIES) > 1)),
        ["movieid"],
        "left",
    ).fillna(1, [COPIES])


def count_rows_per_month(
    events: DataFrame, movies: DataFrame, count_column: str
) -> DataFrame:
    """Count the fact rows that the events produce per ``year`` and ``month``, without resolving surrogate keys."""
    daily_counts = value_counts(
        add_catalog_multiplicity(events.filter("full_date IS NOT NULL"), movies),
        "full_date",
        name=count_column,
    )
    return daily_counts.groupBy(*year_and_month("full_date")).agg(
        F.sum(count_column).alias(count_column)
    )


def _natural_keys() -> list[Column | str]:
    return ["userid", "movieid", day_of("tstamp").alias("full_date")]
