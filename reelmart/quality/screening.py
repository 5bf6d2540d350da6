"""Validate each feed and split it into valid rows and quarantined rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from reelmart.functions.ratings import is_on_scale
from reelmart.operators.joins import lookup_in_place
from reelmart.operators.ranking import flag_duplicates
from reelmart.operators.reshape import union_by_name, union_with_label
from reelmart.quality.suite import SEEN_CODES
from reelmart.session import run_concurrently
from reelmart.sources.feeds import (
    ALL_FEEDS,
    BELIEFS,
    ELICITATION,
    MOVIES,
    RATING_FEEDS,
    RECOMMENDATIONS,
    Feeds,
)
from reelmart.sources.usable import (
    USER_PREDICTION_COLUMN,
    GRAIN,
    SYSTEM_PREDICTION_COLUMN,
)
from reelmart.storage.scratch import staged_for_block
from reelmart.storage.tables import Snapshot, TableStore

VALID_OUTCOME = "kept"

_REQUIRED_COLUMNS = (*GRAIN, "title")
_RATING_SCALE_COLUMNS = (
    "rating",
    "predictedrating",
    USER_PREDICTION_COLUMN,
    SYSTEM_PREDICTION_COLUMN,
)
_NOT_ASKED_SENTINEL = -1

# Feeds that are validated together, mapped to their deduplication key. The elicitation feed allows duplicates.
_DEDUP_KEYS_BY_FEEDS = {
    RATING_FEEDS: GRAIN,
    (BELIEFS,): GRAIN,
    (RECOMMENDATIONS,): GRAIN,
    (ELICITATION,): None,
}


def screen_feeds(store: TableStore, feeds: Feeds) -> Feeds:
    """Write each feed's valid rows under its name and return them. Rejected rows go to ``quarantined_<feed>`` unchanged.

    A rejected row's ``outcome`` is the first rule it fails: ``null_field``, ``unknown_movie`` (not in the validated
    catalogue), ``out_of_range`` or ``repeated``. In valid rows, the "not asked" user prediction sentinel becomes null.
    """
    with store.change() as txn:

        def validate_and_write(
            feed_names: tuple[str, ...],
            dedup_key: list[str] | None,
            movies: DataFrame | None,
        ) -> None:
            combined_df = union_with_label(
                {name: feeds[name] for name in feed_names}, "feed"
            )
            with staged_for_block(
                _with_outcome(combined_df, dedup_key, movies)
            ) as checked_df:
                for name in feed_names:
                    feed_df, is_valid = (
                        checked_df.filter(col("feed") == name).drop("feed"),
                        col("outcome") == VALID_OUTCOME,
                    )
                    txn.create(
                        name,
                        _replace_sentinel_with_null(
                            feed_df.filter(is_valid).drop("outcome")
                        ),
                    )
                    txn.create(f"quarantined_{name}", feed_df.filter(~is_valid))

        validate_and_write((MOVIES,), ["movieid"], None)
        run_concurrently(
            store.spark,
            lambda feed_names: validate_and_write(
                feed_names, _DEDUP_KEYS_BY_FEEDS[feed_names], txn.read(MOVIES)
            ),
            _DEDUP_KEYS_BY_FEEDS,
        )
    return {name: txn.read(name) for name in ALL_FEEDS}


def count_outcomes(snapshot: Snapshot) -> DataFrame:
    """Count the stored rows by ``feed`` and ``outcome``."""
    outcomes = {
        name: union_by_name(
            [
                snapshot.read(name).withColumn("outcome", lit(VALID_OUTCOME)),
                snapshot.read(f"quarantined_{name}"),
            ]
        )
        for name in ALL_FEEDS
    }
    return (
        union_with_label(outcomes, "feed")
        .groupBy("feed", "outcome")
        .agg(count("*").alias("row_count"))
    )


def _replace_sentinel_with_null(df: DataFrame) -> DataFrame:
    return (
        df.replace(_NOT_ASKED_SENTINEL, None, [USER_PREDICTION_COLUMN])
        if USER_PREDICTION_COLUMN in df.columns
        else df
    )


def _with_outcome(
    df: DataFrame, dedup_key: list[str] | None, movies: DataFrame | None
) -> DataFrame:
    reject_reason = when(
        expr(
            " OR ".join(
                f"{name} IS NULL" for name in _REQUIRED_COLUMNS if name in df.columns
            )
        ),
        "null_field",
    )
    checked_df = df
    if movies:
        checked_df = lookup_in_place(
            df, {"movieid": movies.select("movieid", lit(True).alias("is_listed"))}
        )
        reject_reason = reject_reason.when(isnull("is_listed"), "unknown_movie")
    value_rules = {name: is_on_scale(name) for name in _RATING_SCALE_COLUMNS} | {
        "isseen": col("isseen").isin(*SEEN_CODES)
    }
    value_rules[USER_PREDICTION_COLUMN] |= (
        col(USER_PREDICTION_COLUMN) == _NOT_ASKED_SENTINEL
    )
    for name in value_rules.keys() & df.columns:
        reject_reason = reject_reason.when(~value_rules[name], "out_of_range")
    checked_df = checked_df.select(*df.columns, reject_reason.alias("fault"))
    if dedup_key is None:
        return checked_df.select(
            *df.columns, coalesce("fault", lit(VALID_OUTCOME)).alias("outcome")
        )
    # The main rating feed takes precedence over the additional one. Ordering by all columns makes deduplication deterministic.
    dedup_order = [
        isnotnull("fault"),
        col("feed") != RATING_FEEDS[0],
        *map(desc, df.columns),
    ]
    outcome = coalesce(
        "fault", when(col("is_repeat"), "repeated").otherwise(VALID_OUTCOME)
    )
    return flag_duplicates(checked_df, dedup_key, dedup_order, sample_from=df).select(
        *df.columns, outcome.alias("outcome")
    )
