"""Append a delivery of ratings, such as a new cohort, to a stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, to_json, xxhash64

from reelmart.model.dimensions import DIM_USER, DIMENSIONS
from reelmart.model.facts import FACT_RATING, rating_events, resolve_keys
from reelmart.model.star import RATING_DELIVERIES, extend_dimensions
from reelmart.sources.feeds import RATING_SOURCES, Feeds, union_ratings
from reelmart.storage.tables import Snapshot, TableStore


def append_ratings(
    model: TableStore, delivery: Feeds, delivery_id: str | None = None
) -> None:
    """Extend the user and date dimensions and append facts from the rating feeds in ``delivery``.

    Existing keys and data files are unchanged. A ``delivery_id`` already applied since the fact table was last
    built is skipped. Without an id, a delivery is identified by its content: it is skipped if it was applied
    before, or if the fact table already contains all of its rows, as it does after a build from the same feed.
    """
    if delivery_id is None and _is_already_loaded(model.snapshot(), delivery):
        return
    with model.change() as txn:
        if txn.is_first_offer(
            RATING_DELIVERIES, delivery_id or _compute_digest(union_ratings(delivery))
        ):
            txn.append(
                FACT_RATING,
                resolve_keys(rating_events(delivery), extend_dimensions(txn, delivery)),
            )


def count_ratings_per_user(snapshot: Snapshot) -> DataFrame:
    """Return every row of the user dimension with its rating fact count for each source."""
    columns = {f"{source}_rows": source for source in RATING_SOURCES.values()}
    counts = [
        count_if(col("rating_source") == source).alias(name)
        for name, source in columns.items()
    ]
    user_counts = snapshot.read(FACT_RATING).groupBy("user_sk").agg(*counts)
    return (
        snapshot.read(DIM_USER)
        .join(user_counts, "user_sk", "left")
        .fillna(0, subset=list(columns))
    )


def _compute_digest(df: DataFrame) -> str:
    """Compute a content hash that is independent of row order."""
    return str(
        df.agg(
            F.sum(xxhash64(to_json(struct("*")), "tstamp").cast("decimal(38)"))
        ).first()[0]
    )


def _is_already_loaded(snapshot: Snapshot, delivery: Feeds) -> bool:
    incoming = resolve_keys(
        rating_events(delivery), {name: snapshot.read(name) for name in DIMENSIONS}
    )
    sources = [RATING_SOURCES[feed] for feed in delivery]
    existing = (
        snapshot.read(FACT_RATING).filter(col("rating_source").isin(sources)).distinct()
    )
    # A fact loaded before its movie was added to the catalogue may be stored with a null movie_sk.
    unmatched_with_null_sk = (
        incoming.distinct()
        .subtract(existing)
        .withColumn("movie_sk", lit(None).cast("bigint"))
    )
    return unmatched_with_null_sk.subtract(existing).isEmpty()
