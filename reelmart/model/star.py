"""Build and maintain the star schema's dimension and fact tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, when

from reelmart.functions.dates import day_of
from reelmart.model.dimensions import DIM_MOVIE, DIMENSIONS
from reelmart.model.facts import (
    FACT_RATING,
    FACTS,
    resolve_keys,
    add_catalog_multiplicity,
)
from reelmart.operators.joins import lookup_in_place
from reelmart.session import (
    is_broadcastable,
    scaled_shuffle_partitions,
    run_concurrently,
)
from reelmart.sources.feeds import MOVIES, Feeds
from reelmart.storage.scratch import stage_for_size_estimate
from reelmart.storage.tables import Transaction, Snapshot, TableStore

Tables = Mapping[str, DataFrame]

MODEL_TABLES = (*DIMENSIONS, *FACTS)

# Store property listing the deliveries appended to the rating fact table since it was last built.
RATING_DELIVERIES = "rating_deliveries"

# In an extendable model, this column holds the movie id of fact rows whose movie is not in the catalog yet.
AWAITED_MOVIE = "awaited_movieid"

_PENDING_BUILD = "pending_build"
_FINISHED_BUILD = "finished_build"
_EXTENDABLE_FOLDERS = "extendable_folders"


def rebuild(
    model: TableStore,
    feeds: Feeds,
    build_id: str | None = None,
    facts: Iterable[str] = FACTS,
    review: Callable[[Tables], object] | None = None,
    extendable: bool = False,
) -> None:
    """Write the three dimensions and then the fact tables, atomically replacing the previous model.

    Readers see the previous model until the last table is written, so old facts are never paired with reassigned
    surrogate keys. ``build_id`` identifies the input, for example by a scheduler's run id. Rerunning with the same
    id resumes an interrupted build after the dimension step, and is a no-op if the build has finished.
    ``review`` is called with the written tables before commit; if it raises, the previous model stays current.
    An ``extendable`` model stores facts for movies missing from the catalog separately, so that a late-arriving
    movie rewrites only those rows.
    """
    build_id = build_id or uuid.uuid4().hex
    properties = model.snapshot().properties
    if properties.get(_FINISHED_BUILD) == build_id:
        return
    if properties.get(_PENDING_BUILD) != build_id:
        store_pending_dimensions(model, feeds, build_id)
    finish_pending_build(model, feeds, facts, review, extendable)


def ensure_model(model: TableStore, feeds: Feeds) -> dict[str, DataFrame]:
    """Return all six model tables, building only those missing from the store."""
    snapshot = model.snapshot()
    if not any(name in snapshot for name in MODEL_TABLES):
        rebuild(model, feeds)
    else:
        with model.change() as txn, scaled_shuffle_partitions(
            model.spark, feeds.values()
        ):
            for name in DIMENSIONS.keys() - txn.tables.keys():
                txn.create(name, DIMENSIONS[name].build(feeds))
            for name in FACTS.keys() - txn.tables.keys():
                store_fact(txn, name, feeds)
    return read_model(model.snapshot())


def extend_dimensions(txn: Transaction, feeds: Feeds) -> dict[str, DataFrame]:
    """Append new members from ``feeds`` with the next surrogate keys, and return all three dimensions."""

    def extend_dimension(name: str) -> DataFrame:
        if name not in txn:
            txn.create(name, DIMENSIONS[name].build(feeds))
        elif name != DIM_MOVIE or MOVIES in feeds:
            new_members = DIMENSIONS[name].additions(txn.read(name), feeds)
            if not new_members.isEmpty():
                txn.append(name, new_members)
        return txn.read(name)

    return run_concurrently(txn.spark, extend_dimension, DIMENSIONS)


def store_fact(
    txn: Transaction, name: str, feeds: Feeds, extendable: bool = False
) -> DataFrame:
    """Overwrite one fact table from its feeds, resolving surrogate keys against the stored dimensions."""
    if name == FACT_RATING:
        txn.properties.pop(RATING_DELIVERIES, None)
    dimensions = {dimension: txn.read(dimension) for dimension in DIMENSIONS}
    events = FACTS[name].events(feeds)
    left_join = partial(
        lookup_in_place, derived={"full_date": day_of(FACTS[name].time)}
    )
    if not extendable:
        return txn.replace(name, resolve_keys(events, dimensions, left_join))
    txn.drop(name)
    append_facts(txn, name, resolve_keys(events, dimensions, left_join, ["movieid"]))
    return txn.read(name)


def append_facts(txn: Transaction, name: str, resolved_df: DataFrame) -> None:
    """Append rows to a fact table of an extendable model. They must have their surrogate keys and ``movieid``."""
    fact_df = resolved_df.withColumn(
        AWAITED_MOVIE, when(isnull("movie_sk"), col("movieid"))
    ).drop("movieid")
    txn.append_with_waiting(name, fact_df, AWAITED_MOVIE)


def mark_extendable(txn: Transaction, build_id: str) -> None:
    """Record that the current model tables contain exactly the input identified by ``build_id``."""
    txn.properties |= {
        _FINISHED_BUILD: build_id,
        _EXTENDABLE_FOLDERS: _model_folders(txn),
    }


def is_extendable(model: Snapshot, build_id: str) -> bool:
    """Return whether the model was marked extendable for ``build_id`` and no other job has modified it since."""
    recorded_state = model.properties.get(_FINISHED_BUILD), model.properties.get(
        _EXTENDABLE_FOLDERS
    )
    return recorded_state == (build_id, _model_folders(model))


def rebuild_fact(model: TableStore, name: str, feeds: Feeds) -> DataFrame:
    """Rebuild only the named fact table, and return its row count and the null count of each surrogate key."""
    with model.change() as txn, scaled_shuffle_partitions(model.spark, feeds.values()):
        fact_df = store_fact(txn, name, feeds)
    null_counts = [
        count_if(isnull(dim.key)).alias(f"null_{dim.key}")
        for dim in DIMENSIONS.values()
    ]
    return fact_df.agg(count("*").alias("row_count"), *null_counts)


def store_pending_dimensions(model: TableStore, feeds: Feeds, build_id: str) -> None:
    """Run phase one of a rebuild: write the new dimensions to staging tables that readers do not use."""
    with model.change() as txn:

        def stage_dimension(name: str) -> None:
            txn.prepare(
                name,
                DIMENSIONS[name].build(feeds),
                draft_name=_pending_table_name(name),
            )

        run_concurrently(model.spark, stage_dimension, DIMENSIONS)
        txn.properties[_PENDING_BUILD] = build_id


def finish_pending_build(
    model: TableStore,
    feeds: Feeds,
    facts: Iterable[str] = FACTS,
    review: Callable[[Tables], object] | None = None,
    extendable: bool = False,
) -> None:
    """Run phase two of a rebuild: build the facts against the pending dimensions and publish all tables together.

    Existing fact tables are rebuilt even if ``facts`` omits them, as their surrogate keys would be stale.
    """
    with model.change() as txn, scaled_shuffle_partitions(model.spark, feeds.values()):
        for name in DIMENSIONS:
            txn.rename(_pending_table_name(name), name)
        fact_names = {*facts} | {name for name in FACTS if name in txn}
        if not extendable and all(
            is_broadcastable(txn.read(name)) for name in DIMENSIONS
        ):
            run_concurrently(
                model.spark, lambda name: store_fact(txn, name, feeds), fact_names
            )
        else:
            # Build sequentially to limit memory use: each fact may broadcast tables up to the broadcast threshold.
            for name in sorted(fact_names):
                store_fact(txn, name, feeds, extendable)
        if review:
            review(read_model(txn))
        txn.properties[_FINISHED_BUILD] = txn.properties.pop(_PENDING_BUILD)
        if extendable:
            mark_extendable(txn, txn.properties[_FINISHED_BUILD])


def read_model(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Return the model tables present in ``snapshot``."""
    return {name: snapshot.read(name) for name in MODEL_TABLES if name in snapshot}


def derive_model(feeds: Feeds, *dimension_names: str) -> dict[str, DataFrame]:
    """Build the named dimensions and the facts keyed by them for a single query, without publishing them."""
    dimensions = derive_dimensions(feeds, *dimension_names)
    return {**dimensions, **derive_facts(feeds, dimensions)}


def derive_dimensions(feeds: Feeds, *dimension_names: str) -> dict[str, DataFrame]:
    """Build the named dimensions from ``feeds`` and assign their surrogate keys.

    They are staged for accurate size estimates. Otherwise the planner would assume they are as large as the feeds
    and shuffle every fact table.
    """
    spark = next(iter(feeds.values())).sparkSession
    return run_concurrently(
        spark,
        lambda name: stage_for_size_estimate(DIMENSIONS[name].build(feeds)),
        dimension_names,
    )


def derive_facts(feeds: Feeds, dimensions: Tables) -> dict[str, DataFrame]:
    """Build the fact tables that can be derived from ``feeds``.

    Facts keep the natural key of any omitted dimension. Without the movie dimension, each row gets a ``copies``
    weight instead of being repeated for each catalog entry of its movie.
    """
    facts = {}
    for name, fact in FACTS.items():
        if MOVIES in feeds and any(feed in feeds for feed in fact.feeds):
            events = fact.events(feeds)
            if DIM_MOVIE not in dimensions:
                events = add_catalog_multiplicity(events, feeds[MOVIES])
            facts[name] = resolve_keys(events, dimensions)
    return facts


def get_referenced_keys(
    feeds: Feeds, name: str, dimension_df: DataFrame
) -> dict[str, DataFrame]:
    """Return the dimension keys each fact table would reference. Natural keys are deduplicated before the join."""
    natural_key = DIMENSIONS[name].natural_key
    return {
        fact_name: fact.events(feeds)
        .select(natural_key)
        .distinct()
        .join(dimension_df, natural_key)
        for fact_name, fact in FACTS.items()
    }


def _model_folders(model: Snapshot) -> list[str]:
    return sorted(
        folder
        for name in MODEL_TABLES
        if name in model
        for folder in model.tables[name].folders
    )


def _pending_table_name(name: str) -> str:
    return f"pending_{name}"
