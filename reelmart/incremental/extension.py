"""Incrementally load new feed rows into every table of a stored star schema."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from reelmart.incremental.catalog import apply_corrections
from reelmart.model.dimensions import DIM_MOVIE, DIMENSIONS
from reelmart.model.facts import FACTS, resolve_keys
from reelmart.model.star import (
    AWAITED_MOVIE,
    Tables,
    append_facts,
    extend_dimensions,
    mark_extendable,
    read_model,
)
from reelmart.operators.joins import skew_aware_join
from reelmart.operators.reshape import union_by_name
from reelmart.session import scaled_shuffle_partitions
from reelmart.sources.feeds import MOVIES, Feeds
from reelmart.storage.scratch import stage_for_size_estimate
from reelmart.storage.tables import Transaction, TableStore


def extend_model(
    model: TableStore,
    deltas: Feeds,
    corrections: DataFrame | None,
    build_id: str,
    validate: Callable[[Tables], object],
) -> None:
    """Apply ``deltas`` (new rows of the five timestamped feeds) and catalogue ``corrections`` to an extendable model.

    The result matches a full rebuild except for surrogate key numbering. Existing keys are preserved, and only facts
    whose movie was missing from the catalogue are rewritten. ``build_id`` and ``validate`` work as in a rebuild, and
    all six tables are likewise committed atomically.
    """
    with model.change() as txn, scaled_shuffle_partitions(model.spark, deltas.values()):
        new_movies = _merge_catalog(txn, corrections) if corrections else None
        dimensions = extend_dimensions(txn, deltas)
        for name, fact in FACTS.items():
            events = fact.events(deltas)
            dfs = (
                []
                if events.isEmpty()
                else [resolve_keys(events, dimensions, keep=["movieid"])]
            )
            if new_movies:
                pending = txn.take_waiting(name, AWAITED_MOVIE).withColumnRenamed(
                    AWAITED_MOVIE, "movieid"
                )
                dfs.append(
                    skew_aware_join(
                        pending.drop("movie_sk"), new_movies, ["movieid"], "left"
                    ).select(*pending.columns)
                )
            if dfs:
                append_facts(txn, name, union_by_name(dfs))
        validate(read_model(txn))
        mark_extendable(txn, build_id)


def _merge_catalog(txn: Transaction, corrections: DataFrame) -> DataFrame | None:
    """Upsert corrections into the movie dimension and return the ids and keys of inserted movies, if any."""
    movies = txn.read(DIM_MOVIE)
    inserted = DIMENSIONS[DIM_MOVIE].additions(movies, {MOVIES: corrections})
    txn.create(DIM_MOVIE, apply_corrections(movies, corrections).unionByName(inserted))
    return (
        None
        if inserted.isEmpty()
        else stage_for_size_estimate(inserted.select("movieid", "movie_sk"))
    )
