"""Upsert catalogue corrections and new movies into the stored movie dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, isnull, struct, when

from reelmart.model.dimensions import DIM_MOVIE, DIMENSIONS
from reelmart.operators.joins import skew_aware_join
from reelmart.operators.ranking import top_per_group
from reelmart.sources.deliveries import parse_delivered_records, get_unprocessed_files
from reelmart.sources.feeds import FEED_COLUMNS, MOVIES
from reelmart.sources.usable import filter_not_null
from reelmart.storage.tables import Transaction, Snapshot, TableStore

_CORRECTIONS = "catalog_corrections"
_MERGED_FILES = "catalog_files"


def merge_latest_corrections(txn: Transaction, records: DataFrame) -> DataFrame:
    """Merge ``records`` into the stored corrections and return the latest record for each movie.

    The last record of the latest file takes precedence. The ordering columns are stored with each record, so a
    late-arriving older file cannot overwrite newer corrections.
    """
    candidates = filter_not_null(records, "movieid")
    if _CORRECTIONS in txn:
        candidates = candidates.unionByName(txn.read(_CORRECTIONS))
    latest = top_per_group(
        candidates,
        ["movieid"],
        [desc(name) for name in ("landed_at", "file_id", "position")],
        1,
    )
    txn.create(_CORRECTIONS, latest.drop("place"))
    return read_corrections(txn)


def read_corrections(snapshot: Snapshot) -> DataFrame:
    """Read the latest correction for each movie, as stored by :func:`merge_latest_corrections`."""
    return snapshot.read(_CORRECTIONS).select(*FEED_COLUMNS[MOVIES])


def apply_corrections(movies: DataFrame, corrections: DataFrame) -> DataFrame:
    """Overwrite the title and genres of movies that have a correction, leaving other rows unchanged."""
    attributes = struct("title", "genres")
    joined = skew_aware_join(
        movies,
        corrections.select("movieid", attributes.alias("latest")),
        ["movieid"],
        "left",
    )
    corrected_columns = {
        name: coalesce("latest", attributes)[name] for name in ("title", "genres")
    }
    return joined.withColumns(corrected_columns).select(*movies.columns)


def merge_catalog_files(model: TableStore, files: DataFrame) -> DataFrame:
    """Merge the landed catalogue files and return the updated dimension with each row's ``merge_action``.

    Only unprocessed files are parsed. Surrogate keys never change and no rows are deleted, so existing facts stay
    valid. New movie ids get the next available keys.
    """
    with model.change() as txn:
        new_files = get_unprocessed_files(txn, files, _MERGED_FILES, MOVIES)
        updates = merge_latest_corrections(
            txn, parse_delivered_records(new_files, MOVIES)
        )
        before = txn.read(DIM_MOVIE)
        inserted = DIMENSIONS[DIM_MOVIE].additions(before, {MOVIES: updates})
        after = txn.replace(
            DIM_MOVIE, apply_corrections(before, updates).unionByName(inserted)
        )
    old_values = before.select("movie_sk", struct("title", "genres").alias("earlier"))
    action = when(isnull("earlier"), "inserted").when(
        col("earlier") != struct("title", "genres"), "updated"
    )
    return after.join(old_values, "movie_sk", "left").select(
        *after.columns, action.otherwise("unchanged").alias("merge_action")
    )
