"""Block-based shuffling of many small records, and key salting to bound task size for hot keys.

A corpus has one fingerprint per word. As Spark rows, they would take several times the space of the text, so each
task packs all its records for a target bucket into one compressed block, and Spark shuffles those blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    explode,
    lit,
    pmod,
    sequence,
)

from reelmart.llm.arrays import pack, run_offsets, unpack
from reelmart.llm.memory import memory_returned

# ``settled`` marks records that were finalized on the map side and only need to be passed through.
SHUFFLE_BLOCK_SCHEMA = "bucket int, settled boolean, records binary"


def to_shuffle_blocks(
    hashes: np.ndarray,
    buckets: int,
    columns: Sequence[np.ndarray],
    settled: bool = False,
) -> pa.RecordBatch:
    """Bucket records of 64-bit integers by ``hashes`` and pack them into :data:`SHUFFLE_BLOCK_SCHEMA` rows."""
    bucket_ids = ((hashes >> 32) * np.uint64(buckets) >> 32).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    offsets = run_offsets(bucket_ids[order])
    records = np.stack([column.view(np.int64)[order] for column in columns])
    # Adjacent records usually come from the same document, so XOR delta encoding improves compression.
    deltas = records.copy()
    deltas[:, 1:] ^= records[:, :-1]
    deltas[:, offsets[:-1]] = records[:, offsets[:-1]]
    packed = pa.array(
        [pack(deltas[:, start:stop]) for start, stop in pairwise(offsets)], pa.binary()
    )
    target_buckets = bucket_ids[order[offsets[:-1]]].astype(np.int32)
    return pa.record_batch(
        {
            "bucket": target_buckets,
            "settled": np.full(len(packed), settled),
            "records": packed,
        }
    )


def from_shuffle_blocks(
    batches: Iterable[pa.RecordBatch], num_columns: int
) -> np.ndarray:
    """Decode shuffle blocks into an array of shape ``(num_columns, num_records)``."""
    deltas = (
        unpack(value.as_py(), np.int64).reshape(num_columns, -1)
        for batch in batches
        for value in batch["records"]
    )
    return np.hstack(
        [
            np.empty((num_columns, 0), np.int64),
            *(np.bitwise_xor.accumulate(block, axis=1) for block in deltas),
        ]
    )


def split_settled_blocks(
    blocks: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split shuffle blocks into ``(settled, unsettled)`` batches."""
    return blocks.filter(blocks["settled"]), blocks.filter(pc.invert(blocks["settled"]))


def map_buckets(
    blocks: DataFrame,
    buckets: int,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Repartition shuffle blocks into one partition per bucket and apply ``func`` to each partition."""

    def process_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with memory_returned():
            yield from func(batches)

    return blocks.repartitionById(buckets, "bucket").mapInArrow(process_bucket, schema)


def group_by_salted_key(
    build_df: DataFrame,
    probe_df: DataFrame,
    key: str,
    row_cost: Column,
    cost_per_group: int,
) -> GroupedData:
    """Group each probe row with all build rows that share its key. The ``is_host`` column marks build rows.

    The build side must be small per key, while the probe side can be any size. Probe rows are salted by ``doc_id``
    into groups of about ``cost_per_group``, and build rows are replicated for each salt value (column ``lane``).
    Salt 0 exists even for a key with no probe rows.
    """
    # Small enough to broadcast: there are fewer hot keys than salted groups, each of which is a task's worth of work.
    hot_keys = broadcast(
        probe_df.groupBy(key)
        .agg(ceil(F.sum(row_cost) / cost_per_group).alias("lanes"))
        .filter("lanes > 1")
    )
    num_salts = coalesce("lanes", lit(1))
    replicated = build_df.join(hot_keys, key, "left").withColumn(
        "lane", explode(sequence(lit(0), num_salts - 1))
    )
    salted = probe_df.join(hot_keys, key, "left").withColumn(
        "lane", pmod(F.hash("doc_id"), num_salts)
    )
    combined = replicated.withColumn("is_host", lit(True)).unionByName(
        salted.withColumn("is_host", lit(False))
    )
    return combined.drop("lanes").groupBy(key, "lane")
