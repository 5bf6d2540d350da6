"""Upserts into a table that is hash-partitioned by key, so that a batch rewrites only the affected buckets."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelmart.operators.reshape import union_by_name
from reelmart.operators.skew import hot_key_condition
from reelmart.session import get_conf_bytes, estimated_bytes
from reelmart.storage.scratch import staged_for_block
from reelmart.storage.tables import Transaction, Snapshot, collect_partition_values

MIN_BUCKETS = 16

# Target on-disk bytes per merge task. The data grows roughly tenfold once it is sorted or hashed.
_MERGE_BYTES = 16 * 1024**2


@dataclass(frozen=True)
class UpsertTable:
    """A stored table and its merge logic. The table registered as ``name`` always holds merged rows.

    ``merge`` takes the union of existing and new rows and returns the merged result. It must handle each value of
    ``keys`` independently, and give the same result whether rows are merged all at once or incrementally.

    ``merge_dealt`` is an optional equivalent for rows already partitioned by ``keys``, and must preserve that
    partitioning. The merge and the write then share one shuffle, and only hot keys go through ``merge``.
    ``inputs`` transforms the existing and new rows before the merge, for logic that also reads another table.
    """

    name: str
    keys: list[str]
    merge: Callable[[DataFrame], DataFrame]
    merge_dealt: Callable[[DataFrame], DataFrame] | None = None
    inputs: Callable[[DataFrame], DataFrame] | None = None

    def upsert(self, txn: Transaction, df: DataFrame) -> None:
        """Upsert ``df``, whose keys must not be null. It is evaluated only once.

        Once buckets outgrow an input split, the table is repartitioned into more buckets. This bounds the data
        rewritten for one late row, regardless of table size.
        """
        buckets = txn.properties.get(f"{self.name}_buckets", MIN_BUCKETS)
        with staged_for_block(df) as updates_df:
            if self.name not in txn:
                merged_df = self._merged(updates_df, buckets)
            else:
                table = txn.tables[self.name]
                affected_buckets = collect_partition_values(
                    updates_df, table.partition_by
                )
                merged_df = self._merged(
                    union_by_name([txn.read(self.name, affected_buckets), updates_df]),
                    buckets,
                )
                table.folders = sorted(
                    {*table.folders} - {*table.folders_of(affected_buckets)}
                )
            txn.append(
                self.name,
                merged_df,
                self._bucket(buckets),
                is_dealt=self.merge_dealt is not None,
            )
        stored_df = txn.read(self.name)
        num_splits = estimated_bytes(stored_df) // get_conf_bytes(
            txn.spark, "spark.sql.files.maxPartitionBytes"
        )
        if num_splits > buckets:
            txn.properties[f"{self.name}_buckets"] = 2 * num_splits
            txn.create(self.name, stored_df, self._bucket(2 * num_splits))

    def read_buckets_of(self, snapshot: Snapshot, df: DataFrame) -> DataFrame:
        """Read only the buckets that may contain the keys in ``df``."""
        return snapshot.read(
            self.name,
            collect_partition_values(df, snapshot.tables[self.name].partition_by),
        )

    def _merged(self, df: DataFrame, buckets: int) -> DataFrame:
        df = self.inputs(df) if self.inputs else df
        if self.merge_dealt is None:
            return self.merge(df)
        num_tasks = buckets * max(
            1, math.ceil(estimated_bytes(df) / _MERGE_BYTES / buckets)
        )
        is_hot_key = hot_key_condition(df, self.keys)
        if is_hot_key is None:
            return self.merge_dealt(df.repartition(num_tasks, *self.keys))
        non_skewed_df = self.merge_dealt(
            df.filter(~is_hot_key).repartition(num_tasks, *self.keys)
        )
        return non_skewed_df.unionByName(self.merge(df.filter(is_hot_key)))

    def _bucket(self, buckets: int) -> str:
        """Return the SQL expression for a row's bucket.

        ``repartition`` uses the same hash, so with a multiple of ``buckets`` tasks, each task writes to one bucket.
        """
        return f"string(pmod(hash({', '.join(self.keys)}), {buckets}))"
