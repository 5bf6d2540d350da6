"""Skew-aware joins between a large event table and a lookup table with few rows per key.

Broadcast joins need no skew handling. Above the broadcast threshold the join shuffles, and one very active user
or popular movie would send a large share of all events to a single task. These hot keys are detected first and
salted: their events are distributed over many tasks, and only their lookup rows are replicated to each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from itertools import compress, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from reelmart.operators.reshape import union_by_name
from reelmart.operators.skew import get_hot_key_threshold, hot_key_condition
from reelmart.session import (
    broadcast_limit,
    estimated_bytes,
    is_broadcastable,
    eager_shuffle_cleanup,
    get_shuffle_partitions,
    run_concurrently,
)
from reelmart.storage.scratch import checkpoint_dataframe, staged

Join = Callable[..., DataFrame]

_BLOCK = "_block"
_SALT = "_salt"
_USES = "_uses"

# Per-row overhead in a broadcast table, excluding the key and numeric values.
_ROW_BYTES = 24

# Target stored size of an event block in an iterative fit. Smaller inputs still get one block per core.
_BLOCK_BYTES = 128 * 1024**2

# Stored bytes per fan-out task. Events grow about 100x once they are expanded and hashed for an aggregation.
_FAN_OUT_BYTES = 2 * 1024**2

# Approximate size of the event sample used to find frequent keys, as a multiple of the broadcast threshold.
_SAMPLE_PER_BROADCAST = 24

# Matches positive integers in canonical form, the only form that round-trips through a cast to bigint.
_PLAIN_NUMBER = r"\A[1-9][0-9]{0,17}\z"


def estimate_fan_out_tasks(stored_df: DataFrame) -> int:
    """Estimate the task count for a join that emits several rows per row of ``stored_df``.

    Size estimates can be far too high, so the result is capped at a multiple of the session's shuffle partitions.
    """
    return min(
        estimated_bytes(stored_df) // _FAN_OUT_BYTES,
        32 * get_shuffle_partitions(stored_df.sparkSession),
    )


def skew_aware_join(
    events: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
    tasks: int = 0,
) -> DataFrame:
    """Join ``events`` to ``lookup_df`` on ``keys``, salting hot keys. ``how`` is inner, left, left_semi or left_anti.

    If ``events`` is expensive to compute, pass its upstream DataFrame as ``sample_from`` to detect hot keys there.
    Spark sizes join tasks by their input, which gives too few tasks if the output is much larger.
    ``tasks`` sets the partition count of a shuffle join, but only if it exceeds the number of cores.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    if is_broadcastable(lookup_df) or is_broadcastable(sample_from or events):
        return events.join(lookup_df, list(keys), how)
    salter = _KeySalter(sample_from or events, keys)
    salted_events = salter.spread(events)
    if tasks > events.sparkSession.sparkContext.defaultParallelism:
        salted_events = salter.dealt(salted_events, tasks)
    return salter.join(salted_events, lookup_df, how)


def lookup_each(
    events: DataFrame,
    tables: Mapping[str, DataFrame],
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Apply :func:`skew_aware_join` for each join key and its lookup table, without recomputing earlier joins."""
    joined_df = events
    for key, lookup_df in tables.items():
        joined_df = skew_aware_join(
            joined_df, lookup_df, [key], how, sample_from or events
        )
    return joined_df


def lookup_in_place(
    events: DataFrame,
    tables: Mapping[str, DataFrame],
    derived: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Run a left :func:`lookup_each` using partial broadcasts. ``events`` should be cheap to read several times.

    If a table is too large to broadcast, only the rows for the most frequent keys are broadcast, up to the session's
    threshold. An event is shuffled only for those of its keys that were not broadcast.
    ``derived`` maps derived event columns to their expressions, so they can be recomputed instead of shuffled.
    """
    spark = events.sparkSession
    large_tables = {
        key: lookup_df
        for key, lookup_df in tables.items()
        if not is_broadcastable(lookup_df)
    }
    if not large_tables or is_broadcastable(events) or broadcast_limit(spark) <= 0:
        return lookup_each(events, tables, "left")
    broadcast_rows = run_concurrently(
        spark,
        lambda key: _get_broadcast_rows(events, large_tables[key], key),
        large_tables,
    )
    if any(rows is None for rows in broadcast_rows.values()):
        return lookup_each(events, tables, "left")

    def join_subset(rare_key_cols: list[str]) -> DataFrame:
        df = events
        for key in sorted(large_tables, key=lambda key: key not in rare_key_cols):
            df = df.join(broadcast(broadcast_rows[key]), key, "left")
            is_rare = isnotnull(key) & isnull(_USES)
            df = (
                df.filter(is_rare).select(*events.columns)
                if key in rare_key_cols
                else df.filter(~is_rare).drop(_USES)
            )
        return _join_with_compact_keys(
            df, {key: large_tables[key] for key in rare_key_cols}
        )

    joined_df = union_by_name(
        join_subset([*compress(large_tables, mask)])
        for mask in product((False, True), repeat=len(large_tables))
    )
    small_tables = {
        key: lookup_df for key, lookup_df in tables.items() if key not in large_tables
    }
    return lookup_each(joined_df.withColumns(dict(derived or {})), small_tables, "left")


def _join_with_compact_keys(
    events: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Left join each table, encoding string keys that are canonical positive integers as bigint to cut shuffle size.

    Other strings are left unchanged, so keys still match only when exactly equal: ``12`` is not ``012`` or ``12.0``.
    """
    string_keys = [
        key
        for key, lookup_df in tables.items()
        if (key, "string") in {*events.dtypes} & {*lookup_df.dtypes}
    ]
    numeric_cols = {key: f"_{key}_number" for key in string_keys}

    def encode_key(rows: DataFrame, key: str) -> DataFrame:
        is_number = col(key).rlike(_PLAIN_NUMBER)
        number = when(is_number, col(key).try_cast("bigint")).otherwise(0)
        return rows.withColumns(
            {numeric_cols[key]: number, key: when(is_number, "").otherwise(col(key))}
        )

    def decode_key(rows: DataFrame, key: str) -> DataFrame:
        number = col(numeric_cols[key])
        return rows.withColumn(
            key, when(number > 0, number.cast("string")).otherwise(col(key))
        ).drop(numeric_cols[key])

    joined_df = reduce(encode_key, string_keys, events)
    for key, lookup_df in tables.items():
        if key in string_keys:
            joined_df = joined_df.join(
                encode_key(lookup_df, key), [key, numeric_cols[key]], "left"
            )
        else:
            joined_df = joined_df.join(lookup_df, key, "left")
    return reduce(decode_key, string_keys, joined_df)


def _get_broadcast_rows(
    events: DataFrame, lookup_df: DataFrame, key: str
) -> DataFrame | None:
    """Return all lookup rows for the most frequent keys that fit in a broadcast, or None if a hot key does not fit.

    Sampled keys missing from ``lookup_df`` get a row of nulls. The rows are staged so every reader sees the same keys.
    """
    spark = events.sparkSession
    budget_bytes = broadcast_limit(spark)
    sample_df = events.select(key).sample(
        min(1.0, _SAMPLE_PER_BROADCAST * budget_bytes / estimated_bytes(events)), seed=0
    )
    key_counts = (
        sample_df.filter(isnotnull(key)).groupBy(key).agg(count("*").alias(_USES))
    )
    candidates = staged(key_counts.join(lookup_df, key, "left"))
    row_size_sql = " + ".join(
        f"nvl(octet_length(`{name}`), 0)" if dtype == "string" else "8"
        for name, dtype in lookup_df.dtypes
    )
    histogram = sorted(
        candidates.groupBy(_USES)
        .agg(count_distinct(key), expr(f"sum({row_size_sql})"))
        .collect(),
        reverse=True,
    )
    rows_per_task = sum(
        frequency * num_keys for frequency, num_keys, _ in histogram
    ) / get_shuffle_partitions(spark)
    for frequency, _, size_bytes in histogram:
        budget_bytes -= size_bytes
        if budget_bytes < 0:
            return (
                candidates.filter(col(_USES) > frequency)
                if frequency <= rows_per_task
                else None
            )
    return candidates


def block_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join of two DataFrames of distinct rows. Each side is read more than once.

    A key's cost is the product of its row counts on the two sides. For expensive keys, both sides are hashed into
    buckets, and each pair of buckets is joined independently.
    """
    spark = left.sparkSession
    bucket_size = max(2, get_hot_key_threshold(spark) // 20)
    all_keys = left.select(*keys, lit(True).alias("is_left")).union(
        right.select(*keys, lit(False))
    )
    counts = all_keys.groupBy(*keys).agg(
        expr("count_if(is_left) AS _rows"), expr("count_if(!is_left) AS _columns")
    )
    bucket_cols = {
        name: ceil(col(name) / bucket_size) for name in ("_rows", "_columns")
    }
    hot_keys = checkpoint_dataframe(
        counts.filter(expr("double(_rows) * _columns") > bucket_size**2).withColumns(
            bucket_cols
        )
    )
    if hot_keys.isEmpty():
        return left.join(right, list(keys))

    def assign_blocks(df: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
        with_counts_df = skew_aware_join(df, hot_keys, keys, "left").fillna(
            1, list(bucket_cols)
        )
        bucketed_df = with_counts_df.withColumn(
            hash_col, pmod(xxhash64(*df.columns), col(hash_col))
        )
        replicated_df = bucketed_df.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        )
        return replicated_df.repartition(
            get_shuffle_partitions(spark), *keys, *bucket_cols
        )

    return (
        assign_blocks(left, "_rows", "_columns")
        .join(assign_blocks(right, "_columns", "_rows"), [*keys, *bucket_cols])
        .drop(*bucket_cols)
    )


@contextmanager
def alternating_lookups(
    events: DataFrame, first: str, second: str, numbers: int = 3
) -> Iterator[tuple[Join, Join]]:
    """Yield two inner join functions for an iterative fit, one on the ``first`` key and one on the ``second``.

    Each function takes a lookup table with one row of ``numbers`` numeric values per key and, optionally, aggregates
    to compute grouped by the other key. The events are cached in a few blocks by each key and never reshuffled.
    A small table is broadcast; each row of a large table is sent once to every block that contains its key.
    Aggregation runs within each block, so partial sums are shuffled only if a key is too large for one block.

    Shuffle files are cleaned up after every action, and those of the cached events on exit. The cached events keep
    their lineage and are recomputed if an executor is lost.
    """
    spark = events.sparkSession
    target_blocks = max(
        spark.sparkContext.defaultParallelism, estimated_bytes(events) // _BLOCK_BYTES
    )
    num_blocks = min(get_shuffle_partitions(spark), target_blocks)
    other_keys = {first: second, second: first}
    salters = run_concurrently(
        spark, lambda key: _KeySalter(events, [key], num_blocks), other_keys
    )
    cached_events, routing_tables = {}, {}
    for key, other_key in other_keys.items():
        cached_events[other_key] = (
            salters[other_key]
            .in_blocks(events)
            .sortWithinPartitions(_BLOCK, key)
            .persist()
        )
        block_keys = cached_events[other_key].select(_BLOCK, key).distinct()
        routing_tables[key] = (
            block_keys.repartition(num_blocks, key).sortWithinPartitions(key).persist()
        )

    def fits_broadcast(key: str) -> bool:
        row_bytes = octet_length(key) + _ROW_BYTES + 8 * numbers
        table_bytes = (
            cached_events[key].select(key).distinct().agg(F.sum(row_bytes)).first()[0]
        )
        return (table_bytes or 0) <= broadcast_limit(spark)

    def join(key: str, lookup_df: DataFrame, *aggregates: Column) -> DataFrame:
        other_key = other_keys[key]
        if use_broadcast[key]:
            joined_df = cached_events[other_key].join(broadcast(lookup_df), key)
        else:
            routed_df = (
                routing_tables[key]
                .hint("merge")
                .join(lookup_df, key)
                .repartitionById(num_blocks, _BLOCK)
            )
            joined_df = (
                cached_events[other_key].hint("merge").join(routed_df, [_BLOCK, key])
            )
        return (
            salters[other_key].aggregate(joined_df, aggregates)
            if aggregates
            else joined_df
        ).drop(_BLOCK)

    event_rdds = []
    try:
        use_broadcast = run_concurrently(spark, fits_broadcast, cached_events)
        event_rdds = [cached_df.rdd for cached_df in cached_events.values()]
        with eager_shuffle_cleanup(spark):
            yield partial(join, first), partial(join, second)
    finally:
        for cached_df in (*routing_tables.values(), *cached_events.values()):
            cached_df.unpersist()
        for rdd in event_rdds:
            rdd.cleanShuffleDependencies()


class _KeySalter:
    """Salts the join keys if ``rows`` contains hot keys, and leaves them unchanged otherwise."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], tasks: int | None = None):
        self._tasks = tasks or get_shuffle_partitions(rows.sparkSession)
        self._is_hot = (
            hot_key_condition(rows, keys, tasks)
            if tasks
            else hot_key_condition(rows, keys)
        )
        self._keys = list(keys) if self._is_hot is None else [*keys, _SALT]

    def spread(self, events: DataFrame) -> DataFrame:
        """Salt hot keys by input partition id, which also splits exact duplicates and is stable across task retries."""
        if self._is_hot is None:
            return events
        return events.withColumn(
            _SALT, when(self._is_hot, spark_partition_id() % self._tasks).otherwise(0)
        )

    def dealt(self, salted_events: DataFrame, tasks: int) -> DataFrame:
        """Repartition salted events into ``tasks`` partitions, which :meth:`join` uses without another shuffle."""
        return salted_events.repartition(tasks, *self._keys)

    def in_blocks(self, events: DataFrame) -> DataFrame:
        """Salt the events and partition them into one block per task, adding a block id column."""
        block_id = pmod(F.hash(*self._keys), lit(self._tasks))
        return (
            self.spread(events)
            .withColumn(_BLOCK, block_id)
            .drop(_SALT)
            .repartitionById(self._tasks, _BLOCK)
        )

    def aggregate(
        self, partitioned_df: DataFrame, aggregates: Sequence[Column]
    ) -> DataFrame:
        """Aggregate :meth:`in_blocks` output by key. If no key spans blocks, adding the block id avoids a shuffle."""
        group_cols = [_BLOCK, *self._keys] if self._is_hot is None else self._keys[:-1]
        return partitioned_df.groupBy(*group_cols).agg(*aggregates)

    def join(
        self, salted_events: DataFrame, lookup_df: DataFrame, how: str
    ) -> DataFrame:
        """Join salted events to the lookup table, replicating its hot-key rows once per salt value."""
        if self._is_hot is not None:
            max_salt = when(self._is_hot, self._tasks - 1).otherwise(0)
            lookup_df = lookup_df.withColumn(_SALT, explode(sequence(lit(0), max_salt)))
        return salted_events.join(lookup_df, self._keys, how).drop(_SALT)
