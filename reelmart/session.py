"""Helpers for creating and configuring a Spark session and running concurrent jobs."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

K = TypeVar("K")
V = TypeVar("V")

_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Approximate upper bound on the ratio of shuffle size to Parquet size for the same rows.
_SHUFFLE_EXPANSION_FACTOR = 4

# These settings only affect performance and resource usage. Results do not depend on the session or its time zone.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checks and iterative model fits run the same generated code in many stages. Cache it so it is compiled once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("reelmart").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Parse a size setting such as ``10MB`` or ``-1`` into bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes."""
    return get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a stored table, but an overestimate after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark would broadcast ``df``, which also means it fits in a single task."""
    return estimated_bytes(df) <= broadcast_limit(df.sparkSession)


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Spark delete shuffle files after each action instead of waiting for garbage collection."""
    return settings_applied(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def scaled_shuffle_partitions(
    spark: SparkSession, tables: Iterable[DataFrame]
) -> AbstractContextManager[None]:
    """Temporarily scale up the shuffle partition count for the largest of ``tables`` to avoid spills.

    AQE coalesces small partitions but does not split uniformly large ones. Size estimates can be far too
    high, so the count is capped at a multiple of the session's shuffle partition count.
    """
    current_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS_CONF, None) or get_shuffle_partitions(spark)
    )
    partition_bytes = get_conf_bytes(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    target_partitions = (
        _SHUFFLE_EXPANSION_FACTOR
        * max(map(estimated_bytes, tables), default=0)
        // partition_bytes
    )
    target_partitions = min(target_partitions, 32 * get_shuffle_partitions(spark))
    return settings_applied(
        spark,
        (
            {_INITIAL_PARTITIONS_CONF: str(target_partitions)}
            if target_partitions > current_partitions
            else {}
        ),
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[K], V], items: Iterable[K]
) -> dict[K, V]:
    """Run ``job(item)`` for all items concurrently, so the cluster stays busy while each job's last tasks finish."""
    items = list(items)
    if len(items) < 2:
        return {item: job(item) for item in items}
    with ThreadPoolExecutor(len(items)) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
