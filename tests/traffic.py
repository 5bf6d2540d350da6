"""Helpers for measuring the input and shuffle metrics of Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import takewhile

from pyspark.sql import SparkSession


def measure_shuffle_write_bytes(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Return the shuffle bytes written by a local session while running ``action``."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    initial_bytes = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - initial_bytes


def measure_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of rows the session reads from files while running ``action``."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)

    def iter_stages_latest_first() -> Iterator:
        context.listenerBus().waitUntilEmpty()
        stages = context.statusStore().stageList(
            None, False, False, empty_quantiles, jvm.java.util.ArrayList()
        )
        return iter(jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages))

    previous_stage_id = next(
        (stage.stageId() for stage in iter_stages_latest_first()), -1
    )
    action()
    return sum(
        stage.inputRecords()
        for stage in takewhile(
            lambda s: s.stageId() > previous_stage_id, iter_stages_latest_first()
        )
    )
