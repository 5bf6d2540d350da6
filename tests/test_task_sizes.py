"""Test that tasks stay small when fact tables outgrow the session's shuffle partition count."""

import pytest

from reelmart.model.facts import FACT_RATING
from reelmart.model.star import rebuild, rebuild_fact, read_model
from reelmart.plans.dashboard import refresh_dashboard
from reelmart.quality.audit import run_audit, with_frequency_tables
from reelmart.session import settings_applied
from reelmart.sources.feeds import BELIEFS, FEED_COLUMNS, HISTORY, MOVIES, read_feeds
from reelmart.storage.scratch import staged
from reelmart.storage.warehouse import Warehouse

NUM_ROWS = 40_000


@pytest.fixture(scope="module")
def feeds(spark, empty_dir):
    id_exprs = [f"string(pmod(hash(id, {seed}), 500))" for seed in (1, 2)]
    timestamp_expr = "timestampadd(MINUTE, id * 7, TIMESTAMP_NTZ '2024-01-01')"
    synthetic_feeds = {
        MOVIES: spark.range(500, numPartitions=1).selectExpr(
            "string(id)", "'Title'", "'Drama'"
        ),
        HISTORY: spark.range(NUM_ROWS, numPartitions=1).selectExpr(
            *id_exprs, "3D", timestamp_expr
        ),
        BELIEFS: spark.range(NUM_ROWS, numPartitions=1).selectExpr(
            *id_exprs, "1L", "''", "3D", "3D", "1L", timestamp_expr, "0L", "1L", "3D"
        ),
    }
    return read_feeds(spark, empty_dir) | {
        feed: staged(df.toDF(*FEED_COLUMNS[feed]))
        for feed, df in synthetic_feeds.items()
    }


@pytest.fixture(scope="module")
def built(spark, feeds):
    warehouse = Warehouse.scratch(spark)
    rebuild(warehouse.model, feeds)
    return warehouse


def measure_shuffle_rows_per_task(spark, action):
    """Run ``action`` with two shuffle partitions and return the highest per-stage mean of shuffle rows read per task."""
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB",
    }
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    previous_job_ids = {*tracker.getJobIdsForGroup()}
    with settings_applied(spark, settings):
        action()
    context.listenerBus().waitUntilEmpty()
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in {*tracker.getJobIdsForGroup()} - previous_job_ids
    ]
    stages = [
        context.statusStore().lastStageAttempt(max(job.stageIds))
        for job in jobs
        if job.stageIds
    ]
    return max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages)


def test_key_lookup_task_count_scales_with_fact_size(spark, feeds, built):
    assert (
        measure_shuffle_rows_per_task(spark, lambda: rebuild(built.model, feeds))
        < NUM_ROWS / 4
    )
    assert (
        measure_shuffle_rows_per_task(
            spark, lambda: rebuild_fact(built.model, FACT_RATING, feeds)
        )
        < NUM_ROWS / 4
    )
    assert built.model.read(FACT_RATING).dropna().count() == NUM_ROWS


def test_dashboard_task_count_scales_with_fact_size(spark, built):
    assert (
        measure_shuffle_rows_per_task(
            spark, lambda: refresh_dashboard(built.model.snapshot(), built.reports)
        )
        < NUM_ROWS / 4
    )
    assert built.reports.read("dashboard_genres").first().total_ratings == NUM_ROWS


def test_audit_task_count_scales_with_fact_size(spark, feeds, built):
    model = with_frequency_tables(read_model(built.model.snapshot()))
    assert (
        measure_shuffle_rows_per_task(
            spark, lambda: run_audit(built.quality, model, feeds)
        )
        < NUM_ROWS / 4
    )
