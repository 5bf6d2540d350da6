"""Test that multi-table transactions are atomic and never delete table data."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelmart.session import settings_applied
from reelmart.storage import upserts
from reelmart.storage.scratch import (
    create_scratch_dir,
    get_checkpoint_dir,
    staged_for_block,
)
from reelmart.storage.tables import month_expr
from reelmart.storage.warehouse import Warehouse
from tests.comparison import assert_rows_equal
from tests.made_up_data import create_dataframe

JANUARY = datetime(2024, 1, 31, 23, 59)
FEBRUARY = datetime(2024, 2, 1)


def test_snapshot_is_isolated_from_table_replacement(spark, store):
    store.replace("numbers", spark.range(2))
    old_snapshot = store.snapshot()
    store.replace("numbers", spark.range(5).toDF("renamed"))
    assert (old_snapshot.read("numbers").count(), store.read("numbers").count()) == (
        2,
        5,
    )


def test_failed_transaction_commits_no_writes(spark, store):
    store.replace("numbers", spark.range(2))
    with pytest.raises(InterruptedError), store.change() as txn:
        txn.append("numbers", spark.range(3))
        txn.replace("other", spark.range(3))
        raise InterruptedError
    assert store.read("numbers").count() == 2
    assert "other" not in store.snapshot()


def test_concurrent_write_conflict_rejects_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.change() as stale_txn:
        stale_txn.replace("numbers", spark.range(1))
        store.replace("numbers", spark.range(2))
    assert store.read("numbers").count() == 2


def test_snapshot_reads_latest_version_and_empty_transaction_is_noop(store):
    for version in range(1, 20):
        with store.change() as txn:
            txn.properties["n"] = version
        with store.change():
            pass
        assert (store.snapshot().version, store.snapshot().properties) == (
            version,
            {"n": version},
        )


def test_append_rejects_schema_mismatch(spark, store):
    store.replace("numbers", spark.range(2))
    with pytest.raises(ValueError, match="has the columns"), store.change() as txn:
        txn.append("numbers", spark.range(2).toDF("other"))


def test_swap_rows_rewrites_only_partitions_with_removed_rows(spark, store):
    def create_events(*rows):
        return create_dataframe(spark, "id int, at timestamp_ntz", rows)

    with store.change() as txn:
        txn.create(
            "events",
            create_events((1, JANUARY), (2, JANUARY), (3, FEBRUARY), (4, None)),
            month_expr("at"),
        )
    unaffected_files = set(
        store.snapshot().read("events", {"2024-02", "unknown"}).inputFiles()
    )
    with store.change() as txn:
        txn.swap_rows(
            "events",
            ["id"],
            retired=create_events((1, JANUARY)),
            added=create_events((1, FEBRUARY)),
        )
    assert_rows_equal(
        store.read("events"), [(1, FEBRUARY), (2, JANUARY), (3, FEBRUARY), (4, None)]
    )
    assert_rows_equal(store.snapshot().read("events", {"2024-01"}), [(2, JANUARY)])
    assert len(unaffected_files) == 2 and unaffected_files < set(
        store.read("events").inputFiles()
    )


def test_compaction_preserves_rows_and_lists_unused_folders(spark, store):
    for _ in range(3):
        with store.change() as txn:
            txn.append("numbers", spark.range(2))
    assert store.unused_folders() == []
    store.compact("numbers")
    assert store.read("numbers").count() == 6
    assert [
        Path(folder.removeprefix("file:")).exists() for folder in store.unused_folders()
    ] == [True] * 3


def test_view_reflects_table_after_replace_and_append(spark, tmp_path):
    layer = Warehouse(spark, str(tmp_path / "the team's warehouse"), "following").model
    layer.replace("numbers", spark.range(2))
    layer.publish_tables(["numbers"])
    layer.publish_view(
        "size", f"SELECT count(*) AS n FROM {layer.qualified('numbers')}"
    )
    assert_rows_equal(layer.published("size"), [(2,)])
    with layer.change() as txn:
        txn.replace("numbers", spark.range(5))
        txn.append("numbers", spark.range(4))
    layer.publish_tables(["numbers"])
    assert_rows_equal(spark.newSession().table("following_model.size"), [(9,)])


def test_publishing_never_drops_managed_table(spark, warehouse):
    layer = warehouse.model
    layer.replace("numbers", spark.range(2))
    layer.publish_view("anything", "SELECT 1 AS one")
    spark.range(5).write.saveAsTable(layer.qualified("numbers"))
    with pytest.raises(ValueError, match="not an external table"):
        layer.publish_tables(["numbers"])
    assert layer.published("numbers").count() == 5


def test_upsert_rewrites_only_affected_buckets_and_rebuckets_as_table_grows(
    spark, store
):
    totals_table = upserts.UpsertTable(
        "totals", ["id"], lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )

    def upsert(start, end):
        with store.change() as txn:
            totals_table.upsert(
                txn,
                spark.range(start, end, numPartitions=1).selectExpr("id", "1L AS n"),
            )
        return store.read("totals").groupBy("n").count()

    upsert(0, 100_000)
    initial_folders = {*store.snapshot().tables["totals"].folders}
    for batch in (1, 2, 3):
        assert_rows_equal(
            upsert(-1, 2).filter("n > 1"), [(batch + 1, 2), (batch, 1)][: min(batch, 2)]
        )
    assert len(initial_folders - {*store.snapshot().tables["totals"].folders}) <= 3
    with settings_applied(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        assert_rows_equal(upsert(0, 50_000), [(5, 2), (3, 1), (2, 49_998), (1, 50_000)])
    assert (
        len(store.snapshot().tables["totals"].folders)
        > len(initial_folders)
        == upserts.MIN_BUCKETS
    )
    assert_rows_equal(upsert(0, 1).filter("n > 4"), [(6, 1), (5, 1)])
    assert list(store.snapshot().tables) == ["totals"]


def test_staged_files_are_deleted_on_context_exit(spark):
    with staged_for_block(spark.range(3)) as staged_df:
        files = [Path(uri.removeprefix("file:")) for uri in staged_df.inputFiles()]
        assert staged_df.count() == 3 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_scratch_dir_is_created_under_configured_checkpoint_dir(spark, tmp_path):
    with settings_applied(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with settings_applied(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert (
                Path(create_scratch_dir(spark).removeprefix("file:")).parent == tmp_path
            )


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
