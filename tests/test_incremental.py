"""Test that incremental jobs write only affected data, recover from interruptions and are idempotent."""

import statistics
from datetime import datetime

import pytest

from reelmart.incremental import queries, ratings
from reelmart.incremental.cohorts import append_ratings
from reelmart.incremental.movie_summary import get_movie_kpis, update_movie_summary
from reelmart.model.star import rebuild, read_model
from reelmart.plain_sql import statement
from reelmart.sources.deliveries import LANDED_FILES
from reelmart.sources.feeds import ADDITIONAL, HISTORY, MOVIES, read_feeds, read_ratings
from reelmart.storage.files import Folder
from reelmart.views.definitions import monthly_ratings
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.made_up_data import create_dataframe, write_tables

MAY, JUNE, JULY = (datetime(2024, month, 1) for month in (5, 6, 7))


@pytest.fixture
def delivery_dir(tmp_path):
    text = f"header\n1,1,2.0,{JUNE}\n1,2,3.0,{JUNE}\n1,1,5.0,{JULY}\n"
    files = [
        (9, HISTORY, MAY, f"header\n1,1,4.5,{JUNE}\n"),
        (2, HISTORY, JULY, text),
        (3, HISTORY, JULY, text),
    ]
    existing_rows = [("1", "1", 4.0, MAY), ("1", "1", 4.0, JUNE), ("1", "2", 3.0, JUNE)]
    return write_tables(tmp_path, {HISTORY: existing_rows, LANDED_FILES: files})


def test_catalog_upsert_is_idempotent(spark, odd_dir, warehouse):
    first_run_rows = queries.movie_catalog_upsert(spark, odd_dir, warehouse).collect()
    assert {row.merge_action for row in first_run_rows} == {
        "inserted",
        "updated",
        "unchanged",
    }
    assert_rows_equal(
        queries.movie_catalog_upsert(spark, odd_dir, warehouse),
        [(*row[:4], "unchanged") for row in first_run_rows],
    )


def test_cohort_append_is_idempotent_and_preserves_existing_files(
    spark, odd_dir, store
):
    feeds = read_feeds(spark, odd_dir)
    cohort = {ADDITIONAL: feeds.pop(ADDITIONAL)}
    rebuild(store, feeds)
    before = store.snapshot()
    for _ in range(2):
        append_ratings(store, cohort, "second cohort")
    after = store.snapshot()
    assert after.version == before.version + 1
    assert all(
        set(table.folders) <= set(after.tables[name].folders)
        for name, table in before.tables.items()
    )
    assert after.read("dim_date").count() > before.read("dim_date").count()
    assert_matches_sql(
        monthly_ratings().over(read_model(after)), statement("monthly_ratings"), odd_dir
    )


def test_each_cohort_is_loaded_exactly_once(spark, tmp_path, warehouse):
    def write_cohort(name):
        files = [(1, MOVIES, MAY, "h\n1,Listed late")]
        return write_tables(
            tmp_path / name,
            {ADDITIONAL: [(name, "1", 3.0, MAY)] * 2, LANDED_FILES: files},
        )

    base_dir = write_cohort("a")
    first_dir = write_cohort("b")
    second_dir = write_cohort("c")
    rebuild(warehouse.model, read_feeds(spark, base_dir))
    queries.movie_catalog_upsert(spark, base_dir, warehouse)
    for folder in (base_dir, first_dir, second_dir, first_dir):
        users_df = queries.additional_cohort_append(spark, folder, warehouse)
    assert_rows_equal(
        users_df, [(key, name, False, 0, 2) for key, name in enumerate("abc", 1)]
    )


def test_late_arriving_file_does_not_overwrite_newer_data(spark, tmp_path, warehouse):
    for index, (landed_at, title, rating) in enumerate(
        [(JULY, "New", 5.0), (MAY, "Old", 1.0)]
    ):
        files = [
            (index, MOVIES, landed_at, f"h\n1,{title}"),
            (9 + index, HISTORY, landed_at, f"h\n1,1,{rating},{MAY}"),
        ]
        folder = write_tables(tmp_path / title, {LANDED_FILES: files})
        queries.movie_catalog_upsert(spark, folder, warehouse)
        queries.rating_delivery_merge(spark, folder, warehouse)
    assert_rows_equal(warehouse.model.read("dim_movie"), [(1, "1", "New", None)])
    assert_rows_equal(
        warehouse.layer("curated").read(ratings.UNIQUE_RATINGS), [("1", "1", MAY, 5.0)]
    )


def test_merge_recovers_from_interruption_and_preserves_unaffected_partitions(
    spark, delivery_dir, warehouse, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    store = warehouse.layer("curated")
    ratings.init_unique_ratings(store, read_ratings(spark, delivery_dir))
    before = store.snapshot()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "create_text", interrupt)
        queries.rating_delivery_merge(spark, delivery_dir, warehouse)
    assert_rows_equal(
        store.read(ratings.UNIQUE_RATINGS), before.read(ratings.UNIQUE_RATINGS)
    )

    changes_df = queries.rating_delivery_merge(spark, delivery_dir, warehouse)
    assert_rows_equal(
        changes_df, [("1", "1", JUNE, 4.0, 2.0, 3), ("1", "1", JULY, None, 5.0, 3)]
    )
    assert queries.rating_delivery_merge(spark, delivery_dir, warehouse).isEmpty()
    expected = [
        ("1", "1", MAY, 4.0),
        ("1", "1", JUNE, 2.0),
        ("1", "2", JUNE, 3.0),
        ("1", "1", JULY, 5.0),
    ]
    assert_rows_equal(store.read(ratings.UNIQUE_RATINGS), expected)
    folders = [
        snapshot.tables[ratings.UNIQUE_RATINGS].folders_of({"2024-05"})
        for snapshot in (before, store.snapshot())
    ]
    assert folders[0] == folders[1]


def test_backfill_appends_each_distinct_file_once_to_matching_partitions(
    spark, delivery_dir, warehouse
):
    assert_rows_equal(
        queries.late_ratings_backfill(spark, delivery_dir, warehouse),
        [(2024, 6, 2, 3, 5), (2024, 7, 0, 1, 1)],
    )
    assert queries.late_ratings_backfill(spark, delivery_dir, warehouse).isEmpty()
    snapshot = warehouse.layer("curated").snapshot()
    assert snapshot.read(ratings.MONTHLY_RATINGS).count() == 7
    assert len(snapshot.tables[ratings.MONTHLY_RATINGS].folders_of({"2024-05"})) == 1


def test_incremental_summary_matches_full_aggregation_and_skips_replayed_batches(
    spark, store
):
    batches = {
        "a": [
            ("u", "1", 0.5, JUNE),
            ("u", "1", 5.0, None),
            ("u", "2", -1.0, MAY),
            ("u", "3", 3.3, MAY),
        ],
        "b": [
            ("u", "1", 4.0, MAY),
            ("u", "3", 3.3, JULY),
            ("u", "3", 3.3, JULY),
            ("u", None, 3.0, MAY),
        ],
        "c": [("u", "1", 9.0, JULY), ("u", "4", 2.0, JULY)],
    }
    for batch_id in "abac":
        update_movie_summary(
            store, create_dataframe(spark, HISTORY, batches[batch_id]), batch_id
        )
    expected = [
        ("1", 3, 9.5 / 3, statistics.stdev([0.5, 5.0, 4.0]), MAY, JUNE),
        ("2", 0, None, None, None, None),
        ("3", 3, 3.3, 0.0, MAY, JULY),
        ("4", 1, 2.0, None, JULY, JULY),
    ]
    assert_rows_equal(get_movie_kpis(store), expected)
