"""Tests for the number of rows scanned by ingestion and the audit, using synthetic feeds and files."""

from datetime import datetime

import pytest

from reelmart.model.star import rebuild, read_model
from reelmart.plans.deliveries import ingest_new_files
from reelmart.quality.audit import run_audit
from reelmart.sources.deliveries import LANDED_FILES, LEDGER, read_landed_files
from reelmart.sources.feeds import (
    ADDITIONAL,
    ELICITATION,
    HISTORY,
    MOVIES,
    RECOMMENDATIONS,
    TIMESTAMPED_FEEDS,
    read_feeds,
)
from reelmart.storage.warehouse import Warehouse
from tests.comparison import assert_rows_equal
from tests.made_up_data import write_tables
from tests.traffic import measure_input_rows

NUM_ROWS = 2_000
MAY, JUNE, JULY = (datetime(2024, month, 1) for month in (5, 6, 7))


@pytest.fixture(scope="module")
def audited(spark, tmp_path_factory):
    tables = {
        MOVIES: [("1", "First", "Comedy"), ("2", "Second", None), ("2", "Twin", None)],
        HISTORY: [("a", "1", 4.0, MAY)] * NUM_ROWS,
        ADDITIONAL: [(None, None, None, None), ("", "2", 3.0, MAY)],
        RECOMMENDATIONS: [("a", JUNE, "3", 4.5), (None, MAY, "1", None)],
        ELICITATION: [("1", 0, 1, JULY), ("1", 0, 1, None)],
    }
    feeds = read_feeds(spark, write_tables(tmp_path_factory.mktemp("audited"), tables))
    warehouse, audits = Warehouse.scratch(spark), []
    rebuild(warehouse.model, feeds)
    model = read_model(warehouse.model.snapshot())
    return (
        measure_input_rows(
            spark, lambda: audits.append(run_audit(warehouse.quality, model, feeds))
        ),
        audits[0],
    )


def test_audit_scans_each_fact_table_twice_and_each_feed_once(audited):
    rows_read, _ = audited
    assert 3 * NUM_ROWS <= rows_read < 3.5 * NUM_ROWS


@pytest.mark.parametrize(
    ("check", "rows"),
    [
        ("user_count", [(2, 3)]),
        ("date_count", [(3, 4)]),
        ("rating_count", [(NUM_ROWS + 2, NUM_ROWS + 3)]),
        ("belief_count", [(0, 0)]),
        ("recommendation_count", [(2, 2)]),
        ("rating_null_keys", [(1, 1, 1)]),
        ("user_coverage", [(2, 3), (0, 3), (1, 3)]),
        ("movie_coverage", [(3, 3), (0, 3), (1, 3)]),
    ],
)
def test_counts_are_exact_with_nulls_duplicates_and_empty_feed(audited, check, rows):
    _, audit = audited
    assert_rows_equal(audit.result(check).drop("check_type"), rows)


def test_ingestion_reads_only_matching_records_for_each_feed(spark, store, tmp_path):
    csv_text = "header\n" + "7\n,\n" * (NUM_ROWS // 2)
    csv_files = [
        *[(feed, csv_text) for feed in TIMESTAMPED_FEEDS],
        (HISTORY, csv_text),
        (HISTORY, ""),
        (LEDGER, csv_text),
    ]
    landed_files = [
        (file_id, feed, JUNE, content)
        for file_id, (feed, content) in enumerate(csv_files)
    ]
    files_df = read_landed_files(
        spark, write_tables(tmp_path, {LANDED_FILES: landed_files})
    )
    assert (
        measure_input_rows(spark, lambda: ingest_new_files(store, files_df))
        < len(csv_files) * NUM_ROWS
    )
    expected_statuses = [
        *["loaded"] * len(TIMESTAMPED_FEEDS),
        "resent",
        "loaded",
        "unknown_feed",
    ]
    assert_rows_equal(
        store.read(LEDGER).select("file_id", "status"), enumerate(expected_statuses)
    )
    for feed_df in map(store.read, TIMESTAMPED_FEEDS):
        assert_rows_equal(
            feed_df.groupBy(feed_df.columns[0]).count(),
            [("7", NUM_ROWS // 2), (None, NUM_ROWS // 2)],
        )
