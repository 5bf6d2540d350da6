"""Tests for a warehouse persisted between runs, using synthetic feeds, files and data corruption."""

from datetime import datetime

import pytest

from reelmart.cli import QUERIES, main
from reelmart.plans import clean, refresh
from reelmart.plans.deliveries import refresh_from_deliveries
from reelmart.plans.refresh import publish_from_raw, store_feeds
from reelmart.sources.deliveries import LANDED_FILES, read_landed_files
from reelmart.sources.feeds import HISTORY, MOVIES, read_feeds
from tests.comparison import assert_rows_equal
from tests.made_up_data import create_dataframe, write_tables

MAY = datetime(2024, 5, 1)
JUNE = datetime(2024, 6, 1)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    ratings_csv = f"header\nb,2,5.0,{JUNE}\n"
    deliveries = [
        (HISTORY, ratings_csv),
        (HISTORY, ratings_csv),
        (HISTORY, "header\nb,2,x"),
        (MOVIES, "header\n2,Second,Drama"),
    ]
    tables = {
        MOVIES: [("1", "First", "Comedy")],
        HISTORY: [("a", "1", 4.0, MAY), ("a", "2", 3.0, MAY)],
        LANDED_FILES: [
            (file_id, feed, JUNE, text)
            for file_id, (feed, text) in enumerate(deliveries)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("kept"), tables)


@pytest.fixture
def kept(spark, folder, warehouse):
    store_feeds(warehouse.raw, read_feeds(spark, folder))
    publish_from_raw(warehouse)
    return warehouse


@pytest.fixture
def command(spark, kept, tmp_path):
    def run_command(*args, name=kept.name):
        main(
            [
                *args,
                "--warehouse",
                kept.location,
                "--name",
                name,
                "--output",
                str(tmp_path / args[0]),
            ]
        )
        return spark.read.parquet(str(tmp_path / args[0]))

    return run_command


def test_deliveries_are_published_exactly_once_after_interruption(
    spark, folder, kept, command, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "run_audit", interrupt)
        refresh_from_deliveries(kept, read_landed_files(spark, folder))
    assert_rows_equal(kept.model.published("vw_ratings_temporal"), [(2024, 5, 2)])

    file_status_df = command("deliver", folder).select("file_id", "status")
    assert_rows_equal(
        file_status_df, enumerate(["loaded", "resent", "bad_value", "loaded"])
    )
    assert_rows_equal(
        kept.model.published("vw_ratings_temporal"), [(2024, 5, 2), (2024, 6, 1)]
    )
    assert_rows_equal(
        kept.model.published("vw_genre_performance"),
        [("Comedy", 4.0, 1, 1), ("Drama", 4.0, 2, 1)],
    )
    versions = kept.raw.snapshot().version, kept.model.snapshot().version
    refresh_from_deliveries(kept, read_landed_files(spark, folder))
    assert (kept.raw.snapshot().version, kept.model.snapshot().version) == versions


def test_checks_report_corruption_without_modifying_model(spark, folder, kept, command):
    with kept.model.change() as transaction:
        transaction.append("dim_user", transaction.read("dim_user"))
        transaction.replace(
            "fact_user_rating",
            transaction.read("fact_user_rating")
            .replace(4.0, 9.0)
            .replace(1, 7, "movie_sk"),
        )
    version = kept.model.snapshot().version

    summary = {
        row.table_name: row
        for row in QUERIES["quality_audit"](spark, folder, kept).collect()
    }
    assert (
        summary["dim_user"].repeated_keys,
        summary["fact_user_rating"].rule_issues,
    ) == (1, 1)
    for name in ("dq_user_duplicate_sk", "dq_orphan_movies", "dq_rating_rule"):
        assert QUERIES[name](spark, folder, kept).first()[-1] == 1
    for name, expected_row in {
        "dq_dim_user": ("B_DUPLICATED_user_sk", "issues", 1),
        "dq_fact_user_rating": ("B_INVALID_RATING_RANGE", "issues", 1),
        "dq_key_coverage": ("user_coverage_rating", 1, 2),
        "dq_monthly_volume": ("fact_user_rating", 2024, 5, 2),
    }.items():
        assert expected_row in QUERIES[name](spark, folder, kept).collect()
    mismatches_df = command("reconcile").filter("surplus_rows > 0")
    assert_rows_equal(
        mismatches_df,
        [
            ("dim_user", 2, 0, 1, 1, None, None, None),
            ("fact_user_rating", 2, 1, 1, 0, 0, 1, 0),
        ],
    )
    differences_df = kept.quality.read("differences_fact_user_rating").select(
        "rating", "finding"
    )
    assert_rows_equal(differences_df, [(4.0, "missing"), (9.0, "surplus")])
    assert kept.model.snapshot().version == version


def test_single_fact_rebuild_uses_upserted_catalog(spark, folder, kept, command):
    QUERIES["movie_catalog_upsert"](spark, folder, kept)
    QUERIES["fact_belief"](spark, folder, kept)
    with kept.raw.change() as transaction:
        transaction.append(
            HISTORY, create_dataframe(spark, HISTORY, [("stranger", "2", 1.0, MAY)])
        )
    before = kept.model.snapshot().tables
    assert_rows_equal(command("rebuild", "fact_user_rating"), [(3, 1, 0, 0)])
    assert [
        name
        for name, table in kept.model.snapshot().tables.items()
        if table != before[name]
    ] == ["fact_user_rating"]
    assert_rows_equal(
        kept.model.published("vw_genre_performance"),
        [("Comedy", 4.0, 1, 1), ("Drama", 2.0, 2, 1)],
    )


def test_reopened_warehouse_exposes_every_layer_by_name(kept, command):
    tables = [
        "later_raw.raw_user_rating_history",
        "fact_user_rating",
        "later_quality.check_rating_sources",
    ]
    sql = "SELECT " + ", ".join(
        f"(SELECT count(*) FROM {table}) AS n{index}"
        for index, table in enumerate(tables)
    )
    assert_rows_equal(command("sql", sql, name="later"), [(2, 2, 1)])


def test_clean_model_is_not_published_when_audit_fails(
    spark, folder, warehouse, monkeypatch
):
    clean.publish_clean_model(warehouse, read_feeds(spark, folder))
    quarantined_df = warehouse.layer(clean.SCREENED).read(f"quarantined_{HISTORY}")
    assert_rows_equal(quarantined_df, [("a", "2", 3.0, MAY, "unknown_movie")])
    monkeypatch.setattr(clean, "screen_feeds", lambda store, feeds: feeds)
    with pytest.raises(clean.AuditFailed, match="fact_user_rating"):
        clean.publish_clean_model(warehouse, read_feeds(spark, folder))
    assert_rows_equal(
        warehouse.layer(clean.CLEAN_MODEL).published("vw_ratings_temporal"),
        [(2024, 5, 1)],
    )
    assert warehouse.model.snapshot().version == 0
