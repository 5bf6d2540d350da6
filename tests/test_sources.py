"""Test reading CSV extracts and loading landed files. All CSV data is synthetic, and some is deliberately malformed."""

from datetime import datetime

import pytest

from reelmart.session import settings_applied
from reelmart.sources.csv_files import read_csv, write_csv
from reelmart.sources.deliveries import LEDGER, append_files, read_landed_files
from reelmart.sources.feeds import ALL_FEEDS, BELIEFS, HISTORY, MOVIES, read_feed
from reelmart.sources.queries import landed_files_load, raw_movies_load
from tests.comparison import assert_rows_equal
from tests.made_up_data import write_tables

NOON = datetime(2025, 1, 1, 12)


@pytest.fixture(params=["whole files", "split files"])
def any_file_size(request, spark):
    split_settings = {
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings_applied(
        spark, split_settings if request.param == "split files" else {}
    ):
        yield


@pytest.mark.parametrize("feed", [MOVIES, HISTORY, BELIEFS])
def test_csv_round_trip_preserves_edge_case_values(
    spark, odd_dir, tmp_path, any_file_size, feed
):
    df = read_feed(spark, odd_dir, feed)
    write_csv(df, str(tmp_path / "csv"))
    assert_rows_equal(
        read_csv(spark, str(tmp_path / "csv"), feed), df.replace("", None)
    )


def test_quoted_newlines_are_preserved_across_file_splits(
    spark, tmp_path, any_file_size, as_if_large
):
    titles = ["one\ntwo", 'say "a"\n\n"b",\nc', "plain", "\n"]
    rows = [
        (str(index), titles[index % 4], "A\nB" if index % 3 else None)
        for index in range(600)
    ]
    lines = [
        ",".join('"' + field.replace('"', '""') + '"' for field in row if field)
        for row in rows
    ]
    (tmp_path / "movies.csv").write_text(
        "\ufeffid,title,genres\n" + "\n\n".join(lines), encoding="utf-8"
    )
    assert_rows_equal(read_csv(spark, str(tmp_path / "movies.csv"), MOVIES), rows)


def test_large_file_is_read_in_multiple_partitions(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text(
        "header\n" + "1,2,3.5,2024-01-01 00:00:00\n" * 1000
    )
    with settings_applied(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        partition_ids = (
            read_csv(spark, str(tmp_path / "ratings.csv"), HISTORY)
            .selectExpr("spark_partition_id()")
            .collect()
        )
    assert len(partition_ids) == 1000 and len(set(partition_ids)) > 4


@pytest.mark.parametrize(
    ("record", "fault"),
    [
        ("1,2,abc", "a bad rating"),
        ("1,2,3.0,2024", "a bad tstamp"),
        ("1,2,3.0,2024-01-01 00:00:00,", "an extra field"),
        ('1,"2', "broken quoting"),
    ],
)
def test_read_csv_raises_on_malformed_record(
    spark, tmp_path, any_file_size, record, fault
):
    (tmp_path / "ratings.csv").write_text("header\n" + "1,2,3.5\n" * 400 + record)
    with pytest.raises(Exception, match=f"ratings.csv has a record with {fault}"):
        read_csv(spark, str(tmp_path / "ratings.csv"), HISTORY).select(
            "userid"
        ).collect()


@pytest.mark.parametrize("split_bytes", ["7", "64", "128m"])
@pytest.mark.parametrize("has_breaks", [False, True])
def test_parsed_rows_are_independent_of_split_size(
    spark, tmp_path, split_bytes, has_breaks
):
    records = {
        b"   ": ("   ", None, None),
        b"1,A\rB,G": ("1", "A\rB", "G"),
        b"id,title,genres": ("id", "title", "genres"),
        b'2,"12"" Single",""': ("2", '12" Single', None),
        b",,": (None, None, None),
    } | ({b'3,"A\r\n\r\nB",G': ("3", "A\r\n\r\nB", "G")} if has_breaks else {})
    (tmp_path / "a.csv").write_bytes(
        b"\xef\xbb\xbf"
        + b"\r\n" * 9
        + b"\r\n".join([b"id,title,genres", *records, b""])
    )
    (tmp_path / "b.csv").write_bytes(b"other,header,with,more,fields\n4,T\n\n4,T")
    with settings_applied(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert_rows_equal(
            read_csv(spark, str(tmp_path), MOVIES),
            [*records.values(), *[("4", "T", None)] * 2],
        )


@pytest.mark.parametrize(
    "start",
    ['h\nx,T,"Drama', 'h\nx,12" Single,G', 'h\nx,The "Best" Film,G', 'id,"title'],
)
def test_read_csv_raises_on_unescaped_or_unclosed_quote(
    spark, tmp_path, any_file_size, start
):
    (tmp_path / "movies.csv").write_text(start + "\n1,Title,Genre" * 400)
    with pytest.raises(Exception, match="movies.csv has a record with broken quoting"):
        read_csv(spark, str(tmp_path / "movies.csv"), MOVIES).count()


def test_landed_file_status_reports_highest_priority_error(spark, tmp_path):
    cases = [
        ("raw_other", 'h\n"', "unknown_feed", 0),
        (HISTORY, 'h\n1,2,x,4,5\n1,"2', "broken_quoting", 0),
        (HISTORY, "h\n1,2,x\n1,2,3,,", "extra_field", 0),
        (HISTORY, "h\n1,2,3\n1,2,1e0", "bad_value", 0),
        (HISTORY, "a,b,c,d,e,f\r\n\r\n1,2,99\r\n1,2,99\r\n1", "loaded", 3),
        (HISTORY, "header only\n", "loaded", 0),
        (MOVIES, "", "loaded", 0),
    ]
    landed_files = [
        (file_id, feed, NOON, text) for file_id, (feed, text, _, _) in enumerate(cases)
    ]
    statuses_df = landed_files_load(
        spark, write_tables(tmp_path, {"landed_files": landed_files})
    )
    assert_rows_equal(
        statuses_df,
        [
            (file_id, feed, *expected)
            for file_id, (feed, _, *expected) in enumerate(cases)
        ],
    )


def test_file_load_is_idempotent_after_interruption_or_rerun(spark, odd_dir, warehouse):
    landed_layer = warehouse.layer("landed")
    files_df = read_landed_files(spark, odd_dir)
    with landed_layer.change() as txn:
        append_files(txn, files_df.filter("file_id < 20"))
    with pytest.raises(InterruptedError), landed_layer.change() as txn:
        append_files(txn, files_df)
        raise InterruptedError
    statuses = landed_files_load(spark, odd_dir, warehouse).collect()
    assert_rows_equal(landed_files_load(spark, odd_dir, warehouse), statuses)
    assert (landed_layer.snapshot().version, landed_layer.read(LEDGER).count()) == (
        2,
        files_df.count(),
    )
    for feed in ALL_FEEDS:
        expected_counts = [
            (status.file_id, status.rows_loaded)
            for status in statuses
            if status.feed == feed and status.rows_loaded
        ]
        assert_rows_equal(
            landed_layer.read(feed).groupBy("file_id").count(), expected_counts
        )


def test_feed_reload_replaces_table_and_reports_rejected_files(
    spark, odd_dir, tmp_path, warehouse
):
    raw_movies_load(spark, odd_dir, warehouse)
    landed_files = [
        (1, MOVIES, NOON, 'h\n1,"A\r\n""B""",""'),
        (2, MOVIES, NOON, "h\n2,B,Drama,extra"),
    ]
    raw_movies_load(
        spark, write_tables(tmp_path, {"landed_files": landed_files}), warehouse
    )
    delivered_layer = warehouse.layer("delivered")
    assert_rows_equal(delivered_layer.published(MOVIES), [(1, "1", 'A\r\n"B"', None)])
    assert_rows_equal(
        delivered_layer.published("movie_files").select("file_id", "status"),
        [(1, "loaded"), (2, "extra_field")],
    )
    assert warehouse.raw.snapshot().version == 0
