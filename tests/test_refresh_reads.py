"""Test how often a full refresh scans its extracts and tables. All CSV data is synthetic and includes edge cases."""

import pytest

from reelmart.model.facts import FACT_BELIEF
from reelmart.plans.refresh import full_refresh
from reelmart.session import settings_applied
from reelmart.sources.csv_files import read_csv
from reelmart.sources.feeds import MOVIES
from tests.comparison import assert_rows_equal
from tests.test_full_refresh import write_extracts
from tests.traffic import measure_input_rows

NUM_ROWS = 2_000


@pytest.mark.parametrize(
    "other", ["id,title\n2,B", 'id,title\n2,"B\nC"', "movie,name\n2,B"]
)
def test_regular_file_is_scanned_at_most_twice_regardless_of_sibling_files(
    spark, tmp_path, other
):
    (tmp_path / "a.csv").write_text("id,title\n" + "1,A\n" * NUM_ROWS)
    (tmp_path / "b.csv").write_text(other)
    rows = []
    assert (
        measure_input_rows(
            spark, lambda: rows.extend(read_csv(spark, str(tmp_path), MOVIES).collect())
        )
        < 2.5 * NUM_ROWS
    )
    assert sorted(row.movieid for row in rows) == ["1"] * NUM_ROWS + ["2"]


@pytest.mark.parametrize("split_bytes", ["5", "128m"])
def test_read_csv_skips_exactly_one_header_record_per_file(
    spark, tmp_path, split_bytes
):
    file_contents = {
        "usual.csv": "id\n1\n1\n,\n" + "\n" * 20,
        "twice 100%.csv": "id\n2\nid\n",
        "other+%20#.csv": "key\nid\nkey\n",
        "quoted break.csv": '"i\nd"\nid\n',
        "header only.csv": "id",
        "blank.csv": "\n\r\n",
        "empty.csv": "",
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_text(text)
    with settings_applied(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        expected_ids = ["1", "1", None, "2", "id", "id", "key", "id"]
        assert_rows_equal(
            read_csv(spark, str(tmp_path), MOVIES),
            [(movieid, None, None) for movieid in expected_ids],
        )


@pytest.mark.parametrize("text", ["", "\n\r\n", "id,title"])
def test_empty_extract_returns_no_rows(spark, tmp_path, text):
    (tmp_path / "movies.csv").write_text(text)
    assert_rows_equal(read_csv(spark, str(tmp_path / "movies.csv"), MOVIES), [])


def test_summary_recounts_rows_only_when_audit_is_skipped(spark, warehouse, tmp_path):
    extracts = write_extracts(
        tmp_path,
        {"user_rating_history.csv": "header\n" + "1,1,4.0\n,,\n" * (NUM_ROWS // 2)},
    )
    summary_df = full_refresh(extracts, warehouse, "nightly")
    rows = []
    assert (
        measure_input_rows(spark, lambda: rows.extend(summary_df.collect()))
        < 1.5 * NUM_ROWS
    )
    assert [(row.raw_rows, row.rating_facts, row.belief_facts) for row in rows] == [
        (NUM_ROWS + 18, NUM_ROWS + 2, 6)
    ]

    warehouse.model.replace(FACT_BELIEF, warehouse.model.read(FACT_BELIEF).limit(1))
    assert full_refresh(extracts, warehouse, "nightly").first().belief_facts == 1
