"""Tests for the CLI. The ``refresh``, ``check`` and ``sql`` commands are covered by the full refresh tests."""

import pytest

from reelmart.cli import QUERIES, main
from reelmart.plain_sql import statement
from reelmart.sources.feeds import BELIEFS, RATING_FEEDS
from tests.comparison import assert_matches_sql
from tests.made_up_data import generate_edge_case_tables, write_table


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_run_writes_warehouse_table_and_output(spark, odd_dir, warehouse, tmp_path):
    main(
        [
            "run",
            "dim_user",
            odd_dir,
            "--warehouse",
            warehouse.location,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    for users_df in (
        warehouse.model.read("dim_user"),
        spark.read.parquet(str(tmp_path / "result")),
    ):
        assert_matches_sql(users_df, statement("dim_user"), odd_dir)


def test_stream_processes_available_data_and_writes_output(
    spark, odd_dir, warehouse, tmp_path
):
    write_table(
        tmp_path / BELIEFS / "0.parquet", BELIEFS, generate_edge_case_tables()[BELIEFS]
    )
    output_path = str(tmp_path / "result")
    main(
        [
            "stream",
            "error_windows",
            str(tmp_path),
            "--warehouse",
            warehouse.location,
            "--output",
            output_path,
        ]
    )
    assert_matches_sql(
        spark.read.parquet(output_path), statement("error_windows"), odd_dir
    )


def test_stream_reports_missing_model_table(warehouse, tmp_path):
    for feed in RATING_FEEDS:
        write_table(tmp_path / feed / "0.parquet", feed, [])
    with pytest.raises(LookupError, match="has no table dim_movie"):
        main(["stream", "top_movies", str(tmp_path), "--warehouse", warehouse.location])
