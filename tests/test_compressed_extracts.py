"""Tests for compressed CSV extracts, using synthetic movie data."""

from reelmart.sources.csv_files import read_csv, write_csv
from reelmart.sources.feeds import FEED_COLUMNS, MOVIES
from tests.comparison import assert_rows_equal


def test_compressed_extract_is_smaller_and_round_trips(spark, tmp_path):
    title_expr = """if(id = 7, 'Two\nlines, "quoted"', 'Title ' || id)"""
    movies_df = (
        spark.range(2_000, numPartitions=2)
        .selectExpr("string(id)", title_expr, "'Drama'")
        .toDF(*FEED_COLUMNS[MOVIES])
    )
    sizes = {}
    for compression in ("none", "gzip"):
        write_csv(movies_df, str(tmp_path / compression), compression)
        sizes[compression] = sum(
            file.stat().st_size for file in (tmp_path / compression).glob("part-*")
        )
    assert sizes["gzip"] < sizes["none"] / 3
    assert_rows_equal(read_csv(spark, str(tmp_path / "gzip"), MOVIES), movies_df)
