"""Test the on-disk size of stored tables."""

from reelmart.session import estimated_bytes


def test_stored_table_is_smaller_than_default_parquet_encoding(spark, store, tmp_path):
    timestamp_expr = "timestampadd(SECOND, id * 7, TIMESTAMP_NTZ '2024-01-01') AS time"
    df = spark.range(100_000, numPartitions=1).selectExpr(
        "id", "pmod(xxhash64(id), 50000) AS key", timestamp_expr
    )
    df.write.parquet(str(tmp_path / "plain"))
    stored_df = store.replace("rows", df)
    assert estimated_bytes(stored_df) < 0.8 * estimated_bytes(
        spark.read.parquet(str(tmp_path / "plain"))
    )
    assert stored_df.count() == stored_df.intersect(df).count() == 100_000
