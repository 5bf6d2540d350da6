"""Tests for the grain check, which requires (user, movie, timestamp) to be unique in a fact table."""

from datetime import datetime, timedelta
from itertools import product

from reelmart.model.facts import FACT_RATING
from reelmart.quality.suite import CHECKS
from tests.traffic import measure_shuffle_write_bytes

GRAIN_SCHEMA = "user_sk bigint, movie_sk bigint, rating_timestamp timestamp_ntz"


def count_grain_violations(fact_df):
    return CHECKS["rating_grain"].run({FACT_RATING: fact_df}).first().issues


def test_distinguishes_null_negative_and_large_keys_and_close_timestamps(spark):
    keys = [None, 0, 1, -1, 2**24 - 1, 2**24, 2**24 + 1, 2**63 - 1, -(2**63)]
    # Daylight saving time skips 02:00-03:00 on this date in the session time zone.
    timestamps = [
        datetime(2024, 3, 10, hour, 0, *offset)
        for hour in (0, 2, 3, 12)
        for offset in ((0, 0), (0, 1), (1, 0))
    ]
    rows = [
        *product(
            keys,
            keys,
            [
                None,
                datetime(1, 1, 1),
                datetime(1969, 12, 31, 23, 59, 59),
                datetime.max,
                *timestamps,
            ],
        )
    ]
    fact_df = spark.createDataFrame(rows, GRAIN_SCHEMA)
    assert count_grain_violations(fact_df) == 0
    assert (
        count_grain_violations(fact_df.union(fact_df).union(fact_df))
        == count_grain_violations(fact_df.selectExpr("*", "2 AS copies"))
        == len(rows)
    )


def test_shuffles_less_than_plain_group_by(spark):
    key_exprs = [
        f"pmod(xxhash64(id, '{key}'), 1000000) AS {key}"
        for key in ("user_sk", "movie_sk")
    ]
    timestamp_expr = (
        "timestampadd(SECOND, id * 7, TIMESTAMP_NTZ '2024-01-01') AS rating_timestamp"
    )
    fact_df = spark.range(100_000, numPartitions=2).selectExpr(
        *key_exprs, timestamp_expr
    )
    baseline_bytes = measure_shuffle_write_bytes(
        spark, fact_df.groupBy(fact_df.columns).count().filter("count > 1").count
    )
    assert (
        measure_shuffle_write_bytes(spark, lambda: count_grain_violations(fact_df))
        < 0.8 * baseline_bytes
    )


def test_unsorted_timestamps_add_little_shuffle_overhead(spark):
    def measure_shuffle(seconds_expr):
        key_exprs = [
            f"pmod(xxhash64(id, '{key}'), 1000000) AS {key}"
            for key in ("user_sk", "movie_sk")
        ]
        timestamp_expr = f"timestampadd(SECOND, {seconds_expr}, TIMESTAMP_NTZ '2020-01-01') AS rating_timestamp"
        return measure_shuffle_write_bytes(
            spark,
            lambda: count_grain_violations(
                spark.range(100_000, numPartitions=2).selectExpr(
                    *key_exprs, timestamp_expr
                )
            ),
        )

    assert measure_shuffle("pmod(xxhash64(id), 150000000)") < 1.3 * measure_shuffle(
        "id * 7"
    )


def test_distinguishes_timestamps_whose_half_day_buckets_share_low_bits(spark):
    steps = [0, *(sign * 2**bit for bit in range(21) for sign in (1, -1))]
    timestamps = [
        datetime(1970, 1, 1) + timedelta(hours=12 * step, microseconds=offset)
        for step in steps
        for offset in (0, -1)
    ]
    assert (
        count_grain_violations(
            spark.createDataFrame([(1, 1, ts) for ts in timestamps], GRAIN_SCHEMA)
        )
        == 0
    )
