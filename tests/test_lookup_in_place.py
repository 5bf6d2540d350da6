"""Tests for joining events with skewed keys to lookup tables that are too large to broadcast."""

import pytest

from reelmart.operators.joins import lookup_in_place
from reelmart.session import settings_applied
from reelmart.storage.scratch import staged
from tests.comparison import assert_rows_equal
from tests.traffic import measure_shuffle_write_bytes


@pytest.fixture(autouse=True)
def small_broadcasts(spark):
    with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "3KB"}):
        yield


@pytest.fixture(scope="module")
def events(spark):
    first_key_expr = (
        "CASE WHEN id % 50 > 0 THEN string(if(id % 9 = 0, id, id % 40)) END AS first"
    )
    second_key_expr = (
        "CASE WHEN id % 70 > 0 THEN string(if(id % 11 = 0, id, id % 37)) END AS second"
    )
    return staged(
        spark.range(8_000, numPartitions=1).selectExpr(
            first_key_expr, second_key_expr, "sha2(string(id), 256) AS payload"
        )
    )


def create_staged_table(spark, join_key, key_expr):
    return staged(
        spark.range(5, 3_000, numPartitions=1).selectExpr(
            f"string({key_expr}) AS {join_key}", f"id AS {join_key}_value"
        )
    )


def test_matches_left_join_on_null_unmatched_and_duplicate_keys_with_less_shuffle(
    spark, events
):
    lookups = {
        key: create_staged_table(spark, key, "nullif(id - int(id % 10 = 1), 8)")
        for key in ("first", "second")
    }
    baseline_df = events.join(lookups["first"], "first", "left").join(
        lookups["second"], "second", "left"
    )
    rows = []
    shuffle_bytes = measure_shuffle_write_bytes(
        spark,
        lambda: rows.extend(
            lookup_in_place(events, lookups).select(baseline_df.columns).collect()
        ),
    )
    assert shuffle_bytes < measure_shuffle_write_bytes(spark, baseline_df.collect) / 2
    assert_rows_equal(baseline_df, rows)


def test_hot_key_over_broadcast_threshold_uses_shuffle_join(spark, events, capsys):
    lookup_df = create_staged_table(spark, "first", "7")
    hot_events_df = events.filter("first = '7'")
    joined_df = lookup_in_place(hot_events_df, {"first": lookup_df})
    joined_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert joined_df.count() == hot_events_df.count() * lookup_df.count() > 0


def test_numerically_equal_rare_keys_require_exact_string_match(spark):
    # Synthetic malformed IDs.
    id_formats = [
        "{}",
        "0{}",
        " {}",
        "{} ",
        "{}\n",
        "{}.0",
        "+{}",
        "-{}",
        "{}e0",
        "{}000000000000000",
        "{}\u0661",
    ]
    ids = [
        "",
        *{
            id_format.format(number): None
            for number in (*range(120), 9_999)
            for id_format in id_formats
        },
    ]
    rows = [(key, index) for index, key in enumerate(ids)]
    lookup_df = staged(
        spark.createDataFrame([*rows[:-20], (None, -1)], "first string, value bigint")
    )
    events_df = staged(
        spark.createDataFrame([*rows, (None, -2)], "first string, payload bigint")
    )
    expected = [
        (key, index, index if index < len(rows) - 20 else None) for key, index in rows
    ]
    joined_df = lookup_in_place(events_df, {"first": lookup_df})
    assert joined_df.columns == ["first", "payload", "value"]
    assert_rows_equal(joined_df, [*expected, (None, -2, None)])
