"""Test the generic operators against brute-force references on skewed data with one hot key."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from reelmart.operators.asof import asof_join
from reelmart.operators.errors import compute_prediction_error
from reelmart.operators.joins import alternating_lookups, block_join, skew_aware_join
from reelmart.operators.ordered import (
    max_so_far,
    min_so_far,
    add_row_numbers,
    add_running_totals,
    cumulative_sum,
)
from reelmart.operators.ranking import flag_duplicates, top_per_group
from reelmart.operators.reshape import explode_sequence
from reelmart.operators.skew import HOT_KEY_ROWS_CONF, hot_key_condition
from reelmart.session import settings_applied
from tests.comparison import assert_rows_equal
from tests.made_up_data import create_dataframe

pytestmark = pytest.mark.usefixtures("as_if_large")

SKEWED_KEYS = ["hot"] * 10 + ["1", "10", "2", "", "Ａ", "😀", None]


def generate_skewed_rows(num_rows, seed=0):
    rng = random.Random(seed)
    return [
        (rng.choice(SKEWED_KEYS), rng.randrange(40), rng.choice([None, 1, 2, 3, 4]))
        for _ in range(num_rows)
    ]


def get_largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_contiguous_and_in_code_point_order_for_any_partitioning(
    spark, partitions
):
    rows = [row[:2] for row in generate_skewed_rows(500)]
    numbered_df = add_row_numbers(
        create_dataframe(spark, "key string, n int", rows).repartition(partitions),
        ["key", "n"],
        "sk",
        start=5,
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or "", row[1])
    )
    assert_rows_equal(
        numbered_df,
        [(row_number, *row) for row_number, row in enumerate(sorted_rows, 5)],
    )


def test_row_numbering_distributes_duplicates_across_partitions(spark):
    numbered_df = add_row_numbers(
        spark.range(4000, numPartitions=8).select(lit("copy").alias("key")),
        ["key"],
        "sk",
    )
    assert get_largest_partition_fraction(numbered_df) < 0.5
    assert sorted(row.sk for row in numbered_df.collect()) == list(range(1, 4001))


def test_running_totals_match_window_aggregates(spark):
    df = create_dataframe(
        spark,
        "key string, at int, n int",
        [(key, at, n) for at, (key, _, n) in enumerate(generate_skewed_rows(600))],
    )
    n = col("n")
    window = Window.partitionBy("key").orderBy(desc("at"))
    totals_df = add_running_totals(
        df,
        ["key"],
        [desc("at")],
        {"sum": cumulative_sum(n), "max": max_so_far(n), "min": min_so_far(n)},
    )
    assert_rows_equal(
        totals_df,
        df.select(
            "*", *[agg_func(n).over(window) for agg_func in (F.sum, F.max, F.min)]
        ),
    )


def test_running_totals_distribute_hot_key_across_partitions(spark):
    df = spark.range(20_000, numPartitions=8).selectExpr(
        "if(id % 10 < 9, 0, id) AS key", "id AS at"
    )
    totals_df = add_running_totals(df, ["key"], ["at"], {"n": cumulative_sum(lit(1))})
    assert get_largest_partition_fraction(totals_df.filter("n > 0")) < 0.4


def test_sampling_detects_only_hot_keys(spark):
    df = spark.range(90_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS key"
    )
    with settings_applied(spark, {HOT_KEY_ROWS_CONF: "2000"}):
        assert_rows_equal(
            df.filter(hot_key_condition(df, ["key"])).distinct(), [("hot",), (None,)]
        )
        assert hot_key_condition(spark.range(90_000), ["id"]) is None
    with settings_applied(spark, {HOT_KEY_ROWS_CONF: "60000"}):
        assert hot_key_condition(df, ["key"]) is None


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize(("looking", "direction"), [("backward", -1), ("forward", 1)])
def test_asof_join_finds_nearest_event_excluding_exact_matches(
    spark, looking, direction, how
):
    rows = [row[:2] for row in generate_skewed_rows(300, seed=1)] + [("hot", None)]
    events = [*generate_skewed_rows(120, seed=2), ("hot", None, 1)]

    def find_nearest_event(key, at):
        valid_events = [
            event for event in events if None not in (*event, at) and event[0] == key
        ]
        candidates = [
            (time, n) for _, time, n in valid_events if (time - at) * direction > 0
        ]
        return min(
            candidates,
            key=lambda event: (event[0] * direction, -event[1]),
            default=(None, None),
        )

    input_dfs = create_dataframe(spark, "key string, at int", rows), create_dataframe(
        spark, "key string, at int, n int", events
    )
    expected = [
        (*row, *find_nearest_event(*row))
        for row in rows
        if how == "left" or find_nearest_event(*row) != (None, None)
    ]
    assert_rows_equal(asof_join(*input_dfs, ["key"], "at", "n", looking, how), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_plain_join(spark, how):
    events_df = create_dataframe(
        spark, "key string, at int, n int", generate_skewed_rows(400)
    )
    lookup_df = create_dataframe(
        spark,
        "key string, label string",
        [("hot", "a"), ("hot", "b"), ("2", "c"), (None, "d"), ("x", "e")],
    )
    assert_rows_equal(
        skew_aware_join(events_df, lookup_df, ["key"], how),
        events_df.join(lookup_df, ["key"], how),
    )


def test_skew_aware_join_distributes_hot_key_across_partitions(spark):
    events_df = spark.range(20_000, numPartitions=16).selectExpr(
        "if(id % 10 < 9, 0, id) AS key"
    )
    lookup_df = spark.range(20_000).selectExpr("int(id) AS key", "id AS label")
    assert get_largest_partition_fraction(events_df.join(lookup_df, "key")) > 0.9
    salted_df = skew_aware_join(events_df, lookup_df, ["key"])
    assert salted_df.count() == 20_000
    assert get_largest_partition_fraction(salted_df) < 0.6


def test_skew_aware_join_rejects_join_types_that_cannot_be_salted(spark):
    with pytest.raises(ValueError, match="cannot be salted"):
        skew_aware_join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize(
    "broadcast_limit",
    ["-1", "400", "10MB"],
    ids=["no table", "one table", "both tables"],
)
def test_alternating_lookups_match_plain_joins_for_any_broadcast_threshold(
    spark, broadcast_limit
):
    events_df = create_dataframe(
        spark,
        "key string, at string, n int",
        [(key, str(at), n) for key, at, n in generate_skewed_rows(400)],
    )
    with (
        settings_applied(
            spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
        ),
        alternating_lookups(events_df, "key", "at") as join_funcs,
    ):
        for agg_func in (F.sum, F.max):
            for key, join_func in zip(["key", "at"], join_funcs):
                lookup_df = events_df.groupBy(key).agg(agg_func("n").alias("figure"))
                assert_rows_equal(join_func(lookup_df), events_df.join(lookup_df, key))


def test_top_per_group_applies_partial_limit_before_shuffle(spark, capsys):
    rows = [(key, at) for at, (key, _, _) in enumerate(generate_skewed_rows(300))]
    top_df = top_per_group(
        create_dataframe(spark, "key string, at int", rows), ["key"], [desc("at")], 3
    )
    top_df.explain()
    assert "Partial" in capsys.readouterr().out
    top_rows_by_key = {
        key: [row for row in reversed(rows) if row[0] == key][:3] for key in SKEWED_KEYS
    }
    assert_rows_equal(
        top_df,
        [
            (*row, rank)
            for group in top_rows_by_key.values()
            for rank, row in enumerate(group, 1)
        ],
    )


def test_flag_duplicates_flags_all_but_top_ranked_row_per_key(spark):
    rows = [row[:2] for row in generate_skewed_rows(500)]
    flagged_rows = flag_duplicates(
        create_dataframe(spark, "key string, n int", rows), ["key"], [desc("n")]
    ).collect()
    assert Counter(row[:2] for row in flagged_rows) == Counter(rows)
    expected = [
        (key, max(n for row_key, n in rows if row_key == key))
        for key in set(SKEWED_KEYS)
    ]
    assert_rows_equal([row[:2] for row in flagged_rows if not row.is_repeat], expected)


def test_explode_sequence_emits_each_value_once_across_chunks(spark):
    exploded_df = explode_sequence(
        create_dataframe(spark, "last bigint", [(1,), (4,), (5,), (13,)]),
        "last",
        "n",
        chunk=4,
    )
    assert_rows_equal(
        exploded_df, [(last, n) for last in (1, 4, 5, 13) for n in range(1, last + 1)]
    )


def test_block_join_distributes_high_fanout_key_across_tasks(spark):
    left_df = create_dataframe(
        spark,
        "key string, a int",
        [*[("hot", n) for n in range(9)], ("1", 1), (None, 1)],
    )
    right_df = create_dataframe(
        spark,
        "key string, b int",
        [*[("hot", n) for n in range(200)], ("1", 1), ("2", 1), (None, 1)],
    )
    rows = (
        block_join(left_df, right_df, ["key"])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert_rows_equal([row[:3] for row in rows], left_df.join(right_df, "key"))
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 3


def test_accuracy_threshold_has_no_floating_point_tolerance(spark):
    df = create_dataframe(
        spark, "p double, e double", [(4.4, 3.9), (3.0, 3.5), (None, 1.0)]
    )
    assert_rows_equal(compute_prediction_error(df, "p", "e"), [(2, 0.5, 0.5, 0.0, 0.5)])
    assert_rows_equal(
        compute_prediction_error(df.filter("p > 9"), "p", "e"),
        [(0, None, None, None, None)],
    )
