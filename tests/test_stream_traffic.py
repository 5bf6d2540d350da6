"""Test that micro-batches matching ratings to recommendations shuffle the ratings as few times as possible."""

from datetime import datetime, timedelta

import pytest

from reelmart.operators.reshape import union_by_name
from reelmart.session import settings_applied
from reelmart.sources.feeds import ADDITIONAL, HISTORY, RECOMMENDATIONS
from reelmart.sources.usable import USER_MOVIE_KEY
from reelmart.storage.scratch import staged
from reelmart.storage.upserts import MIN_BUCKETS
from reelmart.streaming import attribution, outcomes
from reelmart.streaming.jobs import start_stream, read_stream_result
from tests.comparison import assert_rows_equal
from tests.made_up_data import create_dataframe, write_table
from tests.traffic import measure_input_rows, measure_shuffle_write_bytes

RATINGS, SERVED = 60_000, 600


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def events(spark):
    def generate_events(num_rows, start_date, value_expr):
        timestamp_expr = (
            f"timestampadd(SECOND, id, TIMESTAMP_NTZ '{start_date}') AS tstamp"
        )
        id_exprs = ["string(id % 500) AS userid", "string(hash(id)) AS movieid"]
        return spark.range(num_rows, numPartitions=1).selectExpr(
            *id_exprs, value_expr, timestamp_expr
        )

    return staged(
        union_by_name(
            [
                generate_events(RATINGS, "2024-01-02", "4D AS rating"),
                generate_events(SERVED, "2024-01-01", "3D AS prediction"),
            ]
        )
    )


@pytest.fixture(scope="module")
def one_shuffle(spark, events):
    return measure_shuffle_write_bytes(
        spark,
        events.repartition(*USER_MOVIE_KEY).write.format("noop").mode("append").save,
    )


def test_ratings_are_attributed_and_stored_with_one_shuffle(
    spark, store, events, one_shuffle
):
    with store.change() as txn:
        assert (
            measure_shuffle_write_bytes(
                spark, lambda: attribution._attribute_batch(txn, events)
            )
            < 1.5 * one_shuffle
        )
    attributed_df = store.read(attribution.ATTRIBUTED_RATINGS)
    assert (
        attributed_df.count(),
        attributed_df.filter("predictedrating = 3").count(),
    ) == (RATINGS, SERVED)
    assert len(attributed_df.inputFiles()) == MIN_BUCKETS


def test_unmatched_ratings_are_excluded_from_joins(spark, store, events, one_shuffle):
    with store.change() as txn:
        assert (
            measure_shuffle_write_bytes(
                spark, lambda: outcomes._match_batch(txn, events.drop("prediction"))
            )
            < 3 * one_shuffle
        )
    assert store.read(outcomes.OUTCOMES).count() == SERVED


def test_unmatched_ratings_are_not_scanned_for_join(spark, store, events):
    with store.change() as txn:
        assert (
            measure_input_rows(
                spark, lambda: outcomes._match_batch(txn, events.drop("prediction"))
            )
            < 3.5 * RATINGS
        )
    assert store.read(outcomes.OUTCOMES).count() == SERVED


def test_each_pair_is_emitted_once_despite_duplicates_nulls_and_empty_batches(
    warehouse, tmp_path
):
    # Synthetic rows with duplicates and null fields.
    day1, day2, day3, day4 = (datetime(2024, 1, day) for day in (1, 2, 3, 4))
    incomplete_rows = [
        (None, "1", 4.0, day3),
        ("a", None, 4.0, day3),
        ("a", "1", None, day3),
        ("a", "1", 4.0, None),
    ]
    rating_rows = [("a", "1", 4.0, day3), ("", "", 1.0, day3), *incomplete_rows]
    recommendation_rows = [
        ("a", day1, "1", 3.0),
        ("a", day1, "1", None),
        (None, day1, "1", 3.0),
        ("a", day1, None, 3.0),
    ]
    batches = [
        (incomplete_rows, []),
        (rating_rows, recommendation_rows),
        (
            [*rating_rows, ("a", "1", 2.0, day3), ("a", "1", 4.0, day4)],
            [("a", day2, "1", 3.0), ("", day1, "", 3.0)],
        ),
        (rating_rows, recommendation_rows),
    ]
    for batch_id, (ratings, recommendations) in enumerate(batches):
        for feed, rows in {
            HISTORY: ratings,
            ADDITIONAL: ratings,
            RECOMMENDATIONS: recommendations,
        }.items():
            write_table(tmp_path / feed / f"{batch_id}.parquet", feed, rows)
        start_stream("outcomes", str(tmp_path), warehouse).awaitTermination()
    distinct_ratings = [(day3, 4.0), (day3, 2.0), (day4, 4.0)]
    expected_pairs = [
        ("a", "1", served_at, *rating)
        for served_at in (day1, day2)
        for rating in distinct_ratings
    ]
    assert_rows_equal(
        read_stream_result("outcomes", warehouse),
        [*expected_pairs, ("", "", day1, day3, 1.0)],
    )


@pytest.mark.usefixtures("as_if_large")
def test_each_pair_is_emitted_once_across_batches_for_hot_key(spark, store):
    timestamps = [datetime(2024, 1, 1) + timedelta(hours=hours) for hours in range(60)]
    rows = [
        ("a", "1", 4.0 if index % 2 else None, timestamp)
        for index, timestamp in enumerate(timestamps)
    ]
    for batch in (rows[20:40], rows[:30], rows):
        with store.change() as txn:
            outcomes._match_batch(txn, staged(create_dataframe(spark, HISTORY, batch)))
    expected_pairs = [
        ("a", "1", served_at, rated_at, 4.0)
        for served_at in timestamps[::2]
        for rated_at in timestamps[1::2]
        if rated_at > served_at
    ]
    assert_rows_equal(store.read(outcomes.OUTCOMES), expected_pairs)
