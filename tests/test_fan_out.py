"""Tests that fan-out joins scale their partition count with the ratings size without changing results."""

import re

import pytest

from reelmart.analytics.genres import rollup_by_period
from reelmart.operators import joins
from reelmart.recommenders import personal
from reelmart.recommenders.segments import _compute_genre_shares
from reelmart.session import estimated_bytes
from reelmart.sources.feeds import MOVIES, read_feed, read_ratings
from reelmart.sources.usable import latest_ratings
from reelmart.storage.scratch import staged
from tests.comparison import assert_rows_equal


@pytest.fixture
def assert_tasks_follow_size(spark, as_if_large, monkeypatch, capsys):
    def check(ratings_df, build_query, multiplier=1):
        expected = build_query().collect()
        num_partitions = spark.sparkContext.defaultParallelism + 5
        monkeypatch.setattr(
            joins, "_FAN_OUT_BYTES", estimated_bytes(ratings_df) // num_partitions
        )
        repartitioned_df = build_query()
        repartitioned_df.explain()
        assert re.search(
            rf"hashpartitioning\(.*, {multiplier * num_partitions}\)",
            capsys.readouterr().out,
        )
        assert_rows_equal(repartitioned_df, expected)

    return check


def test_genre_rollup_scales_partitions(spark, odd_dir, assert_tasks_follow_size):
    ratings_df = read_ratings(spark, odd_dir)
    assert_tasks_follow_size(
        ratings_df,
        lambda: rollup_by_period(ratings_df, read_feed(spark, odd_dir, MOVIES)),
    )


def test_genre_shares_scale_partitions(spark, odd_dir, assert_tasks_follow_size):
    ratings_df = read_ratings(spark, odd_dir)
    assert_tasks_follow_size(
        ratings_df,
        lambda: _compute_genre_shares(ratings_df, read_feed(spark, odd_dir, MOVIES)),
    )


def test_personal_recommendations_scale_partitions(
    spark, odd_dir, store, assert_tasks_follow_size
):
    ratings_df = staged(latest_ratings(read_ratings(spark, odd_dir)))
    with store.change() as model:
        personal.fit_preferences(model, ratings_df, read_feed(spark, odd_dir, MOVIES))
    assert_tasks_follow_size(
        ratings_df, lambda: personal.recommend(model, ratings_df), multiplier=2
    )
