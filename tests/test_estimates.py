"""Tests that approximate queries stay within tolerance of the exact results."""

from datetime import timedelta

import numpy as np
import pytest

from reelmart.analytics.queries import approx_active_users
from reelmart.evaluation.queries import (
    approx_error_quantiles,
    approx_metric_uncertainty,
)
from reelmart.quality.queries import approx_feed_profile, approx_heavy_keys
from tests.comparison import assert_rows_equal, fetch_sql_rows


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_feed_profile(spark, data_dir):
    profile = approx_feed_profile(spark, data_dir).collect()
    assert len(profile) == 30
    for table, column, *counts, estimate in profile:
        sql = f"SELECT count(), count() - count({column}), count(DISTINCT {column}) FROM {table}"
        [(*exact_counts, exact)] = fetch_sql_rows(sql, data_dir)
        assert (
            counts == exact_counts
            and is_within_tolerance(estimate, exact)
            and (exact > 0 or estimate == 0)
        )


def test_active_users(spark, data_dir):
    sql = "SELECT tstamp::DATE AS day, list(userid) FROM ${user_rows} WHERE userid NOTNULL AND day NOTNULL GROUP BY 1"
    users_by_day = dict(fetch_sql_rows(sql, data_dir))
    estimates = approx_active_users(spark, data_dir).collect()
    assert {row.full_date: row.total_rows for row in estimates} == {
        day: len(users) for day, users in users_by_day.items()
    }
    for row in estimates:
        for window_days in (1, 7, 30):
            users = {
                user
                for days_ago in range(window_days)
                for user in users_by_day.get(row.full_date - timedelta(days_ago), ())
            }
            assert is_within_tolerance(row[f"users_{window_days}d"], len(users))


def test_heavy_keys(spark, data_dir):
    sql = """
        SELECT key_type, key_value, count() AS n
        FROM (UNPIVOT ${all_ratings} ON userid AS 'user', movieid AS 'movie' INTO NAME key_type VALUE key_value)
        GROUP BY 1, 2 HAVING 200 * n >= (SELECT count() FROM ${all_ratings})"""
    assert_rows_equal(approx_heavy_keys(spark, data_dir), fetch_sql_rows(sql, data_dir))


def test_standard_errors_match_user_level_bootstrap(spark, sample_dir):
    sql = """
        SELECT count(), sum(abs(miss)), sum(miss * miss), sum(miss), count() FILTER (abs(miss) <= 0.5)
        FROM ${finite_beliefs} WHERE userid NOTNULL GROUP BY userid ORDER BY userid"""
    user_stats = np.array(fetch_sql_rows(sql, sample_dir))

    def compute_metrics(sample):
        count, abs_error_sum, squared_error_sum, error_sum, accurate_count = sample.sum(
            axis=0
        )
        return [
            abs_error_sum / count,
            (squared_error_sum / count) ** 0.5,
            error_sum / count,
            accurate_count / count,
        ]

    rng = np.random.default_rng(0)
    std_errors = np.std(
        [compute_metrics(rng.choice(user_stats, len(user_stats))) for _ in range(2000)],
        axis=0,
    )
    rows_by_metric = {
        row.metric: row
        for row in approx_metric_uncertainty(spark, sample_dir).collect()
    }
    for name, value, std_error in zip(
        ("mae", "rmse", "bias", "accuracy_rate"),
        compute_metrics(user_stats),
        std_errors,
    ):
        assert rows_by_metric[name][1:] == (
            pytest.approx(value),
            len(user_stats),
            pytest.approx(std_error, rel=0.15),
        )
    assert_rows_equal(
        approx_metric_uncertainty(spark, sample_dir), rows_by_metric.values()
    )


def test_empty_beliefs_return_four_null_metrics(spark, empty_dir):
    expected = [
        (metric, None, 0, None) for metric in ("mae", "rmse", "bias", "accuracy_rate")
    ]
    assert_rows_equal(approx_metric_uncertainty(spark, empty_dir), expected)
