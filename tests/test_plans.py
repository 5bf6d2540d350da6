"""Test that physical query plans scale to large inputs."""

import inspect
import re

import pytest

from reelmart.analytics import queries as analytics
from reelmart.cli import discover_queries
from reelmart.evaluation import queries as evaluation
from reelmart.quality.single_checks import dq_rating_null_keys, dq_rating_rule
from reelmart.session import settings_applied
from reelmart.views import queries as views

# Only reports that write no tables, so the returned plan covers the whole computation.
REPORT_QUERIES = {
    name: query
    for name, query in discover_queries(views, analytics, evaluation).items()
    if "warehouse" not in inspect.signature(query).parameters
}


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain_query(query):
        query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_reports_avoid_forced_broadcasts_cross_joins_and_python_udfs(plan_of, name):
    plan = plan_of(REPORT_QUERIES[name])
    assert not re.search("Broadcast|CartesianProduct|EvalPython", plan)
    assert not re.search(
        r"windowspecdefinition\((\w+#\d+L? (ASC|DESC)|specifiedwindowframe)", plan
    ), "global window"


def test_ratings_are_pruned_and_aggregated_before_joining_movies(plan_of):
    plan = plan_of(views.vw_genre_performance)
    assert plan.count("ReadSchema: struct<movieid:string,rating:double>") == 2
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert (
        operators.index("HashAggregate")
        < operators.index("BroadcastHashJoin")
        < operators.index("Generate")
    )


def test_small_dimension_derived_from_large_feeds_is_broadcast(spark, plan_of):
    with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "50KB"}):
        assert "SortMergeJoin" not in plan_of(dq_rating_null_keys)


@pytest.mark.parametrize(
    "query",
    [
        views.vw_ratings_temporal,
        views.vw_recommendation_quality_metrics,
        dq_rating_rule,
    ],
)
def test_duplicate_listings_are_weighted_instead_of_exploded(plan_of, query):
    plan = plan_of(query)
    assert "copies" in plan and "explode" not in plan


def test_rating_range_filter_is_pushed_down_to_scan(plan_of):
    assert (
        plan_of(analytics.top_movies_by_genre).count("GreaterThanOrEqual(rating,0.5)")
        == 2
    )


@pytest.mark.parametrize(
    "query", [evaluation.error_by_segment, evaluation.approx_metric_uncertainty]
)
def test_all_breakdowns_use_single_scan(plan_of, query):
    assert plan_of(query).count("ReadSchema") == 1
