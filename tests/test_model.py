"""Tests for star schema rebuilds and for the published views and quality checks on the stored model."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter

from reelmart.model import star
from reelmart.model.queries import dim_user, star_schema_build
from reelmart.model.star import MODEL_TABLES, rebuild, read_model
from reelmart.plain_sql import statement
from reelmart.quality import single_checks, single_checks_sql
from reelmart.quality.audit import run_audit
from reelmart.quality.suite import CHECKS
from reelmart.sources.feeds import ADDITIONAL, read_feeds
from reelmart.storage.tables import TableStore
from reelmart.storage.warehouse import Warehouse
from reelmart.views.definitions import PUBLISHED_VIEWS, publish_views
from tests.comparison import assert_matches_sql

VIEW_TO_QUERY_NAME = {
    "vw_user_kpis": "user_kpis",
    "vw_movie_kpis": "movie_kpis",
    "vw_top_10_movies": "top_movies",
    "vw_genre_performance": "genre_performance",
    "vw_ratings_temporal": "monthly_ratings",
    "vw_movies_50_plus": "much_rated_movies",
    "vw_recommendation_quality_metrics": "recommendation_quality",
    "vw_recommendation_error_by_genre": "error_by_genre",
    "vw_recommendation_error_by_movie": "error_by_movie",
}


@pytest.fixture(scope="module")
def published(spark, odd_dir):
    warehouse = Warehouse.scratch(spark)
    rebuild(warehouse.model, read_feeds(spark, odd_dir))
    publish_views(warehouse.model)
    return warehouse


@pytest.fixture(scope="module")
def audit(spark, odd_dir, published):
    return run_audit(
        published.quality,
        read_model(published.model.snapshot()),
        read_feeds(spark, odd_dir),
    )


@pytest.mark.parametrize("view", PUBLISHED_VIEWS)
def test_published_view_matches_plain_sql(published, odd_dir, view):
    assert_matches_sql(
        published.model.published(view), statement(VIEW_TO_QUERY_NAME[view]), odd_dir
    )


@pytest.mark.parametrize(
    ("view", "key"),
    [
        ("vw_top_10_movies", lambda row: -row.avg_rating),
        ("vw_movies_50_plus", lambda row: -row.total_ratings),
        ("vw_ratings_temporal", lambda row: (row.year, row.month)),
        ("vw_recommendation_error_by_genre", lambda row: -row.mae_genre),
    ],
)
def test_ranked_views_are_sorted(published, view, key):
    rows = published.model.published(view).collect()
    assert len(rows) > 5 and rows == sorted(rows, key=key)


@pytest.mark.parametrize("check", CHECKS)
def test_check_matches_plain_sql_standalone_and_in_suite(spark, odd_dir, audit, check):
    sql = getattr(single_checks_sql, check.upper())
    assert_matches_sql(
        getattr(single_checks, f"dq_{check}")(spark, odd_dir), sql, odd_dir
    )
    assert_matches_sql(audit.result(check), sql, odd_dir)


def test_audit_scans_each_fact_table_twice(
    spark, odd_dir, published, store, monkeypatch
):
    def record_scans_and_write(writer, path, original_write=DataFrameWriter.parquet):
        leaves = writer._df._jdf.queryExecution().optimizedPlan().collectLeaves()
        scanned_tables.extend(
            leaves.apply(index).relation().inputFiles()[0].split("/")[-3]
            for index in range(leaves.size())
        )
        original_write(writer, path)

    scanned_tables = []
    monkeypatch.setattr(DataFrameWriter, "parquet", record_scans_and_write)
    run_audit(store, read_model(published.model.snapshot()), read_feeds(spark, odd_dir))
    assert [scanned_tables.count(fact) for fact in star.FACTS] == [2, 2, 2]


def test_interrupted_rebuild_leaves_model_unchanged_and_resumes_from_pending_dimensions(
    spark, odd_dir, store, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    feeds = read_feeds(spark, odd_dir)
    rebuild(
        store,
        {name: feed for name, feed in feeds.items() if name != ADDITIONAL},
        "first",
    )
    before = store.snapshot().tables
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(star, "resolve_keys", interrupt)
        rebuild(store, feeds, "second")
    assert {name: store.snapshot().tables[name] for name in MODEL_TABLES} == before

    monkeypatch.setattr(star, "store_pending_dimensions", interrupt)
    reopened_store = TableStore(spark, store.root.uri)
    for _ in range(2):
        rebuild(reopened_store, feeds, "second")
    assert reopened_store.snapshot().version == 4
    for name in MODEL_TABLES:
        assert_matches_sql(reopened_store.read(name), statement(name), odd_dir)
    assert reopened_store.unused_folders() == sorted(
        store.root.path(table.folders[0]) for table in before.values()
    )
    assert store.root.subfolders() == sorted(["_versions", *MODEL_TABLES])


def test_pending_dimensions_from_another_build_are_not_reused(
    spark, odd_dir, empty_dir, store
):
    star.store_pending_dimensions(store, read_feeds(spark, empty_dir), "abandoned")
    rebuild(store, read_feeds(spark, odd_dir), "new", facts=["fact_belief"])
    assert_matches_sql(store.read("fact_belief"), statement("fact_belief"), odd_dir)


def test_reassigning_surrogate_keys_rebuilds_dependent_facts(
    spark, odd_dir, empty_dir, warehouse
):
    rebuild(warehouse.model, read_feeds(spark, empty_dir))
    publish_views(warehouse.model)
    dim_user(spark, odd_dir, warehouse)
    assert_matches_sql(
        warehouse.model.published("fact_belief"), statement("fact_belief"), odd_dir
    )


def test_missing_data_folder_fails_instead_of_building_empty_model(
    spark, tmp_path, warehouse
):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        star_schema_build(spark, str(tmp_path / "mistyped"), warehouse)
    assert warehouse.model.snapshot().version == 0
