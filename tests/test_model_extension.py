"""Tests for incrementally loading landed files into a published model, using synthetic feeds and files."""

from datetime import datetime

import pytest

from reelmart.model.dimensions import DIMENSIONS
from reelmart.model.facts import FACT_RATING, FACTS
from reelmart.model.star import MODEL_TABLES, rebuild, read_model
from reelmart.plans.deliveries import refresh_from_deliveries
from reelmart.plans.refresh import publish_from_raw, store_feeds
from reelmart.quality.audit import AuditResult
from reelmart.sources.deliveries import LANDED_FILES, read_landed_files
from reelmart.sources.feeds import (
    ALL_FEEDS,
    BELIEFS,
    ELICITATION,
    HISTORY,
    MOVIES,
    RECOMMENDATIONS,
    read_feeds,
)
from tests.comparison import assert_rows_equal
from tests.made_up_data import write_tables

MAY, JUNE, JULY = (datetime(2024, month, 1) for month in (5, 6, 7))


@pytest.fixture
def files(spark, warehouse, tmp_path_factory):
    deliveries = [
        (HISTORY, f"header\nb,3,5.0,{JUNE}\n,1,2.0,{JUNE}\nb,4,1.0"),
        (MOVIES, "header\n2,Second,Drama\n1,Renamed,War"),
        (BELIEFS, f"header\nc,3,1,2024-1-2,4.0,3.0,2,{JUNE},0,1,3.5"),
        (MOVIES, "header\n3,Third,Drama\n2,Second again,"),
        (ELICITATION, f"header\n1,0,1,{JULY}"),
    ]
    tables = {
        MOVIES: [
            ("1", "First", "Comedy"),
            ("1", "Twin", "Comedy"),
            (None, "No id", None),
        ],
        HISTORY: [
            ("a", movie_id, 4.0, MAY) for movie_id in ("1", "2", "2", "3", "4", None)
        ],
        RECOMMENDATIONS: [("a", MAY, "3", 4.5)],
        LANDED_FILES: [
            (file_id, feed, JUNE, text)
            for file_id, (feed, text) in enumerate(deliveries)
        ],
    }
    folder = write_tables(tmp_path_factory.mktemp("extended"), tables)
    store_feeds(warehouse.raw, read_feeds(spark, folder))
    publish_from_raw(warehouse)
    return read_landed_files(spark, folder)


def collect_without_surrogate_keys(model, table_name):
    df = model[table_name]
    for dimension_name, dimension in DIMENSIONS.items():
        df = (
            df.join(model[dimension_name], dimension.key, "left")
            if table_name in FACTS
            else df
        ).drop(dimension.key)
    return df


def test_incremental_load_preserves_fact_files_for_known_movies_and_matches_rebuild(
    warehouse, files, store
):
    original_files = (
        warehouse.model.read(FACT_RATING)
        .filter("movie_sk IS NOT NULL")
        .selectExpr("input_file_name()")
        .collect()
    )
    for batch_filter in ("file_id < 3", "file_id >= 3"):
        refresh_from_deliveries(warehouse, files.filter(batch_filter))
    assert {*original_files} <= {
        *warehouse.model.read(FACT_RATING).selectExpr("input_file_name()").collect()
    }

    rebuild(store, {feed: warehouse.raw.read(feed) for feed in ALL_FEEDS})
    incremental_model = {name: warehouse.model.published(name) for name in MODEL_TABLES}
    rebuilt_model = read_model(store.snapshot())
    for name in MODEL_TABLES:
        assert incremental_model[name].dtypes == rebuilt_model[name].dtypes
        assert_rows_equal(
            collect_without_surrogate_keys(incremental_model, name),
            collect_without_surrogate_keys(rebuilt_model, name),
        )
    assert_rows_equal(
        AuditResult(warehouse.quality.snapshot())
        .result("rating_count")
        .drop("check_type"),
        [(9, 11)],
    )


def test_model_modified_by_another_job_is_rebuilt(warehouse, files):
    warehouse.model.replace(FACT_RATING, warehouse.model.read(FACT_RATING).limit(1))
    refresh_from_deliveries(warehouse, files.filter("file_id = 0"))
    assert warehouse.model.published(FACT_RATING).count() == 11
