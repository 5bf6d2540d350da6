"""Test warehouse shuffle volume when the user and movie dimensions are too large to broadcast."""

import pytest

from reelmart.model.facts import FACT_RATING
from reelmart.model.star import rebuild, rebuild_fact
from reelmart.quality.screening import screen_feeds
from reelmart.session import settings_applied
from reelmart.sources.feeds import FEED_COLUMNS, HISTORY, MOVIES, read_feeds
from reelmart.storage.scratch import staged
from reelmart.storage.warehouse import Warehouse
from tests.traffic import measure_shuffle_write_bytes

NUM_RATINGS = 150_000


@pytest.fixture(scope="module", autouse=True)
def small_broadcasts(spark):
    with settings_applied(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "8KB",
            "spark.sql.shuffle.partitions": "2",
        },
    ):
        yield


@pytest.fixture(scope="module")
def feeds(spark, empty_dir):
    id_exprs = [
        f"string(pmod(hash(id, {seed}), if(id % 20 = {seed}, 3000, 200)))"
        for seed in (1, 2)
    ]
    timestamp_expr = "timestampadd(SECOND, id * 7, TIMESTAMP_NTZ '2024-01-01')"
    synthetic_feeds = {
        MOVIES: spark.range(3_000, numPartitions=1).selectExpr(
            "string(id)", "'Title'", "'Drama'"
        ),
        HISTORY: spark.range(NUM_RATINGS, numPartitions=1).selectExpr(
            *id_exprs, "if(id = 5, 1D, 3D)", timestamp_expr
        ),
    }
    return read_feeds(spark, empty_dir) | {
        feed: staged(df.toDF(*FEED_COLUMNS[feed]))
        for feed, df in synthetic_feeds.items()
    }


@pytest.fixture(scope="module")
def one_shuffle(spark, feeds):
    return measure_shuffle_write_bytes(
        spark,
        feeds[HISTORY].repartition("movieid").write.format("noop").mode("append").save,
    )


@pytest.fixture(scope="module")
def built(spark, feeds):
    warehouse = Warehouse.scratch(spark)
    rebuild(warehouse.model, feeds)
    return warehouse


def test_key_lookup_avoids_shuffle_for_most_fact_rows(spark, feeds, built, one_shuffle):
    assert (
        measure_shuffle_write_bytes(
            spark, lambda: rebuild_fact(built.model, FACT_RATING, feeds)
        )
        < one_shuffle / 2
    )
    assert built.model.read(FACT_RATING).dropna().count() == NUM_RATINGS


def test_screening_shuffles_most_rows_only_for_deduplication(
    spark, feeds, store, one_shuffle
):
    assert (
        measure_shuffle_write_bytes(spark, lambda: screen_feeds(store, feeds))
        < 1.8 * one_shuffle
    )
    assert store.read(HISTORY).count() == NUM_RATINGS
