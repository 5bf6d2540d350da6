"""Test the shuffle volume of view publishing when few users and movies fit under the broadcast threshold."""

from reelmart.model.dimensions import DIMENSIONS
from reelmart.model.facts import FACT_RATING, rating_events, resolve_keys
from reelmart.session import settings_applied
from reelmart.sources.feeds import FEED_COLUMNS, HISTORY, MOVIES, feed_path, read_feeds
from reelmart.views.queries import gold_views_publish
from tests.traffic import measure_shuffle_write_bytes

NUM_RATINGS = 400_000
NUM_DIMENSION_MEMBERS = 3_000


def test_publishing_shuffles_less_than_plain_key_lookups_alone(
    spark, warehouse, empty_dir, tmp_path
):
    def build_id_expr(index_expr):
        return f"string(100000000 + {index_expr} * 278917)"

    id_exprs = [
        build_id_expr(f"pmod(hash(id, {seed}), {NUM_DIMENSION_MEMBERS})")
        for seed in (1, 2)
    ]
    timestamp_expr = "timestampadd(SECOND, id * 397, TIMESTAMP_NTZ '2020-01-01')"
    synthetic_feeds = {
        MOVIES: spark.range(NUM_DIMENSION_MEMBERS, numPartitions=1).selectExpr(
            build_id_expr("id"), "'Title'", "'Drama'"
        ),
        HISTORY: spark.range(NUM_RATINGS, numPartitions=1).selectExpr(
            *id_exprs, "3D", timestamp_expr
        ),
    }
    for feed, df in (read_feeds(spark, empty_dir) | synthetic_feeds).items():
        df.toDF(*FEED_COLUMNS[feed]).write.parquet(feed_path(str(tmp_path), feed))

    with settings_applied(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "8KB",
            "spark.sql.shuffle.partitions": "2",
        },
    ):
        shuffle_bytes = measure_shuffle_write_bytes(
            spark, lambda: gold_views_publish(spark, str(tmp_path), warehouse).collect()
        )
        dimensions = {name: warehouse.model.read(name) for name in DIMENSIONS}
        baseline_df = resolve_keys(
            rating_events(read_feeds(spark, str(tmp_path))), dimensions
        )
        assert shuffle_bytes < 0.9 * measure_shuffle_write_bytes(
            spark, baseline_df.write.format("noop").mode("append").save
        )
    stored_df = warehouse.model.read(FACT_RATING)
    assert stored_df.count() == stored_df.intersect(baseline_df).count() == NUM_RATINGS
