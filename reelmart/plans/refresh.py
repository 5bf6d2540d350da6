"""Full refresh pipeline: ingest six CSV extracts, build and audit the star schema, and publish the views."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, desc_nulls_last

from reelmart.incremental.catalog import read_corrections
from reelmart.incremental.extension import extend_model
from reelmart.model.dimensions import DIM_DATE, DIM_MOVIE, DIM_USER
from reelmart.model.facts import FACT_BELIEF, FACT_RATING, FACT_RECOMMENDATION, FACTS
from reelmart.model.star import Tables, is_extendable, rebuild
from reelmart.operators.reshape import union_by_name
from reelmart.quality.audit import RESULT_TABLES, AuditResult, run_audit
from reelmart.quality.suite import FEEDS
from reelmart.session import run_concurrently
from reelmart.sources.csv_files import FILE_NAMES, read_csv
from reelmart.sources.feeds import ALL_FEEDS, MOVIES, TIMESTAMPED_FEEDS, Feeds
from reelmart.storage.tables import Snapshot
from reelmart.storage.warehouse import Layer, Warehouse
from reelmart.views.definitions import publish_views

_INGESTED_RUN = "ingested_run"
_TABLE_SIZES = {
    "movies": DIM_MOVIE,
    "users": DIM_USER,
    "dates": DIM_DATE,
    "rating_facts": FACT_RATING,
    "belief_facts": FACT_BELIEF,
    "recommendation_facts": FACT_RECOMMENDATION,
}


def full_refresh(
    input_dir: str, warehouse: Warehouse, run_id: str | None = None
) -> DataFrame:
    """Ingest the extracts, then build, audit and publish the model. Return a single-row summary.

    An invalid extract aborts the run before anything is replaced. Failed quality checks do not abort it; they
    are published for review. Pass the ``run_id`` of an interrupted run to skip the tables it already completed.
    """
    run_id = run_id or uuid.uuid4().hex
    feeds = ingest_extracts(input_dir, warehouse.raw, run_id)
    previous_audit_version = warehouse.quality.snapshot().version
    audit = publish_from_raw(warehouse)
    # Rerunning a completed run skips its audit, and other jobs may have modified the tables since.
    is_audit_fresh = warehouse.quality.snapshot().version > previous_audit_version
    return _build_summary(feeds, warehouse.model, audit, is_audit_fresh)


def publish_from_raw(
    warehouse: Warehouse, base_snapshot: Snapshot | None = None
) -> AuditResult:
    """Rebuild and audit the model unless it is up to date with the raw tables, then publish it.

    ``base_snapshot`` is a raw snapshot after which the only changes came from landed files. A model that matches
    that exact version is updated incrementally instead of rebuilt. The audit reads the full model in both cases.
    """
    raw = warehouse.raw.snapshot()
    feeds = {feed: raw.read(feed) for feed in ALL_FEEDS}

    def audit_model(model: Tables) -> None:
        run_audit(warehouse.quality, model, feeds)

    has_deliveries = base_snapshot is not None and base_snapshot.version < raw.version
    if has_deliveries and is_extendable(
        warehouse.model.snapshot(), _build_id(base_snapshot)
    ):
        appended_rows = {
            feed: raw.appended_since(base_snapshot, feed) for feed in TIMESTAMPED_FEEDS
        }
        corrections = (
            read_corrections(raw)
            if raw.tables[MOVIES] != base_snapshot.tables[MOVIES]
            else None
        )
        extend_model(
            warehouse.model, appended_rows, corrections, _build_id(raw), audit_model
        )
    else:
        rebuild(
            warehouse.model, feeds, _build_id(raw), review=audit_model, extendable=True
        )
    warehouse.quality.publish_tables(RESULT_TABLES)
    publish_views(warehouse.model)
    return AuditResult(warehouse.quality.snapshot())


def store_feeds(raw: Layer, feeds: Feeds) -> None:
    """Overwrite and publish the raw tables."""
    with raw.change() as txn:
        run_concurrently(raw.spark, lambda feed: txn.create(feed, feeds[feed]), feeds)
    raw.publish_tables(feeds)


def ingest_extracts(input_dir: str, raw: Layer, run_id: str) -> Feeds:
    """Parse each CSV extract once into a raw Parquet table, since the build and the checks read it many times."""
    with raw.change() as txn:

        def ingest_feed(feed: str) -> None:
            txn.replace(
                feed, read_csv(raw.spark, f"{input_dir}/{FILE_NAMES[feed]}", feed)
            )

        if txn.properties.get(_INGESTED_RUN) != run_id:
            run_concurrently(raw.spark, ingest_feed, ALL_FEEDS)
            txn.properties[_INGESTED_RUN] = run_id
    raw.publish_tables(ALL_FEEDS)
    return {feed: txn.read(feed) for feed in ALL_FEEDS}


def _build_id(raw: Snapshot) -> str:
    return f"raw version {raw.version}"


def _build_summary(
    feeds: Feeds, model: Layer, audit: AuditResult, is_audit_fresh: bool
) -> DataFrame:
    row_count = count("*")
    top_movies = model.published("vw_top_10_movies").orderBy(
        desc_nulls_last("avg_rating"), "title"
    )
    metrics = {
        "raw_rows": union_by_name(
            feed.select("movieid") for feed in feeds.values()
        ).agg(row_count),
        **{
            name: model.published(table).agg(row_count)
            for name, table in _TABLE_SIZES.items()
        },
        "rating_issues": audit.result("rating_rule").select("issues"),
        "top_title": top_movies.select("title").limit(1),
        "mae_global": model.published("vw_recommendation_quality_metrics").select(
            "mae_global"
        ),
    }
    values = {name: df.scalar() for name, df in metrics.items()}
    if is_audit_fresh:
        values |= _get_row_counts(feeds, audit)
    return model.spark.range(1, numPartitions=1).select(
        *[value.alias(name) for name, value in values.items()]
    )


def _get_row_counts(feeds: Feeds, audit: AuditResult) -> dict[str, Column]:
    """Return row counts for the fact tables and feeds, scanning only the feeds that the audit did not count."""
    audit_counts = audit.row_counts()
    fact_counts = {
        name: audit_counts.select(table).scalar()
        for name, table in _TABLE_SIZES.items()
        if table in FACTS
    }
    fact_feeds = {feed for fact in FACTS.values() for feed in fact.feeds}
    uncounted_df = union_by_name(
        df.select("movieid") for feed, df in feeds.items() if feed not in fact_feeds
    )
    return fact_counts | {
        "raw_rows": audit_counts.select(FEEDS).scalar()
        + uncounted_df.agg(count("*")).scalar()
    }
