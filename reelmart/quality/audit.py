"""Run the full data quality suite on a stored model and persist the results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    format_string,
    grouping,
    lit,
    when,
)

from reelmart.functions.dates import day_of
from reelmart.functions.numeric import round_half_up
from reelmart.functions.ratings import is_on_scale
from reelmart.model.dimensions import DIM_DATE, DIM_MOVIE, DIM_USER, DIMENSIONS
from reelmart.model.facts import FACTS
from reelmart.model.star import Tables, ensure_model
from reelmart.operators.checks import COPIES, compute_metrics, null_count, value_counts
from reelmart.operators.reshape import union_by_name
from reelmart.quality.suite import (
    CHECKS,
    FEEDS,
    METRIC_LABELS,
    FOREIGN_KEYS,
    CountCheck,
    ListingCheck,
    build_check_metrics,
    get_check_input,
)
from reelmart.session import (
    is_broadcastable,
    scaled_shuffle_partitions,
    run_concurrently,
)
from reelmart.sources.feeds import TIMESTAMPED_FEEDS, Feeds, read_feeds
from reelmart.storage.parquet import concurrent_file_writers, small_input_splits
from reelmart.storage.scratch import stage_by_partition
from reelmart.storage.tables import Snapshot, TableStore
from reelmart.storage.warehouse import Warehouse

METRICS_TABLE = "check_figures"

_COUNT_CHECKS = [
    name for name, check in CHECKS.items() if isinstance(check, CountCheck)
]
_LISTING_TABLES = {
    name: f"check_{name}"
    for name, check in CHECKS.items()
    if isinstance(check, ListingCheck)
}

RESULT_TABLES = (METRICS_TABLE, *_LISTING_TABLES.values())

_DUPLICATE_KEY_CHECKS = (
    "movie_duplicate_id",
    "user_duplicate_id",
    "date_duplicate_date",
    "rating_grain",
    "belief_grain",
    "recommendation_grain",
)
_RULE_CHECKS = ("rating_rule", "belief_rules", "recommendation_rule")

# Fact columns whose values are validated, plus a flag column that is null unless all three foreign keys are set.
_CODE_COLUMNS = ("rating_source", "is_seen", "user_certainty")
_RATING_COLUMNS = (
    "rating",
    "user_predict_rating",
    "system_predict_rating",
    "predicted_rating",
)
_ALL_KEYS = "all_keys"

# These fact metrics are computed with a dimension's metrics, which scan and group by the same keys.
_MEASURED_WITH = {
    **{f"null_{dimension.key}": name for name, dimension in DIMENSIONS.items()},
    "orphan_users": DIM_USER,
    "orphan_movies": DIM_MOVIE,
    "orphan_dates": DIM_DATE,
}


def load_audit_tables(warehouse: Warehouse, data_dir: str) -> Tables:
    """Load the check inputs: the feeds in ``data_dir`` and the warehouse's model. Existing tables are not rebuilt."""
    feeds = read_feeds(warehouse.spark, data_dir)
    return {**feeds, **ensure_model(warehouse.model, feeds)}


def run_audit(result_store: TableStore, model: Tables, feeds: Feeds) -> AuditResult:
    """Validate the model against the feeds and overwrite the stored results. Failed checks do not raise.

    Each fact table is scanned twice: for its grain check, and for the frequency tables that all other checks use.
    Each feed is scanned once.
    """
    tables = {
        **feeds,
        **_build_feed_frequency_tables(feeds),
        **with_frequency_tables(model),
    }
    metric_queries = _build_metric_queries(tables)
    with result_store.change() as txn, scaled_shuffle_partitions(
        result_store.spark, [model[name] for name in FACTS]
    ):

        def write_result(name: str) -> None:
            if name in _LISTING_TABLES:
                txn.create(_LISTING_TABLES[name], CHECKS[name].rows(tables))
            else:
                txn.append(METRICS_TABLE, metric_queries[name])

        txn.drop(METRICS_TABLE)
        # Spark replans the entire query after each shuffle, so one query per table is faster than a combined query.
        run_concurrently(
            result_store.spark, write_result, [*DIMENSIONS, *_LISTING_TABLES]
        )
        # Grain keys are nearly unique in a fact table, so a task's hash table has about one entry per input row.
        with small_input_splits(result_store.spark):
            run_concurrently(result_store.spark, write_result, FACTS)
    return AuditResult(result_store.snapshot())


def with_frequency_tables(model: Tables) -> dict[str, DataFrame]:
    """Return the model's tables plus any missing fact frequency tables, keyed for lookup by ``get_check_input``."""
    tables = dict(model)
    spark = next(iter(model.values())).sparkSession
    pending_facts = [name for name in FACTS if f"{name}.{_ALL_KEYS}" not in model]
    with concurrent_file_writers(spark, len(FOREIGN_KEYS) + 1):
        for frequencies in run_concurrently(
            spark,
            lambda name: _build_fact_frequency_tables(name, model[name]),
            pending_facts,
        ).values():
            tables |= frequencies
    return tables


def _build_metric_queries(tables: Tables) -> dict[str, DataFrame]:
    """Build one query per table for the count check metrics and the number of rows with a null key."""
    metrics_by_table = {}
    for table in (*DIMENSIONS, *FACTS):
        key = DIMENSIONS[table].natural_key if table in DIMENSIONS else _ALL_KEYS
        metrics_by_table[table] = {
            (table, None, None, "null_keys"): null_count(
                get_check_input(tables, table, key), key
            )
        }
    for labels, metric in build_check_metrics(_COUNT_CHECKS, tables).items():
        table, *_, name = labels
        metrics_by_table[_MEASURED_WITH.get(name, table)][labels] = metric
    return {
        table: compute_metrics(metrics, METRIC_LABELS).coalesce(1)
        for table, metrics in metrics_by_table.items()
    }


def _build_fact_frequency_tables(name: str, fact: DataFrame) -> dict[str, DataFrame]:
    """Count a fact table's rows (``copies``) per foreign key and per combination of checked values in one pass.

    No check needs in-range predictions to more than one decimal place, so rounding keeps the cardinality low.
    """
    value_columns = [
        column for column in fact.columns if column in _CODE_COLUMNS + _RATING_COLUMNS
    ]
    rounded_ratings = {
        column: when(is_on_scale(column), round_half_up(column, 1)).otherwise(
            fact[column]
        )
        for column in _RATING_COLUMNS
        if column in value_columns
    }
    has_all_keys = when(
        expr(" AND ".join(f"{key} IS NOT NULL" for key in FOREIGN_KEYS)), True
    )
    grouping_sets = [*[[key] for key in FOREIGN_KEYS], [_ALL_KEYS, *value_columns]]
    frequencies = _count_by_grouping_sets(
        fact.withColumns({_ALL_KEYS: has_all_keys, **rounded_ratings}), grouping_sets
    )
    frequencies[_ALL_KEYS] = _coalesce_if_small(frequencies[_ALL_KEYS])
    frequencies |= dict.fromkeys(
        ["", ",".join(rounded_ratings), *value_columns], frequencies[_ALL_KEYS]
    )
    return {f"{name}.{columns}": df for columns, df in frequencies.items()}


def _build_feed_frequency_tables(feeds: Feeds) -> dict[str, DataFrame]:
    """Count the timestamped feeds' rows (``copies``) per user, per day and per target fact table in one pass."""
    feed_ids = {feed: feed_id for feed_id, feed in enumerate(TIMESTAMPED_FEEDS)}
    events = union_by_name(
        feeds[feed].withColumn("feed", lit(feed_id))
        for feed, feed_id in feed_ids.items()
        if feed in feeds
    )
    grouping_sets = [["userid"], ["full_date", "feed"]]
    with concurrent_file_writers(
        events.sparkSession, len(grouping_sets)
    ), scaled_shuffle_partitions(events.sparkSession, feeds.values()):
        frequencies = _count_by_grouping_sets(
            events.withColumn("full_date", day_of("tstamp")), grouping_sets
        )
    daily_counts = _coalesce_if_small(frequencies["full_date"])
    frequencies["full_date"] = value_counts(daily_counts, "full_date", name=COPIES)
    for name, fact in FACTS.items():
        frequencies[name] = daily_counts.filter(
            col("feed").isin([feed_ids[feed] for feed in fact.feeds])
        )
    return {f"{FEEDS}.{name}": df for name, df in frequencies.items()}


def _count_by_grouping_sets(
    df: DataFrame, grouping_sets: list[list[str]]
) -> dict[str, DataFrame]:
    """Count rows (``copies``) per grouping set in one pass. Stage each set separately, keyed by its first column."""
    sets_by_name = {columns[0]: columns for columns in grouping_sets}
    set_label = coalesce(
        *[when(grouping(name) == 0, name) for name in sets_by_name]
    ).alias("tally")
    grouped = df.groupingSets(
        grouping_sets, *[column for columns in grouping_sets for column in columns]
    )
    partitions = stage_by_partition(
        grouped.agg(set_label, count("*").alias(COPIES)), "tally", sets_by_name
    )
    return {
        name: partition.select(*sets_by_name[name], COPIES)
        for name, partition in partitions.items()
    }


def _coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a small frequency table to one partition so that it can be aggregated without a shuffle."""
    return df.coalesce(1) if is_broadcastable(df) else df


class AuditResult:
    """The stored results of a single audit run."""

    def __init__(self, snapshot: Snapshot):
        self._snapshot = snapshot

    def result(self, name: str) -> DataFrame:
        """Return the result of one check, matching the output of a standalone run."""
        if name in _LISTING_TABLES:
            return CHECKS[name].arranged(self._snapshot.read(_LISTING_TABLES[name]))
        return CHECKS[name].arranged(
            self._snapshot.read(METRICS_TABLE).filter(col("check_name") == name)
        )

    def all_results(self) -> DataFrame:
        """Return the metrics of all 41 checks in one table. Listing check values are formatted as ``column=value``."""
        count_metrics = self._snapshot.read(METRICS_TABLE).filter(
            "check_name IS NOT NULL"
        )
        return union_by_name([count_metrics, *map(self._as_figures, _LISTING_TABLES)])

    def summary(self) -> DataFrame:
        """Summarise each table's duplicate keys, null keys, row count difference from the feeds and rule violations."""

        def sum_if(condition: Column) -> Column:
            return F.sum(when(condition, col("value")).otherwise(0))

        check = col("check_name")
        metric = col("measure")
        metrics_by_table = self._snapshot.read(METRICS_TABLE).groupBy("table_name")
        return metrics_by_table.agg(
            sum_if(check.isin(*_DUPLICATE_KEY_CHECKS)).alias("repeated_keys"),
            sum_if(metric == "null_keys").alias("null_keys"),
            (
                sum_if(metric.isin("dim_count", "fact_count"))
                - sum_if(metric.startswith("raw_"))
            ).alias("count_gap"),
            sum_if(check.isin(*_RULE_CHECKS)).alias("rule_issues"),
        ).withColumn(
            "passed",
            expr(
                "repeated_keys = 0 AND null_keys = 0 AND count_gap = 0 AND rule_issues = 0"
            ),
        )

    def row_counts(self) -> DataFrame:
        """Return a single row with each fact table's row count and the combined count of their source ``feeds``."""
        metric = col("measure")
        conditions = {
            name: (metric == "fact_count") & (col("table_name") == name)
            for name in FACTS
        }
        conditions[FEEDS] = metric == "raw_count"
        totals = [
            F.sum(when(condition, col("value"))).alias(name)
            for name, condition in conditions.items()
        ]
        return self._snapshot.read(METRICS_TABLE).agg(*totals)

    def _as_figures(self, name: str) -> DataFrame:
        listing = self._snapshot.read(_LISTING_TABLES[name])
        *value_columns, count_column = [
            column for column in listing.columns if column != "check_type"
        ]
        metric_name = format_string(
            ", ".join(f"{column}=%s" for column in value_columns), *value_columns
        )
        labels = {
            "table_name": lit(CHECKS[name].table),
            "check_name": lit(name),
            "measure": metric_name,
        }
        return (
            listing.withColumns(labels)
            .withColumnRenamed(count_column, "value")
            .drop(*value_columns)
        )
