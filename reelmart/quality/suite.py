"""The 41 data quality checks for the star schema.

Each check reads a mapping of the model tables and raw feeds, keyed by name. Its ``check_type`` label and
column names match the analysts' reports; labels are not unique across tables, so a check is
identified by its key in ``CHECKS``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from reelmart.functions.dates import day_of
from reelmart.functions.numeric import is_out_of_range
from reelmart.functions.ratings import MAX_RATING, MIN_RATING
from reelmart.model.dimensions import DIM_DATE, DIM_MOVIE, DIM_USER, DIMENSIONS
from reelmart.model.facts import FACT_BELIEF, FACT_RATING, FACT_RECOMMENDATION, FACTS
from reelmart.model.star import Tables
from reelmart.operators import checks
from reelmart.sources.feeds import MOVIES, TIMESTAMPED_FEEDS, USER_FEEDS, union_feeds

# Values outside the first range cannot be ratings at all; those outside the second are off the rating scale.
POSSIBLE_RATING_RANGE = (0.0, MAX_RATING)
RATING_SCALE = (MIN_RATING, MAX_RATING)

# Unknown, not seen, seen.
SEEN_CODES = (-1, 0, 1)

FOREIGN_KEYS = tuple(dimension.key for dimension in DIMENSIONS.values())
METRIC_LABELS = ("table_name", "check_name", "check_type", "measure")

# Name prefix for counts pre-aggregated over the union of the timestamped feeds.
FEEDS = "feeds"

MetricFn = Callable[[Tables], checks.Metric]


@dataclass(frozen=True)
class CountCheck:
    """A check that computes a fixed set of metrics, each keyed by ``check_type`` and measure name."""

    table: str
    probes: Mapping[tuple[str | None, str], MetricFn]

    def run(self, tables: Tables) -> DataFrame:
        """Return one row per ``check_type``, with a column per measure."""
        metrics = {key: metric_fn(tables) for key, metric_fn in self.probes.items()}
        return self.arranged(checks.compute_metrics(metrics, ["check_type", "measure"]))

    def arranged(self, metrics_df: DataFrame) -> DataFrame:
        """Pivot this check's computed metrics into the output schema of :meth:`run`."""
        group_columns = ["check_type"] if any(label for label, _ in self.probes) else []
        measures = dict.fromkeys(name for _, name in self.probes)
        return metrics_df.groupBy(*group_columns).agg(
            *[
                F.max(when(col("measure") == name, col("value"))).alias(name)
                for name in measures
            ]
        )


@dataclass(frozen=True)
class ListingCheck:
    """A check that lists values for manual review. Its last column is a row count."""

    table: str
    rows: Callable[[Tables], DataFrame]
    most_frequent_first: bool = False

    def run(self, tables: Tables) -> DataFrame:
        """Return the sorted values and their counts."""
        return self.arranged(self.rows(tables))

    def arranged(self, df: DataFrame) -> DataFrame:
        """Sort this check's rows into the output order of :meth:`run`."""
        *value_columns, count_column = df.columns
        return (
            df.orderBy(desc(count_column), *value_columns)
            if self.most_frequent_first
            else df.orderBy(*value_columns)
        )


def build_check_metrics(
    check_names: Iterable[str], tables: Tables
) -> dict[tuple[str | None, ...], checks.Metric]:
    """Build the metrics of the named count checks, keyed by ``METRIC_LABELS``, so they can be computed together."""
    return {
        (CHECKS[name].table, name, *key): metric_fn(tables)
        for name in check_names
        for key, metric_fn in CHECKS[name].probes.items()
    }


def get_check_input(tables: Tables, table: str, *columns: str) -> DataFrame:
    """Return pre-aggregated counts for ``columns`` if ``tables`` has them as ``table.column``, else the full table."""
    return tables.get(f"{table}.{','.join(columns)}", tables[table])


def _bind_check(table: str, check: Callable[..., checks.Metric], *args) -> MetricFn:
    columns = [arg for arg in args if isinstance(arg, str)]
    return lambda tables: check(get_check_input(tables, table, *columns), *args)


def _duplicate_key_check(table: str, label: str, *keys: str) -> CountCheck:
    return CountCheck(
        table, {(label, "issues"): _bind_check(table, checks.duplicate_keys, *keys)}
    )


def _grain_check(fact: str, label: str, timestamp_column: str) -> CountCheck:
    def build_metric(tables: Tables) -> checks.Metric:
        grain_df = _pack_grain_columns(tables[fact], timestamp_column)
        return checks.duplicate_keys(grain_df, *grain_df.drop(checks.COPIES).columns)

    return CountCheck(fact, {(label, "issues"): build_metric})


def _pack_grain_columns(fact_df: DataFrame, timestamp_column: str) -> DataFrame:
    """Losslessly bit-pack each row's user key, movie key and timestamp to reduce shuffle size.

    The low 24 bits of both keys and the second within the half day are packed into one long. The half-day index is
    rotated so that its low bytes immediately precede that long, and the sub-second part immediately follows it. The
    bytes that vary between rows then form one short contiguous run, even if the fact table is not sorted by time.
    The remaining bytes, nulls included, compress to almost nothing.
    """
    half_day = (
        f"unix_date(date({timestamp_column})) * 2L + hour({timestamp_column}) div 12"
    )
    second_of_half_day = f"nvl(hour({timestamp_column}) % 12 * 3600 + minute({timestamp_column}) * 60 + second({timestamp_column}), 0)"
    user_low_bits, movie_low_bits = (
        f"nvl(bigint({key}), 0) & {2**24 - 1}" for key in ("user_sk", "movie_sk")
    )
    return fact_df.selectExpr(
        "shiftright(user_sk, 24) AS user_rest",
        "shiftright(movie_sk, 24) AS movie_rest",
        f"shiftleft({half_day}, 48) | shiftrightunsigned({half_day}, 16) AS half_day",
        f"shiftleft({user_low_bits}, 40) | shiftleft({movie_low_bits}, 16) | {second_of_half_day} AS low_bits",
        f"second({timestamp_column}) + 1 - extract(SECOND FROM {timestamp_column}) AS rest_of_second",
        *{checks.COPIES} & {*fact_df.columns},
    )


def _null_check(table: str, label: str, *columns: str) -> CountCheck:
    return CountCheck(
        table,
        {
            (label, f"null_{name}"): _bind_check(table, checks.null_count, name.lower())
            for name in columns
        },
    )


def _range_check(
    table: str, label: str, column: str, bounds: tuple[float, float]
) -> CountCheck:
    return CountCheck(
        table,
        {
            (label, "issues"): _bind_check(
                table, checks.range_violations, column, *bounds
            )
        },
    )


def _dimension_count_check(
    dimension: str, raw_measure: str, feeds: tuple[str, ...]
) -> CountCheck:
    """Build a reconciliation check that counts source keys independently of the dimension's code, to expose bugs in it."""

    def build_source_count_metric(tables: Tables) -> checks.Metric:
        natural_key = DIMENSIONS[dimension].natural_key
        if key_counts := tables.get(f"{FEEDS}.{natural_key}"):
            return checks.distinct_count_metric(
                key_counts, natural_key, is_grouped=True
            )
        key = day_of("tstamp") if dimension == DIM_DATE else col(natural_key)
        return checks.distinct_count_metric(
            union_feeds(tables, feeds, key.alias("member")).distinct(), "member"
        )

    label = "D_COUNT_COMPARISON"
    return CountCheck(
        dimension,
        {
            (label, raw_measure): build_source_count_metric,
            (label, "dim_count"): _bind_check(dimension, checks.row_count),
        },
    )


def _fact_count_check(fact: str, label: str) -> CountCheck:
    def build_source_count_metric(tables: Tables) -> checks.Metric:
        return checks.row_count(
            tables.get(f"{FEEDS}.{fact}")
            or union_feeds(tables, FACTS[fact].feeds, "tstamp")
        )

    return CountCheck(
        fact,
        {
            (label, "raw_count"): build_source_count_metric,
            (label, "fact_count"): _bind_check(fact, checks.row_count),
        },
    )


def _distinct_key_metric(fact: str, key: str) -> MetricFn:
    return lambda tables: checks.distinct_count_metric(
        get_check_input(tables, fact, key), key, f"{fact}.{key}" in tables
    )


def _coverage_check(dimension: str, entity: str) -> CountCheck:
    metric_fns = {}
    for fact, event in {
        FACT_RATING: "rating",
        FACT_BELIEF: "belief",
        FACT_RECOMMENDATION: "recommendation",
    }.items():
        label = f"{entity}_coverage_{event}"
        metric_fns[label, f"fact_{entity}s"] = _distinct_key_metric(
            fact, DIMENSIONS[dimension].key
        )
        metric_fns[label, f"dim_{entity}s"] = _bind_check(dimension, checks.row_count)
    return CountCheck(dimension, metric_fns)


def _orphan_key_check(dimension: str, measure: str) -> CountCheck:
    def build_metric(tables: Tables) -> checks.Metric:
        key = DIMENSIONS[dimension].key
        return checks.orphan_count_metric(
            get_check_input(tables, FACT_RATING, key), tables[dimension], key
        )

    return CountCheck(FACT_RATING, {(None, measure): build_metric})


def _belief_rules_check() -> CountCheck:
    metric_fns = {
        "USER_PREDICT_RANGE": _bind_check(
            FACT_BELIEF, checks.range_violations, "user_predict_rating", *RATING_SCALE
        ),
        "SYSTEM_PREDICT_RANGE": _bind_check(
            FACT_BELIEF, checks.range_violations, "system_predict_rating", *RATING_SCALE
        ),
        "IS_SEEN_INVALID": _bind_check(
            FACT_BELIEF, checks.domain_violations, "is_seen", SEEN_CODES
        ),
    }
    return CountCheck(
        FACT_BELIEF,
        {(label, "issues"): metric_fn for label, metric_fn in metric_fns.items()},
    )


def _code_frequency_check(fact: str, label: str, column: str) -> ListingCheck:
    def count_by_code(tables: Tables) -> DataFrame:
        return checks.value_counts(
            get_check_input(tables, fact, column), column
        ).select(lit(label).alias("check_type"), "*")

    return ListingCheck(fact, count_by_code)


def _count_out_of_range_ratings(tables: Tables) -> DataFrame:
    return checks.value_counts(
        get_check_input(tables, FACT_RATING, "rating").filter(
            is_out_of_range("rating", *POSSIBLE_RATING_RANGE)
        ),
        "rating",
    )


def _histogram_check(fact: str, top: int | None = None, **columns: str) -> ListingCheck:
    def build_histogram(tables: Tables) -> DataFrame:
        return checks.rounded_histogram(
            get_check_input(tables, fact, *columns.values()), columns, top=top
        )

    return ListingCheck(fact, build_histogram, top is not None)


def _monthly_count_check(fact: str, measure: str) -> ListingCheck:
    def count_by_month(tables: Tables) -> DataFrame:
        return checks.monthly_volume(
            get_check_input(tables, fact, "date_sk"),
            tables[DIM_DATE],
            "date_sk",
            measure,
        )

    return ListingCheck(fact, count_by_month)


CHECKS: dict[str, CountCheck | ListingCheck] = {
    # Dimensions
    "movie_duplicate_id": _duplicate_key_check(
        DIM_MOVIE, "A_DUPLICATED_movieId", "movieid"
    ),
    "movie_duplicate_sk": _duplicate_key_check(
        DIM_MOVIE, "B_DUPLICATED_movie_sk", "movie_sk"
    ),
    "movie_nulls": _null_check(
        DIM_MOVIE, "C_NULL_CHECK", "movieId", "movie_sk", "title"
    ),
    "movie_count": _dimension_count_check(DIM_MOVIE, "raw_distinct", (MOVIES,)),
    "user_duplicate_id": _duplicate_key_check(
        DIM_USER, "A_DUPLICATED_userId", "userid"
    ),
    "user_duplicate_sk": _duplicate_key_check(
        DIM_USER, "B_DUPLICATED_user_sk", "user_sk"
    ),
    "user_nulls": _null_check(DIM_USER, "C_NULL_CHECK", "userId", "user_sk"),
    "user_count": _dimension_count_check(DIM_USER, "raw_distinct", USER_FEEDS),
    "date_duplicate_date": _duplicate_key_check(
        DIM_DATE, "A_DUPLICATED_full_date", "full_date"
    ),
    "date_duplicate_sk": _duplicate_key_check(
        DIM_DATE, "B_DUPLICATED_date_sk", "date_sk"
    ),
    "date_nulls": _null_check(DIM_DATE, "C_NULL_CHECK", "date_sk", "full_date"),
    "date_count": _dimension_count_check(
        DIM_DATE, "raw_distinct_dates", TIMESTAMPED_FEEDS
    ),
    # Facts
    "rating_null_keys": _null_check(FACT_RATING, "A_NULL_FOREIGN_KEYS", *FOREIGN_KEYS),
    "rating_range": _range_check(
        FACT_RATING, "B_INVALID_RATING_RANGE", "rating", POSSIBLE_RATING_RANGE
    ),
    "rating_sources": _code_frequency_check(
        FACT_RATING, "C_INVALID_SOURCE", "rating_source"
    ),
    "rating_count": _fact_count_check(FACT_RATING, "D_COUNT_COMPARISON"),
    "rating_grain": _grain_check(FACT_RATING, "E_DUPLICATED_GRAIN", "rating_timestamp"),
    "belief_null_keys": _null_check(FACT_BELIEF, "A_NULL_FOREIGN_KEYS", *FOREIGN_KEYS),
    "belief_null_measures": _null_check(
        FACT_BELIEF, "B_NULL_MEASURES", "user_predict_rating", "system_predict_rating"
    ),
    "belief_seen_values": _code_frequency_check(
        FACT_BELIEF, "C_IS_SEEN_VALUES", "is_seen"
    ),
    "belief_certainty_values": _code_frequency_check(
        FACT_BELIEF, "D_USER_CERTAINTY_VALUES", "user_certainty"
    ),
    "belief_count": _fact_count_check(FACT_BELIEF, "E_COUNT_COMPARISON"),
    "belief_grain": _grain_check(FACT_BELIEF, "F_DUPLICATED_GRAIN", "belief_timestamp"),
    "recommendation_null_keys": _null_check(
        FACT_RECOMMENDATION, "A_NULL_FOREIGN_KEYS", *FOREIGN_KEYS
    ),
    "recommendation_range": _range_check(
        FACT_RECOMMENDATION,
        "B_INVALID_PREDICTED_RATING",
        "predicted_rating",
        POSSIBLE_RATING_RANGE,
    ),
    "recommendation_count": _fact_count_check(
        FACT_RECOMMENDATION, "C_COUNT_COMPARISON"
    ),
    "recommendation_grain": _grain_check(
        FACT_RECOMMENDATION, "D_DUPLICATED_GRAIN", "recommendation_timestamp"
    ),
    # Referential integrity
    "user_coverage": _coverage_check(DIM_USER, "user"),
    "movie_coverage": _coverage_check(DIM_MOVIE, "movie"),
    "date_coverage": _coverage_check(DIM_DATE, "date"),
    "orphan_users": _orphan_key_check(DIM_USER, "orphan_users"),
    "orphan_movies": _orphan_key_check(DIM_MOVIE, "orphan_movies"),
    "orphan_dates": _orphan_key_check(DIM_DATE, "orphan_dates"),
    # Business rules
    "rating_rule": _range_check(
        FACT_RATING, "RATING_RANGE_CHECK", "rating", RATING_SCALE
    ),
    "rating_invalid_values": ListingCheck(FACT_RATING, _count_out_of_range_ratings),
    "belief_rules": _belief_rules_check(),
    "recommendation_rule": _range_check(
        FACT_RECOMMENDATION,
        "RECOMMENDATION_RANGE_CHECK",
        "predicted_rating",
        RATING_SCALE,
    ),
    # Distributions and volumes
    "belief_distribution": _histogram_check(
        FACT_BELIEF,
        top=20,
        user_prediction="user_predict_rating",
        system_prediction="system_predict_rating",
    ),
    "recommendation_distribution": _histogram_check(
        FACT_RECOMMENDATION, predicted_rating="predicted_rating"
    ),
    "rating_monthly": _monthly_count_check(FACT_RATING, "total_ratings"),
    "recommendation_monthly": _monthly_count_check(
        FACT_RECOMMENDATION, "total_recommendations"
    ),
}
