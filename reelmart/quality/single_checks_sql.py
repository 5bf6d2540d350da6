"""Plain SQL for the checks in :mod:`reelmart.quality.single_checks`, each selected from a shared SQL statement."""

from __future__ import annotations

from reelmart.plain_sql import expand_includes, statement


def _pivot_measures_sql(statement_name: str, label_prefix: str, *measures: str) -> str:
    """Build SQL that pivots ``measures`` into columns for the ``check_type`` starting with ``label_prefix``."""
    columns = ", ".join(
        f"max(value) FILTER (measure = '{name}') AS {name}" for name in measures
    )
    return expand_includes(
        f"SELECT check_type, {columns} FROM ${{{statement_name}}} WHERE check_type ^@ '{label_prefix}' GROUP BY 1"
    )


def _rows(statement_name: str, label_pattern: str, *columns: str) -> str:
    """Build SQL that filters ``check_type`` by ``label_pattern`` and renames the columns after it."""
    aliases = ", ".join(["check_type", *columns])
    return expand_includes(
        f"FROM ${{{statement_name}}} AS findings({aliases}) WHERE regexp_matches(check_type, '{label_pattern}')"
    )


MOVIE_DUPLICATE_ID = _pivot_measures_sql("movie_dimension_findings", "A_", "issues")
MOVIE_DUPLICATE_SK = _pivot_measures_sql("movie_dimension_findings", "B_", "issues")
MOVIE_NULLS = _pivot_measures_sql(
    "movie_dimension_findings", "C_", "null_movieId", "null_movie_sk", "null_title"
)
MOVIE_COUNT = _pivot_measures_sql(
    "movie_dimension_findings", "D_", "raw_distinct", "dim_count"
)
USER_DUPLICATE_ID = _pivot_measures_sql("user_dimension_findings", "A_", "issues")
USER_DUPLICATE_SK = _pivot_measures_sql("user_dimension_findings", "B_", "issues")
USER_NULLS = _pivot_measures_sql(
    "user_dimension_findings", "C_", "null_userId", "null_user_sk"
)
USER_COUNT = _pivot_measures_sql(
    "user_dimension_findings", "D_", "raw_distinct", "dim_count"
)
DATE_DUPLICATE_DATE = _pivot_measures_sql("date_dimension_findings", "A_", "issues")
DATE_DUPLICATE_SK = _pivot_measures_sql("date_dimension_findings", "B_", "issues")
DATE_NULLS = _pivot_measures_sql(
    "date_dimension_findings", "C_", "null_date_sk", "null_full_date"
)
DATE_COUNT = _pivot_measures_sql(
    "date_dimension_findings", "D_", "raw_distinct_dates", "dim_count"
)
RATING_NULL_KEYS = _pivot_measures_sql(
    "rating_fact_findings", "A_", "null_user_sk", "null_movie_sk", "null_date_sk"
)
RATING_RANGE = _pivot_measures_sql("rating_fact_findings", "B_", "issues")
RATING_SOURCES = _rows("rating_fact_findings", "SOURCE", "rating_source", "qtd")
RATING_COUNT = _pivot_measures_sql(
    "rating_fact_findings", "D_", "raw_count", "fact_count"
)
RATING_GRAIN = _pivot_measures_sql("rating_fact_findings", "E_", "issues")
BELIEF_NULL_KEYS = _pivot_measures_sql(
    "belief_fact_findings", "A_", "null_user_sk", "null_movie_sk", "null_date_sk"
)
BELIEF_NULL_MEASURES = _pivot_measures_sql(
    "belief_fact_findings",
    "B_",
    "null_user_predict_rating",
    "null_system_predict_rating",
)
BELIEF_SEEN_VALUES = _rows("belief_code_values", "SEEN", "is_seen", "qtd")
BELIEF_CERTAINTY_VALUES = _rows(
    "belief_code_values", "CERTAINTY", "user_certainty", "qtd"
)
BELIEF_COUNT = _pivot_measures_sql(
    "belief_fact_findings", "E_", "raw_count", "fact_count"
)
BELIEF_GRAIN = _pivot_measures_sql("belief_fact_findings", "F_", "issues")
RECOMMENDATION_NULL_KEYS = _pivot_measures_sql(
    "recommendation_fact_findings",
    "A_",
    "null_user_sk",
    "null_movie_sk",
    "null_date_sk",
)
RECOMMENDATION_RANGE = _pivot_measures_sql(
    "recommendation_fact_findings", "B_", "issues"
)
RECOMMENDATION_COUNT = _pivot_measures_sql(
    "recommendation_fact_findings", "C_", "raw_count", "fact_count"
)
RECOMMENDATION_GRAIN = _pivot_measures_sql(
    "recommendation_fact_findings", "D_", "issues"
)
USER_COVERAGE = _rows("key_coverage", "^user", "fact_users", "dim_users")
MOVIE_COVERAGE = _rows("key_coverage", "^movie", "fact_movies", "dim_movies")
DATE_COVERAGE = _rows("key_coverage", "^date", "fact_dates", "dim_dates")
RATING_RULE = _rows("business_rule_issues", "^RATING", "issues")
BELIEF_RULES = _rows("business_rule_issues", "PREDICT|SEEN", "issues")
RECOMMENDATION_RULE = _rows("business_rule_issues", "^RECOMMENDATION", "issues")
ORPHAN_USERS = expand_includes("SELECT orphan_users FROM ${orphan_counts}")
ORPHAN_MOVIES = expand_includes("SELECT orphan_movies FROM ${orphan_counts}")
ORPHAN_DATES = expand_includes("SELECT orphan_dates FROM ${orphan_counts}")
RATING_INVALID_VALUES = statement("impossible_ratings")
BELIEF_DISTRIBUTION = statement("frequent_prediction_pairs")
RECOMMENDATION_DISTRIBUTION = statement("served_prediction_histogram")
RATING_MONTHLY = statement("monthly_ratings")
RECOMMENDATION_MONTHLY = expand_includes("""
    SELECT year, month, total_rows AS total_recommendations
    FROM ${monthly_volume} WHERE fact_name = 'fact_recommendation' ORDER BY ALL""")
