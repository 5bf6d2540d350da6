"""End-to-end warehouse tests on six small synthetic extracts with hand-calculated expected results."""

from datetime import date

import pytest

from reelmart.cli import main
from reelmart.model.star import MODEL_TABLES, read_model
from reelmart.plans.dashboard import CHARTS, refresh_dashboard
from reelmart.plans.refresh import full_refresh
from reelmart.quality.audit import AuditResult
from reelmart.quality.suite import CHECKS
from reelmart.sources.feeds import ALL_FEEDS
from reelmart.storage.warehouse import Warehouse
from reelmart.views import definitions
from tests.comparison import assert_rows_equal

EXTRACTS = {
    "movies.csv": """movieId,title,genres
1,Alpha (1995),Action| Comedy
2,"Beta, The ""Sequel"" (2001)",Comedy
10,Alpha (1995),Action
3,"Gamma
Part II (2010)",Drama
4,Delta (2020)
""",
    "user_rating_history.csv": """userId,movieId,rating,tstamp
1,1,4.0,2023-12-31 23:59:59
1,2,3.0,2024-01-01 00:00:00
2,10,5.0,2024-01-07 12:00:00
2,999,2.0,2024-01-07 12:00:00
2,4,,2024-01-07 13:00:00
10,2,-1.0
""",
    "ratings_for_additional_users.csv": """userId,movieId,rating,tstamp
2,10,5.0,2024-01-07 12:00:00
3,1,0.0,2024-02-01 08:00:00
""",
    "belief_data.csv": """header
1,1,1,2023-05-07,4.0,-1.0,,2024-01-01 10:00:00,0,1,4.0
1,10,0,,,3.0,4,2024-01-01 10:01:00,0,1,3.5
1,4,0,2023,,4.0,2,2024-01-01 10:02:00,0,2,2.0
4,1,0,soon,,2.0,5,2024-01-07 09:00:00,0,3,3.0
4,999,2,2023-02-30,,0.0,1,2024-01-07 09:01:00,0,3,0.25
4,2,-1,,,3.0,,2024-01-07 09:02:00,0,3
""",
    "movie_elicitation_set.csv": "movieId,month_idx,src,tstamp\n1,0,1,2024-03-01 00:00:00\n",
    "user_recommendation_history.csv": """userId,tstamp,movieId,predictedRating
1,2024-01-01 11:00:00,2,4.26
1,2024-01-01 11:00:00,2,4.31
5,2024-02-01 11:00:00,3,5.2
5,2024-02-01 11:00:00,1,0.2
""",
}

EXPECTED_SUMMARY = (24, 5, 6, 6, 8, 6, 4, 2, None, 0.9375)

# Expected rows for each check, excluding the check_type column.
EXPECTED_CHECK_RESULTS = {
    "movie_duplicate_id": [(0,)],
    "movie_duplicate_sk": [(0,)],
    "movie_nulls": [(0, 0, 0)],
    "movie_count": [(5, 5)],
    "user_duplicate_id": [(0,)],
    "user_duplicate_sk": [(0,)],
    "user_nulls": [(0, 0)],
    "user_count": [(6, 6)],
    "date_duplicate_date": [(0,)],
    "date_duplicate_sk": [(0,)],
    "date_nulls": [(0, 1)],
    "date_count": [(5, 6)],
    "rating_null_keys": [(0, 1, 1)],
    "rating_range": [(1,)],
    "rating_sources": [("history", 6), ("additional", 2)],
    "rating_count": [(8, 8)],
    "rating_grain": [(1,)],
    "belief_null_keys": [(0, 1, 0)],
    "belief_null_measures": [(0, 1)],
    "belief_seen_values": [(0, 3), (-1, 1), (1, 1), (2, 1)],
    "belief_certainty_values": [(None, 2), (1, 1), (2, 1), (4, 1), (5, 1)],
    "belief_count": [(6, 6)],
    "belief_grain": [(0,)],
    "recommendation_null_keys": [(0, 0, 0)],
    "recommendation_range": [(1,)],
    "recommendation_count": [(4, 4)],
    "recommendation_grain": [(1,)],
    "user_coverage": [(4, 6), (2, 6), (2, 6)],
    "movie_coverage": [(4, 5), (4, 5), (3, 5)],
    "date_coverage": [(4, 6), (2, 6), (2, 6)],
    "orphan_users": [(0,)],
    "orphan_movies": [(0,)],
    "orphan_dates": [(0,)],
    "rating_rule": [(2,)],
    "rating_invalid_values": [(-1.0, 1)],
    "belief_rules": [(2,), (1,), (1,)],
    "recommendation_rule": [(2,)],
    "belief_distribution": [
        (-1.0, 4.0, 1),
        (3.0, 3.5, 1),
        (4.0, 2.0, 1),
        (2.0, 3.0, 1),
        (0.0, 0.3, 1),
        (3.0, None, 1),
    ],
    "recommendation_distribution": [(0.2, 1), (4.3, 2), (5.2, 1)],
    "rating_monthly": [(2023, 12, 1), (2024, 1, 5), (2024, 2, 1)],
    "recommendation_monthly": [(2024, 1, 2), (2024, 2, 2)],
}


def write_extracts(folder, overrides=None):
    for name, text in {**EXTRACTS, **(overrides or {})}.items():
        (folder / name).write_text(text)
    return str(folder)


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    warehouse = Warehouse.scratch(spark)
    assert_rows_equal(
        full_refresh(write_extracts(tmp_path_factory.mktemp("extracts")), warehouse),
        [EXPECTED_SUMMARY],
    )
    return warehouse


@pytest.fixture
def tables(refreshed):
    return {
        **{feed: refreshed.raw.read(feed) for feed in ALL_FEEDS},
        **read_model(refreshed.model.snapshot()),
    }


def collect_column(df, column, order_by):
    return [row[column] for row in df.orderBy(order_by).collect()]


def test_surrogate_keys_follow_lexicographic_id_order_with_nulls_first(tables):
    assert collect_column(tables["dim_movie"], "movieid", "movie_sk") == [
        "1",
        "10",
        "2",
        "3",
        "4",
    ]
    assert collect_column(tables["dim_user"], "userid", "user_sk") == [
        "1",
        "10",
        "2",
        "3",
        "4",
        "5",
    ]
    assert collect_column(tables["dim_date"], "week", "date_sk") == [
        None,
        53,
        0,
        1,
        4,
        8,
    ]
    assert collect_column(tables["fact_belief"], "watch_date", "watch_date") == [
        None
    ] * 5 + [date(2023, 5, 7)]


def test_suite_has_41_checks():
    assert list(CHECKS) == list(EXPECTED_CHECK_RESULTS) and len(CHECKS) == 41


@pytest.mark.parametrize("check", EXPECTED_CHECK_RESULTS)
def test_stored_check_result(refreshed, check):
    assert_rows_equal(
        AuditResult(refreshed.quality.snapshot()).result(check).drop("check_type"),
        EXPECTED_CHECK_RESULTS[check],
    )


def test_all_results_includes_every_check(refreshed):
    results = AuditResult(refreshed.quality.snapshot()).all_results().collect()
    assert {(row.table_name, row.check_name) for row in results} == {
        (CHECKS[name].table, name) for name in CHECKS
    }
    assert (
        "fact_user_rating",
        "rating_monthly",
        None,
        "year=2024, month=1",
        5,
    ) in results


@pytest.mark.parametrize(
    ("view", "rows"),
    [
        ("vw_top_10_movies", []),
        ("vw_movies_50_plus", []),
        ("vw_genre_performance", [("Action", 3.5, 4, 2), ("Comedy", 1.5, 4, 2)]),
        ("vw_ratings_temporal", [(2023, 12, 1), (2024, 1, 5), (2024, 2, 1)]),
        ("vw_recommendation_quality_metrics", [(0.9375, 1.1524, -0.0625, 0.5, 4)]),
        (
            "vw_recommendation_error_by_genre",
            [("", 2.0, 1), (" Comedy", 1.0, 1), ("Action", 0.75, 2)],
        ),
        (
            "vw_recommendation_error_by_movie",
            [(1, 1.0, 1), (2, 0.5, 1), (5, 2.0, 1), (None, 0.25, 1)],
        ),
    ],
)
def test_published_view(refreshed, view, rows):
    assert_rows_equal(refreshed.model.published(view), rows)


def test_user_totals_are_inflated_by_beliefs_unless_corrected(refreshed, tables):
    published_df = refreshed.model.published("vw_user_kpis")
    assert collect_column(published_df, "total_ratings", "user_sk") == [
        6,
        1,
        3,
        1,
        0,
        0,
    ]
    metric_columns = [
        "total_ratings",
        "avg_rating",
        "std_rating",
        "total_movies_rated",
        "total_movies_seen",
    ]
    assert_rows_equal(
        published_df.filter("user_sk = 1").select(metric_columns),
        [(6, 3.5, 0.3**0.5, 2, 1)],
    )
    corrected_df = definitions.user_kpis(corrected=True).over(tables)
    assert_rows_equal(
        corrected_df.filter("user_sk = 1").select(metric_columns),
        [(2, 3.5, 0.5**0.5, 2, 1)],
    )


def test_kpis_include_unrated_movies_and_rankings_group_by_title(refreshed, tables):
    assert collect_column(
        refreshed.model.published("vw_movie_kpis"), "avg_rating", "movie_sk"
    ) == [2.0, 5.0, 1.0, None, None]
    assert_rows_equal(
        definitions.top_movies(more_than=3).over(tables),
        [("Alpha (1995)", 3.5, 3.5, 4)],
    )
    assert definitions.much_rated_movies(more_than=4).over(tables).isEmpty()


@pytest.mark.parametrize("check", [name for name in CHECKS if "duplicate" in name])
def test_detects_duplicate_dimension_row(tables, check):
    table = CHECKS[check].table
    tables[table] = tables[table].union(
        tables[table].filter(f"{tables[table].columns[0]} = 2")
    )
    assert CHECKS[check].run(tables).first().issues == 1


@pytest.mark.parametrize(
    ("entity", "orphans"), [("user", 1), ("movie", 2), ("date", 1)]
)
def test_orphan_checks_follow_sql_not_in_semantics(tables, entity, orphans):
    def count_orphans(dimension_df):
        return (
            CHECKS[f"orphan_{entity}s"]
            .run({**tables, f"dim_{entity}": dimension_df})
            .first()[0]
        )

    key = f"{entity}_sk"
    dimension_df = tables[f"dim_{entity}"]
    assert count_orphans(dimension_df.filter(f"{key} != 2")) == orphans
    assert count_orphans(dimension_df.selectExpr(f"nullif({key}, 2) AS {key}")) == 0
    assert count_orphans(dimension_df.filter(f"{key} < 0")) == 8


def test_invalid_extract_leaves_warehouse_unchanged(refreshed, tmp_path):
    versions = refreshed.raw.snapshot().version, refreshed.model.snapshot().version
    with pytest.raises(Exception, match="a bad rating"):
        full_refresh(
            write_extracts(tmp_path, {"user_rating_history.csv": "h\n1,1,abc"}),
            refreshed,
        )
    assert (
        refreshed.raw.snapshot().version,
        refreshed.model.snapshot().version,
    ) == versions


def test_cli_refresh_is_idempotent(spark, refreshed, tables, tmp_path, capsys):
    warehouse_args = ["--warehouse", refreshed.location, "--name", refreshed.name]
    main(
        [
            "refresh",
            write_extracts(tmp_path),
            "--output",
            str(tmp_path / "summary"),
            *warehouse_args,
        ]
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "summary")), [EXPECTED_SUMMARY])
    for name in MODEL_TABLES:
        assert_rows_equal(refreshed.model.published(name), tables[name])
    main(
        [
            "sql",
            "SELECT rmse_global FROM vw_recommendation_quality_metrics",
            *warehouse_args,
        ]
    )
    assert "1.1524" in capsys.readouterr().out


def test_cli_runs_checks_on_stored_model(spark, refreshed, tmp_path):
    def run_check(*check_args):
        output = str(tmp_path / "_".join(["check", *check_args]))
        main(
            [
                "check",
                *check_args,
                "--warehouse",
                refreshed.location,
                "--name",
                refreshed.name,
                "--output",
                output,
            ]
        )
        return spark.read.parquet(output)

    assert_rows_equal(
        run_check("rating_invalid_values"),
        EXPECTED_CHECK_RESULTS["rating_invalid_values"],
    )
    assert_rows_equal(
        run_check().filter("passed").select("table_name"),
        [("dim_movie",), ("dim_user",)],
    )


def test_dashboard_publishes_six_panels_in_one_version(refreshed):
    refresh_dashboard(refreshed.model.snapshot(), refreshed.reports)
    assert len({chart.panel for chart in CHARTS.values()}) == 6
    assert refreshed.reports.snapshot().version == 1
    assert_rows_equal(
        refreshed.reports.published("dashboard_users").select("band", "total_users"),
        [(0, 2), (1, 4)],
    )
