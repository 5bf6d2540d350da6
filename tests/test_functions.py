"""Test column expressions against plain Python reference results."""

import calendar
import csv
import io
import itertools
import math
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, expr, lit, size, struct, transform

from reelmart.functions import csv_text
from reelmart.functions.dates import (
    seconds_between,
    parse_strict_date,
    sunday_week,
    time_slot,
)
from reelmart.functions.genres import parse_genres, split_and_trim_genres_sql
from reelmart.functions.numeric import (
    is_finite,
    is_out_of_range,
    magnitude_band,
    round_half_up,
)
from tests.made_up_data import create_dataframe


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, data_type, values):
        return [
            row[0]
            for row in create_dataframe(spark, f"x {data_type}", [(x,) for x in values])
            .select(expression)
            .collect()
        ]

    return evaluate_expression


def test_rounding_scales_the_double_and_rounds_halves_away_from_zero(evaluate):
    results = evaluate(
        round_half_up("x", 2), "double", [1.005, 0.125, -0.125, -0.001, math.inf, None]
    )
    assert list(map(repr, results)) == ["1.0", "0.13", "-0.13", "0.0", "inf", "None"]


def test_nan_is_neither_finite_nor_out_of_range(evaluate):
    values = [0.5, 5.0, 0.0, math.inf, math.nan, None]
    assert evaluate(is_out_of_range("x", 0.5, 5), "double", values) == [
        False,
        False,
        True,
        True,
        False,
        None,
    ]
    assert evaluate(is_finite("x"), "double", values) == [
        True,
        True,
        True,
        False,
        False,
        None,
    ]


def test_magnitude_bands_are_exact_at_powers_of_ten(evaluate):
    counts = [None, 0, 1, 9, 10, 999, 1000, 10**18 - 1]
    assert evaluate(magnitude_band("x"), "bigint", counts) == [
        0,
        0,
        1,
        1,
        10,
        100,
        1000,
        10**17,
    ]


def test_weeks_start_on_sunday(evaluate):
    days = [date(1995, 1, 1) + timedelta(days=offset) for offset in range(30 * 366)]
    assert evaluate(sunday_week("x"), "date", days) == [
        int(day.strftime("%U")) for day in days
    ]


def test_parses_only_complete_valid_dates(evaluate):
    valid = {
        "2023-05-07": date(2023, 5, 7),
        "2024-2-29": date(2024, 2, 29),
        "0001-1-1": date(1, 1, 1),
    }
    invalid = [
        "2023",
        "2023-05",
        "2023-02-29",
        "0000-01-01",
        " 2023-05-07",
        "2023-05-07\n",
        "2023-05-07 10:00",
        "",
    ]
    assert evaluate(parse_strict_date("x"), "string", [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_durations_and_slots_ignore_daylight_saving_time(evaluate):
    start = datetime(2024, 3, 10, 1)
    timestamps = [
        start + timedelta(minutes=30 * step, microseconds=offset)
        for step in range(6)
        for offset in (-1, 0)
    ]
    elapsed_seconds = seconds_between(
        lit(str(start)).cast("timestamp_ntz"), col("x")
    ).cast("double")
    assert evaluate(elapsed_seconds, "timestamp_ntz", timestamps) == [
        (ts - start).total_seconds() for ts in timestamps
    ]
    slots = evaluate(
        time_slot(col("x"), timedelta(minutes=30)), "timestamp_ntz", timestamps
    )
    assert [slot - slots[0] for slot in slots] == [0, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 6]


def test_genre_parsing_trims_only_surrounding_whitespace(evaluate):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aB| \t\n\u00a0\u2003", k=rng.randrange(9)))
        for _ in range(500)
    ]
    stripped = [[genre.strip() for genre in text.split("|")] for text in texts]
    assert evaluate(expr(split_and_trim_genres_sql("x")), "string", texts) == stripped
    assert evaluate(parse_genres("x"), "string", texts) == [
        list(filter(None, dict.fromkeys(s))) for s in stripped
    ]


def test_records_and_fields_match_python_csv_module(evaluate):
    rng = random.Random(0)

    def generate_field():
        return "".join(rng.choices('a,"\r\n \\é😀', k=rng.randrange(4)))

    tables = [
        [
            [generate_field() for _ in range(rng.randint(1, 4))]
            for _ in range(rng.randrange(5))
        ]
        for _ in range(500)
    ]
    texts = []
    for table in tables:
        buffer = io.StringIO()
        csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n", "\r\n\n"])
        ).writerows(table)
        texts.append(buffer.getvalue())
    assert all(evaluate(csv_text.is_well_quoted(col("x")), "string", texts))
    raw_tables = evaluate(
        transform(csv_text.split_records(col("x")), csv_text.fields), "string", texts
    )
    raw_fields = sorted(
        {field for table in raw_tables for record in table for field in record}
    )
    unquoted = dict(
        zip(raw_fields, evaluate(csv_text.unquote_field("x"), "string", raw_fields))
    )
    assert [
        [[unquoted[field] for field in record] for record in table]
        for table in raw_tables
    ] == tables
    fits_three_columns = [
        all(len(record) <= 3 for record in table[1:]) for table in tables
    ]
    assert (
        evaluate(csv_text.matches_schema(col("x"), ["string"] * 3), "string", texts)
        == fits_three_columns
    )


def test_detects_stray_and_unclosed_quotes(evaluate):
    # Synthetic, deliberately malformed CSV.
    texts = ['"a', 'a"', 'a"b"', '"a"b', ' "a"', '"a" ', '"a""', '"a"\rb', 'a,"b\nc']
    assert not any(evaluate(csv_text.is_well_quoted(col("x")), "string", texts))


def test_wide_string_schema_match_depends_only_on_valid_quoting(evaluate):
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product('a,"\r\n', repeat=length)
    ]
    matches = evaluate(
        csv_text.matches_schema(col("x"), ["string"] * 7), "string", texts
    )
    assert matches == evaluate(csv_text.is_well_quoted(col("x")), "string", texts)


def test_large_quoted_csv_does_not_overflow_stack(evaluate):
    text = '"' + 'a""' * 200_000 + '"' + ',"b"' * 100_000
    field_counts = transform(
        csv_text.split_records(col("x")), lambda record: size(csv_text.fields(record))
    )
    assert evaluate(
        struct(csv_text.is_well_quoted(col("x")), field_counts), "string", [text]
    ) == [(True, [100_001])]
    many_records = "header" + "\n1,2" * 300_000
    assert all(
        evaluate(
            csv_text.matches_schema(col("x"), ["bigint", "double"]),
            "string",
            [text, many_records],
        )
    )


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            "bigint",
            ["-1", "0", "007", "9223372036854775807"],
            ["1.0", " 1", "1\n", "9223372036854775808", "٣", "-"],
        ),
        (
            "double",
            ["3", "-1.0", "0.25"],
            ["1e3", "NaN", "Infinity", "3,5", "4d", "0x1p3", "4 "],
        ),
        (
            "timestamp_ntz",
            ["2024-02-29 23:59:59", "2024-03-10 02:30:00.000001"],
            [
                "2023-02-29 00:00:00",
                "2024-01-01",
                "2024-01-01 24:00:00",
                "2024-01-01 00:00:00.1234567",
            ],
        ),
    ],
)
def test_schema_validation_enforces_strict_value_formats(
    evaluate, data_type, good, bad
):
    files = [f'header\n"{value}"' for value in ["", *good, *bad]]
    matches = evaluate(csv_text.matches_schema(col("x"), [data_type]), "string", files)
    assert matches == [True] * (len(good) + 1) + [False] * len(bad)


def test_bigint_validation_enforces_signed_64_bit_range(evaluate):
    numbers = [
        sign * (2**63 + step * 10**power)
        for sign in (1, -1)
        for step in (-1, 0, 1)
        for power in range(20)
    ]
    files = [
        f"header\n{number:{padding}}" for number in numbers for padding in ("", "+030")
    ]
    matches = evaluate(csv_text.matches_schema(col("x"), ["bigint"]), "string", files)
    assert matches == [
        -(2**63) <= number < 2**63 for number in numbers for _ in range(2)
    ]


def test_timestamp_validation_accepts_only_valid_calendar_dates(evaluate):
    def is_valid_date(year, month, day):
        return (
            year > 0
            and 1 <= month <= 12
            and 1 <= day <= calendar.monthrange(year, month)[1]
        )

    days = [
        *itertools.product([2023, 2024], range(14), range(33)),
        *[(year, 2, 29) for year in range(10_000)],
    ]
    files = [
        f"header\n{year:04d}-{month:02d}-{day:02d} 23:59:59"
        for year, month, day in days
    ]
    matches = evaluate(
        csv_text.matches_schema(col("x"), ["timestamp_ntz"]), "string", files
    )
    assert matches == [is_valid_date(*day) for day in days]
