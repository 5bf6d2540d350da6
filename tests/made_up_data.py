"""Small synthetic test tables with a high proportion of edge-case values."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reelmart.sources.deliveries import LANDED_FILES
from reelmart.sources.feeds import (
    ADDITIONAL,
    BELIEFS,
    FEED_COLUMNS,
    ELICITATION,
    HISTORY,
    MOVIES,
    RECOMMENDATIONS,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SCHEMAS = {
    **FEED_COLUMNS,
    LANDED_FILES: {
        "file_id": "bigint",
        "feed": "string",
        "landed_at": "timestamp_ntz",
        "content": "string",
    },
}

_USER_IDS = (
    ["7"] * 14
    + [str(number) for number in range(1, 21)]
    + [" 1", "01", "", "é", "Ａ", "😀", None, None]
)
_MOVIE_IDS = (
    ["2"] * 12
    + [str(number) for number in range(1, 17)] * 2
    + ["0012", "12.0", "", "😀", "unlisted", None]
)
_RATINGS = (
    [step / 2 for step in range(1, 11)] * 2
    + [4.0, 4.5, 5.0] * 4
    + [-1.0, 0.0, -0.0, 0.25, 5.5, None]
)
_NON_FINITE_VALUES = [math.nan, math.inf, -math.inf]
_WATCH_DATES = [
    "2023-05-07",
    "2023-5-7",
    "2023",
    "2023-02-30",
    " 2023-05-07",
    "2023-05-07\n",
    "0001-01-01",
]
_WATCH_DATES += [
    "0000-01-01",
    "1582-10-10",
    "2023/05/07",
    "2023-05-07 10:00:00",
    "",
    None,
]

# Includes a year boundary, New York's daylight saving gap, and the train/test split date.
_BASE_TIMESTAMPS = [
    datetime(2023, 12, 31, 23, 30),
    datetime(2024, 3, 10, 2),
    datetime(2024, 6, 1),
    datetime(2024, 7, 1),
]
_OFFSETS = [
    timedelta(),
    timedelta(minutes=30),
    timedelta(hours=1),
    timedelta(days=1),
    timedelta(days=30),
]
_OUTLIER_TIMESTAMPS = [
    None,
    None,
    datetime(1970, 1, 1),
    datetime(1969, 12, 31, 23, 45),
    datetime(1500, 2, 28, 12),
]

_CATALOG = [
    ("1", "Alpha (1995)", "Action| Comedy"),
    ("10", "Alpha (1995)", "Action|Action"),
    ("2", 'Beta, The "Sequel" (2001)', "Comedy"),
    ("2", 'Beta, The "Sequel" (2001)', "Comedy"),
    ("2", None, "\u00a0Drama\t|comedy"),
    ("3", "Gamma\nPart II", "Drama||War"),
    ("4", "Delta\r\nReturns\\", None),
    ("5", " alpha (1995) ", ""),
    ("6", None, "|"),
    ("7", "#Hash", "Science Fiction | \u2003|Drama"),
    ("8", "Ａ", "(unlisted)"),
    ("9", "😀", "Drama"),
    *[
        (str(number), f"Film {number}", "Drama|War" if number % 2 else "Music")
        for number in range(11, 17)
    ],
    ("😀", "Ancient\rMac", "Music"),
    ("nan", "Not a number", "Horror"),
    ("unrated", "Never rated", "Western"),
    (None, "No id", "Drama"),
    (None, None, None),
]

# Deliberately malformed synthetic CSV content.
_MALFORMED_CSV_TEXTS = [
    "",
    "\ufeffonly,a,header",
    'h\n1,"never closed',
    'h\n1,stray"quote"\n',
    'h\n"1"2,3\n',
    "h\n1,2,3,4,5,6,7,8,9,10,11,\n",
    "h\n1,2,three\n",
    "\n\r\nh\r\n\r\n1\r\n\r\n",
    '\ufeff"h\nh",2\n""\n \n,',
]


def create_dataframe(
    spark: SparkSession, schema: str, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a feed name or a flat DDL string."""
    columns = _SCHEMAS.get(schema) or dict(
        column.split() for column in schema.split(",")
    )
    return spark.createDataFrame(
        _build_arrow_table(columns, rows), ", ".join(map(" ".join, columns.items()))
    )


def write_table(path: Path, table_name: str, rows: Sequence[Sequence]) -> None:
    """Write one Parquet file with the schema of a feed or of the landed files table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _build_arrow_table(_SCHEMAS[table_name], rows), path, row_group_size=300
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write all tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name in _SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate all seven tables with nulls, duplicates, ties, hot keys, NaN, infinity and boundary timestamps."""
    rng = _RandomDataGenerator(seed)
    tables = {MOVIES: _CATALOG}
    for feed, num_rows in {
        HISTORY: 1500,
        ADDITIONAL: 500,
        BELIEFS: 500,
        ELICITATION: 60,
        RECOMMENDATIONS: 900,
    }.items():
        rows = [rng.row(feed) for _ in range(num_rows)]
        tables[feed] = rows + rng.sample(rows, num_rows // 20)
    tables[ADDITIONAL] += [
        *tables[HISTORY][:20],
        ("newcomer", "1", 4.0, datetime(2024, 11, 5)),
    ]
    tables[HISTORY] += [
        ("odd", "nan", value, rng.time()) for value in _NON_FINITE_VALUES
    ]
    tables[RECOMMENDATIONS] += [
        ("odd", rng.time(), "nan", value) for value in _NON_FINITE_VALUES
    ]
    tables[BELIEFS] += [
        ("odd", "nan", 0, None, None, math.nan, 3, rng.time(), 0, 1, value)
        for value in _NON_FINITE_VALUES
    ]
    csv_files = [
        (feed, rng.csv_text(feed, tables[feed]))
        for feed in FEED_COLUMNS
        for _ in range(4)
    ]
    csv_files += [
        (feed, text)
        for feed in (MOVIES, HISTORY, BELIEFS, "raw_other")
        for text in _MALFORMED_CSV_TEXTS
    ]
    csv_files += csv_files[:10]
    rng.shuffle(csv_files)
    landed_files = [
        (feed, datetime(2025, 1, rng.randint(1, 3)), text) for feed, text in csv_files
    ]
    return {
        **tables,
        LANDED_FILES: [(file_id, *file) for file_id, file in enumerate(landed_files)],
    }


def generate_extreme_tables() -> dict[str, list[tuple]]:
    """Extend the edge-case tables with min/max timestamps and int64 values, pathological IDs and 2,000 genres."""
    tables = generate_edge_case_tables(seed=2)
    ids = ["x" * 10_000, "a\0b", 'q"u,o\nte', "null"]
    many_genres = "|".join(f"genre {number}" for number in range(2000))
    tables[MOVIES] = [
        *_CATALOG,
        *[(key, key, f"all|{key}") for key in ids],
        ("1", "Everything", many_genres),
    ]
    for key in ids:
        for timestamp, int_limit in [
            (datetime.min, -(2**63)),
            (datetime.max, 2**63 - 1),
        ]:
            tables[HISTORY].append((key, key, 4.0, timestamp))
            tables[RECOMMENDATIONS].append((key, timestamp.replace(hour=0), key, 3.0))
            tables[ELICITATION].append((key, int_limit, int_limit, timestamp))
            tables[BELIEFS].append(
                (
                    key,
                    key,
                    0,
                    "9999-12-31",
                    4.0,
                    3.0,
                    int_limit,
                    timestamp,
                    int_limit,
                    int_limit,
                    1e30,
                )
            )
    text = f"header\n1,1,4.0,{datetime.max}\n1,1,{'9' * 400},{datetime.min}"
    tables[LANDED_FILES] += [
        (2**63 - 1, HISTORY, datetime.max, text),
        (-(2**63), "", datetime.min, text),
    ]
    return tables


class _RandomDataGenerator(random.Random):
    def time(self) -> datetime | None:
        if self.random() < 0.05:
            return self.choice(_OUTLIER_TIMESTAMPS)
        return (
            self.choice(_BASE_TIMESTAMPS)
            + self.choice(_OFFSETS)
            + timedelta(microseconds=self.choice([0, 0, 0, 1, -1]))
        )

    def prediction(self) -> float | None:
        return None if self.random() < 0.05 else self.randint(-2, 44) / 8

    def row(self, feed: str) -> tuple:
        user_id = self.choice(_USER_IDS)
        movie_id = self.choice(_MOVIE_IDS)
        timestamp = self.time()
        month = self.choice([0, 1, 2, None])
        source = self.choice([1, 2, -9, None])
        if feed == MOVIES:
            return (self.choice([movie_id, "new", "9000"]), *self.choice(_CATALOG)[1:])
        if feed == ELICITATION:
            return movie_id, month, source, timestamp
        if feed == RECOMMENDATIONS:
            return user_id, timestamp, movie_id, self.prediction()
        if feed == BELIEFS:
            response = (
                self.choice([0, 0, 1, -1, 2, None]),
                self.choice(_WATCH_DATES),
                *self.choices(_RATINGS, k=2),
            )
            return (
                user_id,
                movie_id,
                *response,
                self.choice([1, 3, 5, -1, None]),
                timestamp,
                month,
                source,
                self.prediction(),
            )
        return user_id, movie_id, self.choice(_RATINGS), timestamp

    def csv_text(self, feed: str, existing_rows: Sequence[tuple]) -> str:
        rows = [self.row(feed) for _ in range(12)] + self.sample(existing_rows[:20], 3)
        lines = [
            ",".join(map(self._csv_field, row[: self.choice([2] + [None] * 9)]))
            for row in rows
        ]
        line_ending = self.choice(["\n", "\r\n"])
        return line_ending.join([",".join(FEED_COLUMNS[feed]), *lines]) + self.choice(
            [line_ending, ""]
        )

    def _csv_field(self, value) -> str:
        text = "" if value is None else str(value)
        needs_quotes = any(char in text for char in ',"\r\n') or self.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def _build_arrow_table(
    columns: Mapping[str, str], rows: Sequence[Sequence]
) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
