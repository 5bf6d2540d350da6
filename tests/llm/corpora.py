"""Small test corpora and related helpers. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelmart.plain_sql import statement
from tests.comparison import assert_rows_equal

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "score",
    "result",
    "spans",
    "place",
    "tokens",
    "n_words",
    "n_tokens",
    "seed",
    "toxic",
    "row",
    "part",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One",
    "123 456",
    "  Two  words\n",
    "no break em \x00 \x1c ▁mark",
    "Ärger ÄRGER İß ﬁ 日本語の文 🙂🙂",
    "it's  I'll 'quoted' x<|endoftext|>y \n\n  z ",
    "a" * 3_000,
    "ha " * 40,
]


def generate_text(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate random text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with up to ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(3)}"
    return " ".join(words)


def make_edge_case_rows(extra_texts: Iterable[str | None] = ()) -> list[tuple]:
    """Build rows from the edge-case texts, a long text and ``extra_texts``, then add extreme, null and duplicate IDs."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, generate_text(99, 30_000), *extra_texts], -3)
    )
    return [
        *rows,
        (-(2**63), "lowest id"),
        (2**63 - 1, "highest id"),
        (None, "no id"),
        rows[3],
        (rows[4][0], "Again"),
    ]


def deduplicate_by_id(rows: Iterable[tuple]) -> dict[int, str | None]:
    """Map each non-null ID to its lexicographically greatest text, in ascending ID order."""
    rows_with_id = [(doc_id, text) for doc_id, text in rows if doc_id is not None]
    return dict(
        sorted(rows_with_id, key=lambda row: (row[0], row[1] is not None, row[1] or ""))
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows, with extra columns to expose name collisions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.select(
        "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    ).repartition(partitions)


def read_column_by_id(data_dir: str, table: str, column: str) -> dict:
    """Read one column of a Parquet table into a dict keyed by ``doc_id``."""
    return dict(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=["doc_id", column])
            .to_pydict()
            .values()
        )
    )


def assert_matches_statement(df: DataFrame, statement_name: str, data_dir: str) -> None:
    """The DataFrame has the columns and rows of a plain SQL statement over the folder's documents."""
    connection = duckdb.connect()
    connection.execute(f"CREATE TABLE documents AS FROM '{data_dir}/documents.parquet'")
    result = connection.execute(statement(statement_name))
    assert df.columns == [column[0] for column in result.description]
    assert_rows_equal(df, result.fetchall())
