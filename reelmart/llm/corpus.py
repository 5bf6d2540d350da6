"""Shared utilities for operators that process document tables."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_distinct,
    desc,
    octet_length,
)

from reelmart.llm.arrays import lengths_to_offsets, run_offsets
from reelmart.llm.memory import memory_returned
from reelmart.session import get_conf_bytes, estimated_bytes, settings_applied
from reelmart.storage.scratch import staged_for_block

# To bound memory, Python workers process about this much text at a time, or a single longer document.
CHUNK_BYTES = 2 * 1024**2

# Per-row memory overhead, regardless of text length.
_ROW_BYTES = 64

Stage = Callable[[DataFrame], DataFrame]


class Corpus(NamedTuple):
    """Documents with unique ids, along with their row count and text size in bytes."""

    docs: DataFrame
    rows: int
    text_bytes: int

    def tasks(self, bytes_per_task: int) -> int:
        """Return a task count that caps text at ``bytes_per_task`` and uses all cores unless the corpus is tiny."""
        cores = self.docs.sparkSession.sparkContext.defaultParallelism
        return max(
            1,
            min(cores, self.text_bytes // 2**18),
            math.ceil(self.text_bytes / bytes_per_task),
        )

    def texts(self) -> DataFrame:
        """Select ``doc_id`` and ``text``, repartitioning if needed to use all cores."""
        return spread(
            self.docs.select(col("doc_id").cast("long"), col("text").cast("string"))
        )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_corpus(docs: DataFrame) -> Corpus:
    """Build a corpus deduplicated by ``doc_id``, for operators that compare documents with each other.

    Rows with a null id are dropped. For duplicate ids, one row with the greatest text in sort order is kept.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    num_rows, num_ids, text_bytes = docs.agg(
        count("*"), count_distinct("doc_id"), F.sum(octet_length("text"))
    ).first()
    if num_ids < num_rows:
        rank_col = unique_column_name(docs, "place")
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy(desc("text"))
        )
        docs = (
            docs.withColumn(rank_col, row_number)
            .filter(col(rank_col) == 1)
            .drop(rank_col)
        )
    return Corpus(docs, num_ids, text_bytes or 0)


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if it has too few input files to keep them busy."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    full_parallelism_bytes = cores * get_conf_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    )
    needs_repartition = (
        2**20 < estimated_bytes(df) < full_parallelism_bytes
        and len(df.inputFiles()) < cores
    )
    return df.repartition(cores) if needs_repartition else df


def sample_by_hash(
    df: DataFrame, key: Column, max_rows: int, total_rows: int | None = None
) -> DataFrame:
    """Return up to ``max_rows`` rows with the smallest 64-bit hash ``key``. Pass ``total_rows`` to skip a count.

    A plain top-k would send ``max_rows`` rows from every task to a single partition. The total row count gives a
    hash cutoff that pre-filters the input to slightly more rows than needed.
    """
    fraction = (1.25 * max_rows + 100) / max(
        df.count() if total_rows is None else total_rows, 1
    )
    return df.filter(key / 2.0**64 + 0.5 <= fraction).orderBy(key).limit(max_rows)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of that name."""
    temp_col = unique_column_name(docs, "result")
    df = docs.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def chunk_bounds(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> list[tuple[int, int]]:
    """Return the half-open ``(start, stop)`` row ranges of consecutive chunks of about ``chunk_bytes``."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    return list(
        pairwise(run_offsets(lengths_to_offsets(sizes)[:-1] // chunk_bytes).tolist())
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``chunk_bytes`` in the ``text`` column."""
    with memory_returned():
        for batch in batches:
            for start, stop in chunk_bounds(batch["text"], chunk_bytes):
                yield batch[start:stop]


def map_chunks(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of ``docs`` and return all the rows it yields."""
    return docs.mapInArrow(
        lambda batches: (
            out for chunk in iter_chunks(batches, chunk_bytes) for out in func(chunk)
        ),
        schema,
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of texts. ``func`` must return one value per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        with memory_returned():
            return pa.concat_arrays(
                [
                    func(texts[start:stop])
                    for start, stop in chunk_bounds(texts, chunk_bytes)
                ]
            )

    udf = arrow_udf(apply_in_chunks, result_type)
    return lambda text: udf(text.cast("string"))


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size together with its code. A Python worker loads it once for all its tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper(NamedTuple):
    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that materializes a DataFrame in the shared scratch directory until the context exits.

    A staged result no longer needs its shuffle files, so they are cleaned up immediately. A job's peak disk
    usage is then that of its largest step.
    """
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * CHUNK_BYTES),
    }
    with settings_applied(spark, settings), ExitStack() as stack:
        yield lambda df: stack.enter_context(staged_for_block(df))
