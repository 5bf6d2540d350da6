"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import threading
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelmart.session import is_broadcastable
from reelmart.storage.files import Folder
from reelmart.storage.parquet import concurrent_file_writers

_setup_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back to a temporary folder."""
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="reelmart-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty temporary directory under the checkpoint directory and return its URI."""
    return Folder(spark, get_checkpoint_dir(spark)).new_temporary_subfolder()


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to truncate its lineage, preserving partitions and the row order within them."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet. Unlike a checkpoint, the result supports pruning and has size statistics."""
    return _write_and_read_back(df, create_scratch_dir(df.sparkSession))


@contextmanager
def staged_for_block(df: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Like :func:`staged`, but delete the files when the context exits, so streaming jobs do not accumulate them."""
    with Folder(
        df.sparkSession, get_checkpoint_dir(df.sparkSession)
    ).subfolder_for_block() as staging_dir:
        yield _write_and_read_back(df, staging_dir, partition_by)


def stage_by_partition(
    df: DataFrame, label: str, parts: Iterable[str]
) -> dict[str, DataFrame]:
    """Like :func:`staged`, but partition by the column ``label`` and return a DataFrame for each value in ``parts``."""
    folder = Folder(df.sparkSession, f"{create_scratch_dir(df.sparkSession)}/rows")
    df.write.partitionBy(label).parquet(folder.uri)
    reader = df.sparkSession.read.schema(df.drop(label).schema)
    partition_paths = {
        name.removeprefix(f"{label}="): [folder.path(name)]
        for name in folder.subfolders()
    }
    return {value: reader.parquet(*partition_paths.get(value, [])) for value in parts}


@contextmanager
def split_for_block(df: DataFrame, label: str, parts: int) -> Iterator[DataFrame]:
    """Like :func:`staged_for_block`, but skip the sort for a low-cardinality ``label`` (at most ``parts`` values)."""
    with ExitStack() as stack:
        with concurrent_file_writers(df.sparkSession, parts):
            staged_df = stack.enter_context(staged_for_block(df, label))
        yield staged_df


def stage_for_size_estimate(df: DataFrame) -> DataFrame:
    """Stage ``df`` unless it is already broadcastable, so that broadcast join decisions use its actual size."""
    return df if is_broadcastable(df) else staged(df)


def _write_and_read_back(
    df: DataFrame, staging_dir: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    df.write.partitionBy(*partition_by).parquet(f"{staging_dir}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{staging_dir}/rows")
