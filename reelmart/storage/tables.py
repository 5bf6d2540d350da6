"""Versioned Parquet tables with atomic multi-table commits.

Overwriting a Parquet folder in place is not atomic: a job that fails halfway leaves a corrupt table, or new
dimensions alongside old facts. Every write therefore goes to a new folder, and a small versioned JSON manifest,
written last, lists the folders that make up each table. Readers use the latest manifest.

This module never deletes files. :meth:`TableStore.unused_folders` lists what a retention job may remove.
A store supports only one writer at a time.
"""

from __future__ import annotations

import copy
import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, when

from reelmart.session import settings_applied
from reelmart.storage.files import Folder
from reelmart.storage.parquet import compact_writer

_log = logging.getLogger(__name__)

_VERSIONS_DIR = "_versions"
_PARTITION_COLUMN = "stored_in"
_PENDING = "waiting"


def month_expr(time_col: str) -> str:
    """Return a SQL expression for the year and month of a timestamp column."""
    return f"coalesce(substring_index(string(date({time_col})), '-', 2), 'unknown')"


def collect_partition_values(df: DataFrame, partition_by: str) -> set[str]:
    """Collect the distinct partition values of ``df``. The result size is bounded by the table's folder count."""
    return {value for (value,) in df.selectExpr(partition_by).distinct().collect()}


def collect_months(df: DataFrame, time_col: str) -> set[str]:
    """Collect the distinct months in a timestamp column."""
    return collect_partition_values(df, month_expr(time_col))


@dataclass
class TableMetadata:
    """A table's manifest entry. ``partition_by`` is a SQL expression that computes a row's partition value."""

    schema: str
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)

    def folders_of(self, partitions: Collection[str]) -> list[str]:
        """Return the folders that hold the given partitions."""
        if self.partition_by is None:
            raise ValueError("the table is not partitioned")
        return [
            folder for folder in self.folders if folder.rpartition("=")[2] in partitions
        ]


@dataclass
class Snapshot:
    """One version of a store. ``properties`` holds metadata committed with the tables, such as progress markers."""

    spark: SparkSession
    root: Folder
    version: int
    tables: dict[str, TableMetadata]
    properties: dict[str, Any]

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally pruned to the given partitions."""
        if name not in self:
            raise LookupError(f"{self.root.uri} has no table {name}")
        table = self.tables[name]
        return self._scan(
            table.schema,
            table.folders if partitions is None else table.folders_of(partitions),
        )

    def appended_since(self, base_snapshot: Snapshot, name: str) -> DataFrame:
        """Read the rows added to an append-only table since ``base_snapshot``."""
        table = self.tables[name]
        return self._scan(
            table.schema,
            sorted({*table.folders} - {*base_snapshot.tables[name].folders}),
        )

    def _scan(self, schema: str, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(self.root.path, folders))


class Transaction(Snapshot):
    """An uncommitted version. Concurrent threads may write different tables, or append to the same one."""

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the stored rows."""
        self.create(name, df)
        return self.read(name)

    def create(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Create or replace a table, optionally partitioned by the SQL expression ``partition_by``."""
        self.drop(name)
        self.append(name, df, partition_by)

    def drop(self, name: str) -> None:
        """Drop a table from this version if it exists. Its files remain for readers of earlier versions."""
        self.tables.pop(name, None)

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        is_dealt: bool = False,
    ) -> None:
        """Append rows to a table, creating it if needed.

        Set ``is_dealt`` to skip the shuffle when each task of ``df`` already covers only a few table partitions.
        """
        self._write(
            df,
            self._table_for(name, df, partition_by),
            folder_name=name,
            is_dealt=is_dealt,
        )

    def append_with_waiting(self, name: str, df: DataFrame, pending_col: str) -> None:
        """Append rows, marking them as pending where the extra string column ``pending_col`` is not null.

        Pending rows may need updating later, so they go to a separate folder. Only :meth:`take_waiting` reads the
        extra column. Not thread-safe.
        """
        table = self._table_for(name, df.drop(pending_col))
        folder = self._new_folder(name)
        labelled_df = df.withColumn(
            _PARTITION_COLUMN, when(isnull(pending_col), "settled").otherwise(_PENDING)
        )
        # Concurrent writers let a task keep both output files open, which avoids a sort before the write.
        with settings_applied(
            self.spark, {"spark.sql.maxConcurrentOutputFileWriters": "3"}
        ):
            compact_writer(labelled_df).partitionBy(_PARTITION_COLUMN).parquet(
                self.root.path(folder)
            )
        table.folders += self._partition_folders(folder) or [folder]

    def take_waiting(self, name: str, pending_col: str) -> DataFrame:
        """Remove a table's pending rows and return them with ``pending_col``. No other rows are rewritten."""
        table = self.tables[name]
        pending_folders = [
            folder
            for folder in table.folders
            if folder.endswith(f"/{_PARTITION_COLUMN}={_PENDING}")
        ]
        table.folders = sorted({*table.folders} - {*pending_folders})
        return self._scan(f"{table.schema}, `{pending_col}` string", pending_folders)

    def swap_rows(
        self, name: str, keys: Sequence[str], retired: DataFrame, added: DataFrame
    ) -> None:
        """Delete the ``retired`` rows from a partitioned table and insert the ``added`` rows.

        ``keys`` identify a row. Only partitions with deletes are rewritten; others are appended to.
        """
        table = self.tables[name]
        affected_folders = table.folders_of(
            collect_partition_values(retired, table.partition_by)
        )
        if affected_folders:
            retained_df = self._scan(table.schema, affected_folders).join(
                retired, list(keys), "left_anti"
            )
            added = added.unionByName(retained_df)
            table.folders = sorted({*table.folders} - {*affected_folders})
        self.append(name, added)

    def is_first_offer(self, job: str, batch_id: str) -> bool:
        """Record a batch as applied by ``job`` in this version. Return False if it was already applied."""
        applied_batch_ids = self.properties.setdefault(job, [])
        if batch_id in applied_batch_ids:
            return False
        applied_batch_ids.append(batch_id)
        return True

    def prepare(self, name: str, df: DataFrame, draft_name: str) -> None:
        """Stage a table's new data in its folder, registered as ``draft_name`` until :meth:`rename` is called."""
        self.tables[draft_name] = staging_table = TableMetadata(_schema_ddl(df))
        self._write(df, staging_table, folder_name=name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a table, replacing any table called ``new_name``. This is a metadata-only operation."""
        self.tables[new_name] = self.tables.pop(name)

    def _table_for(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> TableMetadata:
        schema = _schema_ddl(df)
        table = self.tables.setdefault(name, TableMetadata(schema, partition_by))
        if table.schema != schema:
            raise ValueError(f"{name} has the columns ({table.schema}), not ({schema})")
        return table

    def _new_folder(self, name: str) -> str:
        return f"{name}/{self.version:06d}-{uuid.uuid4().hex[:12]}"

    def _partition_folders(self, folder: str) -> list[str]:
        return [
            f"{folder}/{child}"
            for child in self.root.subfolders(folder)
            if child.startswith(_PARTITION_COLUMN)
        ]

    def _write(
        self,
        df: DataFrame,
        table: TableMetadata,
        folder_name: str,
        is_dealt: bool = False,
    ) -> None:
        folder = self._new_folder(folder_name)
        if table.partition_by is None:
            compact_writer(df).parquet(self.root.path(folder))
            table.folders.append(folder)
        else:
            # Rebalancing avoids small files while still splitting partitions too large for one task. Sorting by
            # the first column lets filters on it skip most Parquet pages.
            labelled_df = df.withColumn(_PARTITION_COLUMN, expr(table.partition_by))
            partitioned_df = (
                labelled_df
                if is_dealt
                else labelled_df.hint("rebalance", _PARTITION_COLUMN)
            )
            sorted_df = partitioned_df.sortWithinPartitions(
                _PARTITION_COLUMN, df.columns[0]
            )
            sorted_df.write.partitionBy(_PARTITION_COLUMN).parquet(
                self.root.path(folder)
            )
            table.folders += self._partition_folders(folder)


class TableStore:
    """A set of versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = Folder(spark, location)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest version, isolated from later commits."""
        version = self._latest_version()
        manifest = (
            json.loads(self.root.read_text(_version_file(version)))
            if version
            else {"tables": {}, "properties": {}}
        )
        tables = {
            name: TableMetadata(**table) for name, table in manifest["tables"].items()
        }
        return Snapshot(self.spark, self.root, version, tables, manifest["properties"])

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.snapshot().read(name)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits, unless the block raises or changes nothing."""
        base = self.snapshot()
        txn = Transaction(
            self.spark,
            self.root,
            base.version + 1,
            *copy.deepcopy((base.tables, base.properties)),
        )
        yield txn
        if (txn.tables, txn.properties) != (base.tables, base.properties):
            tables = {name: asdict(table) for name, table in txn.tables.items()}
            manifest_json = json.dumps(
                {"tables": tables, "properties": txn.properties},
                indent=1,
                sort_keys=True,
            )
            self.root.create_text(_version_file(txn.version), manifest_json)
            changed_tables = sorted(
                name
                for name, table in txn.tables.items()
                if table != base.tables.get(name)
            )
            _log.info(
                "%s is at version %d, which wrote %s",
                self.root.uri,
                txn.version,
                ", ".join(changed_tables),
            )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite a table with ``df`` and return the stored rows."""
        with self.change() as txn:
            return txn.replace(name, df)

    def compact(self, name: str) -> None:
        """Rewrite a table to compact the small files left by repeated appends."""
        with self.change() as txn:
            txn.create(name, txn.read(name), txn.tables[name].partition_by)

    def unused_folders(self) -> list[str]:
        """List the folders not referenced by the latest version. Call only while no job is writing to the store."""
        tables = self.snapshot().tables.values()
        referenced_folders = {
            "/".join(folder.split("/")[:2])
            for table in tables
            for folder in table.folders
        }
        table_names = [
            name for name in self.root.subfolders() if not name.startswith("_")
        ]
        all_folders = [
            f"{name}/{folder}"
            for name in table_names
            for folder in self.root.subfolders(name)
        ]
        return [
            self.root.path(folder)
            for folder in all_folders
            if folder not in referenced_folders
        ]

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not self.root.has(_version_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{column}` {data_type}" for column, data_type in df.dtypes)


def _version_file(version: int) -> str:
    return f"{_VERSIONS_DIR}/{version:010d}.json"
