"""A layered warehouse. Each layer is a table store with its own database in the Spark catalog."""

from __future__ import annotations

import copy
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelmart.functions.literals import string_literal
from reelmart.storage.files import Folder
from reelmart.storage.scratch import create_scratch_dir
from reelmart.storage.tables import Transaction, TableMetadata, TableStore


class Layer(TableStore):
    """A table store whose tables and views can be registered in the catalog for SQL clients."""

    def __init__(self, spark: SparkSession, location: str, database: str):
        super().__init__(spark, location)
        self.database = _identifier(database)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction and, after it commits, update the existing catalog entries of changed tables."""
        with super().change() as txn:
            previous_tables = copy.deepcopy(txn.tables)
            yield txn
        changed_tables = [
            name
            for name, table in txn.tables.items()
            if previous_tables.get(name, table) != table
        ]
        registered_tables = [
            name
            for name in changed_tables
            if self.spark.catalog.tableExists(self.qualified(name))
        ]
        if registered_tables:
            self.publish_tables(registered_tables)

    def qualified(self, name: str) -> str:
        """Return the database-qualified name of a table or view in this layer."""
        return f"{self.database}.{_identifier(name)}"

    def published(self, name: str) -> DataFrame:
        """Read a table or view through the catalog, as a SQL client would."""
        return self.spark.table(self.qualified(name))

    def publish_tables(self, names: Iterable[str]) -> None:
        """Register the latest version of the tables in the catalog, replacing existing definitions."""
        tables = self.snapshot().tables
        self.publish_files(
            {
                name: (tables[name].schema, self._path_pattern(tables[name]))
                for name in names
            }
        )

    def publish_files(self, tables: Mapping[str, tuple[str, str]]) -> None:
        """Register external tables from their schemas and Parquet paths. No data is copied.

        The catalog updates one table at a time. All existing entries are dropped first, which leaves their files
        intact, so a client may briefly find a table missing but never sees a mix of two versions.
        """
        self._create_database()
        existing_tables = [
            name
            for name in map(self.qualified, tables)
            if self.spark.catalog.tableExists(name)
        ]
        for name in existing_tables:
            if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} is not an external table, so withdrawing it could destroy data"
                )
        for name in existing_tables:
            self.spark.sql(f"DROP TABLE {name}")
        for name, (schema, path) in tables.items():
            location = string_literal(Folder(self.spark, path).uri)
            self.spark.sql(
                f"CREATE TABLE {self.qualified(name)} ({schema}) USING parquet LOCATION {location}"
            )

    def publish_view(self, name: str, query: str) -> None:
        """Create or replace a view. It is not materialized, so it reflects the current state of its source tables."""
        self._create_database()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def _create_database(self) -> None:
        location = string_literal(self.root.path("_catalog"))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {location}"
        )

    def _path_pattern(self, table: TableMetadata) -> str:
        if not table.folders:
            raise ValueError("a table without files cannot be published")
        return self.root.path(
            table.folders[0]
            if len(table.folders) == 1
            else "{" + ",".join(table.folders) + "}"
        )


class Warehouse:
    """All layers under one root folder. Layer ``x`` uses the catalog database ``<name>_x``."""

    def __init__(self, spark: SparkSession, location: str, name: str = "reelmart"):
        self.spark = spark
        self.location = str(location)
        self.name = name

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared checkpoint folder. Its files last for the application's lifetime."""
        return cls(
            spark, create_scratch_dir(spark), f"reelmart_{uuid.uuid4().hex[:12]}"
        )

    def layer(self, name: str) -> Layer:
        """Return the named layer. Concurrent jobs must each use their own layer."""
        return Layer(self.spark, f"{self.location}/{name}", f"{self.name}_{name}")

    @property
    def raw(self) -> Layer:
        """The typed feeds, before cleaning."""
        return self.layer("raw")

    @property
    def model(self) -> Layer:
        """The star schema and the views over it."""
        return self.layer("model")

    @property
    def quality(self) -> Layer:
        """Data quality check results and quarantined rows."""
        return self.layer("quality")

    @property
    def reports(self) -> Layer:
        """Dashboard data and evaluation reports."""
        return self.layer("reports")


def _identifier(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(f"{name!r} is not a valid catalog name")
    return name
