"""Atomic write-audit-publish for a group of Parquet tables.

Every write goes to a new ``<table>/run=<id>`` directory, and a numbered manifest under ``_releases`` lists the
current directories. Creating the manifest is the only step visible to readers, so an interrupted job leaves the
previous release intact. Data files are never moved, modified or deleted, which also suits object stores.
"""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Container, Iterable, Mapping, Sequence
from contextlib import suppress
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from venuelake.concurrency import parallel_map
from venuelake.functions.dates import (
    DATE_PARTITION_WIDTHS,
    day_folder,
    date_partition_columns,
)
from venuelake.sources.files import Folder, generate_unique_name

# Label of the single part created by a full table overwrite.
BASE_PART = "base"

# Each task writes one file per day, so more days per pass would produce small files.
DAYS_PER_PASS = 14


@dataclasses.dataclass(frozen=True)
class Release:
    """A consistent snapshot of the tables under ``root``.

    Write methods return a draft that can be read and validated; ``publish`` makes it the current release.
    ``parts`` maps each table to its directories by label. ``notes`` stores the progress metadata of the job that
    maintains the tables, so data and progress are committed atomically.
    """

    spark: SparkSession
    root: str
    number: int = 0
    parts: Mapping[str, Mapping[str, str]] = dataclasses.field(default_factory=dict)
    schemas: Mapping[str, dict] = dataclasses.field(default_factory=dict)
    notes: Mapping[str, Any] = dataclasses.field(default_factory=dict)

    @classmethod
    def current(cls, spark: SparkSession, root: str) -> Release:
        """Return the latest published release, or an empty release numbered 0 if there is none."""
        folder = Folder(spark, root)
        latest_manifest = folder.last("_releases/*.json")
        return cls(
            spark,
            folder.root,
            **(
                json.loads(folder.read_text(latest_manifest)) if latest_manifest else {}
            ),
        )

    def path(self, table: str, label: str) -> str:
        """Return the directory of a part. Daily partitions are labeled with their ISO date."""
        return f"{self.root}/{self.parts[table][label]}"

    def read(self, table: str, labels: Iterable[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the parts in ``labels``. Unknown labels are ignored."""
        paths = self._paths(table, labels)
        return self.spark.read.schema(self._schema(table)).parquet(
            *paths, recursiveFileLookup=True
        )

    def read_days(
        self, table: str, day_column: str, days: Iterable[date] | None = None
    ) -> DataFrame:
        """Read some or all partitions written by ``replace_days``, adding the partition date as ``day_column``."""
        paths = self._paths(table, None if days is None else map(str, days))
        schema = self._schema(table)
        for partition_column in DATE_PARTITION_WIDTHS:
            schema.add(partition_column, IntegerType())
        options = {"basePath": f"{self.root}/{table}"} if paths else {}
        df = self.spark.read.schema(schema).options(**options).parquet(*paths)
        return df.withColumn(day_column, F.make_date(*DATE_PARTITION_WIDTHS)).drop(
            "run", *DATE_PARTITION_WIDTHS
        )

    def declare(self, **schemas: StructType) -> Release:
        """Return a copy of this release with an empty table for each named table that does not exist yet."""
        missing_schemas = {
            table: schema.jsonValue()
            for table, schema in schemas.items()
            if table not in self.schemas
        }
        return self._including(
            {table: {} for table in missing_schemas}, missing_schemas
        )

    def keeping(self, tables: Iterable[str], labels: Container[str]) -> Release:
        """Return a draft in which the given tables retain only the parts in ``labels``."""
        retained_parts = {
            table: {k: v for k, v in self.parts.get(table, {}).items() if k in labels}
            for table in tables
        }
        return dataclasses.replace(self, parts={**self.parts, **retained_parts})

    def replace(self, tables: Mapping[str, DataFrame]) -> Release:
        """Return a draft with the given tables fully overwritten."""
        return self.keeping(tables, labels=()).replace_part(tables, BASE_PART)

    def replace_part(
        self, tables: Mapping[str, DataFrame], label: str, subfolder: str = ""
    ) -> Release:
        """Return a draft with the part ``label`` created or overwritten in each given table."""
        run_dir = _new_run_dir()
        folders = {
            table: f"{table}/{run_dir}/{subfolder}".rstrip("/") for table in tables
        }
        parallel_map(
            self.spark,
            lambda table: tables[table].write.parquet(f"{self.root}/{folders[table]}"),
            tables,
        )
        return self._including(
            {table: {label: folder} for table, folder in folders.items()},
            _serialize_schemas(tables),
        )

    def replace_days(
        self, tables: Mapping[str, DataFrame], day_column: str, days: Sequence[date]
    ) -> Release:
        """Return a draft with only the ``year=/month=/day=`` partitions for ``days`` overwritten.

        Every row must belong to one of ``days``. A day without rows gets an empty Parquet file.
        """
        output_dfs = {table: df.drop(day_column) for table, df in tables.items()}
        if len(days) == 1:
            return self.replace_part(output_dfs, str(days[0]), day_folder(days[0]))
        run_dir = _new_run_dir()
        root = Folder(self.spark, self.root)
        partition_columns = date_partition_columns(day_column)
        folders = {
            table: {str(day): f"{table}/{run_dir}/{day_folder(day)}" for day in days}
            for table in tables
        }

        def write_table(table: str) -> None:
            partitioned_df = (
                tables[table].withColumns(partition_columns).drop(day_column)
            )
            partitioned_df.write.partitionBy(*partition_columns).parquet(
                root.path(f"{table}/{run_dir}")
            )
            for folder in folders[table].values():
                if not root.exists(folder):
                    output_dfs[table].limit(0).write.parquet(root.path(folder))

        parallel_map(self.spark, write_table, tables)
        return self._including(folders, _serialize_schemas(output_dfs))

    def publish(self, **notes: Any) -> Release:
        """Commit this draft as the current release. Raises ``FileExistsError`` if another writer published first."""
        release = dataclasses.replace(
            self, number=self.number + 1, notes={**self.notes, **notes}
        )
        manifest = {
            name: getattr(release, name)
            for name in ("number", "parts", "schemas", "notes")
        }
        Folder(self.spark, self.root).create_text(
            f"_releases/{release.number:012d}.json", json.dumps(manifest)
        )
        return release

    def publish_parts(self) -> Release:
        """Merge this draft's parts into the latest release and publish, retrying on conflict.

        Intended for writers that own disjoint parts, such as daily partitions, and start from an empty ``Release``.
        """
        while True:
            with suppress(FileExistsError):
                return (
                    Release.current(self.spark, self.root)
                    ._including(self.parts, self.schemas)
                    .publish()
                )

    def unused_folders(self) -> list[str]:
        """List the run directories that this release does not reference, for a retention policy to expire."""
        referenced_dirs = {
            "/".join(folder.split("/")[:2])
            for parts in self.parts.values()
            for folder in parts.values()
        }
        root = Folder(self.spark, self.root)
        return [
            root.path(run_dir)
            for run_dir in root.glob("*/run=*")
            if run_dir not in referenced_dirs
        ]

    def _paths(self, table: str, labels: Iterable[str] | None) -> list[str]:
        if table not in self.parts:
            raise FileNotFoundError(f"no table {table} is published under {self.root}")
        table_parts = self.parts[table]
        return [
            self.path(table, label)
            for label in (table_parts if labels is None else labels)
            if label in table_parts
        ]

    def _schema(self, table: str) -> StructType:
        return StructType.fromJson(self.schemas[table])

    def _including(
        self, folders: Mapping[str, Mapping[str, str]], schemas: Mapping[str, dict]
    ) -> Release:
        parts = {
            table: {**self.parts.get(table, {}), **new_parts}
            for table, new_parts in folders.items()
        }
        return dataclasses.replace(
            self, parts={**self.parts, **parts}, schemas={**self.schemas, **schemas}
        )


def _new_run_dir() -> str:
    return f"run={generate_unique_name('id')}"


def _serialize_schemas(tables: Mapping[str, DataFrame]) -> dict[str, dict]:
    return {table: df.schema.jsonValue() for table, df in tables.items()}
