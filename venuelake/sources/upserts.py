"""Merge-on-read upserts for published tables, with cost proportional to the change rather than the table size.

Each upsert writes a new part with the new rows and the keys they replace. Reads filter out rows superseded by a later
part. After several upserts, the most recent parts are compacted into one; much larger older parts are not rewritten.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelake.operators.joins import skew_aware_join, union_all
from venuelake.sources.files import Folder, generate_unique_name
from venuelake.sources.releases import Release

REPLACED_KEYS_TABLE = "replaced_keys"

LOOKUP_RANGES = 64


@dataclass(frozen=True)
class KeyedTables:
    """A group of tables upserted together by ``key``. ``ordered`` sorts each part by key to speed up ``look_up``."""

    key: Sequence[str]
    max_parts: int = 8
    ordered: bool = False

    def read(self, release: Release, table: str) -> DataFrame:
        """Read the current rows of a table."""
        parts = list(enumerate(release.parts.get(table, ())))
        if len(parts) < 2:
            return release.read(table)

        def read_with_part_index(
            table_name: str, indexed_parts: list[tuple[int, str]]
        ) -> DataFrame:
            return union_all(
                release.read(table_name, [label]).withColumn("_part", F.lit(i))
                for i, label in indexed_parts
            )

        replaced_keys_df = (
            read_with_part_index(REPLACED_KEYS_TABLE, parts[1:])
            .groupBy(*self.key)
            .agg(F.max("_part").alias("_last"))
        )
        joined_df = skew_aware_join(
            read_with_part_index(table, parts), replaced_keys_df, self.key, "left"
        )
        return joined_df.filter("_part = coalesce(_last, 0)").drop("_part", "_last")

    def look_up(self, release: Release, table: str, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the given keys, pushing down range predicates to skip Parquet pages."""
        leading_key = F.col(self.key[0])
        keys_df = keys_df.select(*self.key)
        key_ranges = keys_df.repartitionByRange(LOOKUP_RANGES, leading_key).groupBy(
            F.spark_partition_id()
        )
        predicates = (
            leading_key.between(low, high)
            for _, low, high in key_ranges.agg(
                F.min(leading_key), F.max(leading_key)
            ).collect()
        )
        return (
            self.read(release, table)
            .filter(reduce(or_, predicates, F.lit(False)))
            .join(keys_df, list(self.key), "semi")
        )

    def upsert(
        self, release: Release, keys_df: DataFrame, tables: Mapping[str, DataFrame]
    ) -> Release:
        """Return a draft in which all rows matching ``keys_df`` are replaced by the rows in ``tables``.

        Pass every table in the group on each call. Keys with no new rows are deleted.
        """
        table_names, keys_df = [*tables, REPLACED_KEYS_TABLE], keys_df.select(*self.key)
        retained_parts = list(release.parts.get(table_names[0], ()))
        if len(retained_parts) >= self.max_parts:
            retained_parts, parts_to_compact = _split_for_compaction(
                release, table_names[0]
            )
            compaction_input = release.keeping(table_names, parts_to_compact)
            tables = {
                table: self.read(compaction_input, table)
                .join(keys_df, list(self.key), "left_anti")
                .unionByName(df)
                for table, df in tables.items()
            }
            keys_df, release = keys_df.union(
                compaction_input.read(REPLACED_KEYS_TABLE)
            ).distinct(), release.keeping(table_names, retained_parts)
        if self.ordered:
            tables = {table: df.orderBy(*self.key) for table, df in tables.items()}
        if not retained_parts:
            return release.replace(tables)
        return release.replace_part(
            {**tables, REPLACED_KEYS_TABLE: keys_df}, generate_unique_name("change")
        )


def _split_for_compaction(release: Release, table: str) -> tuple[list[str], list[str]]:
    """Return the parts to retain and to compact. Compaction stops at a part over twice the size of all newer ones."""
    retained_parts = list(release.parts[table])
    root = Folder(release.spark, release.root)
    part_sizes = {
        label: root.size(folder) for label, folder in release.parts[table].items()
    }
    parts_to_compact = [retained_parts.pop()]
    while retained_parts and part_sizes[retained_parts[-1]] <= 2 * sum(
        map(part_sizes.get, parts_to_compact)
    ):
        parts_to_compact.append(retained_parts.pop())
    return retained_parts, parts_to_compact


CLUB_KEYED_TABLES = KeyedTables(["location_id"])
