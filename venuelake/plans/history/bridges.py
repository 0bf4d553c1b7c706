"""Incremental loads of the service bridge tables. The ``versions`` table tracks each club's source record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelake.operators.joins import filter_newer_rows, union_all
from venuelake.plans.history.merging import SNAPSHOT_RECORD_ID
from venuelake.plans.lake.cleaning import get_latest_records
from venuelake.schemas import SERVICE_KINDS
from venuelake.sources.releases import Release
from venuelake.sources.tables import Datasets
from venuelake.sources.upserts import CLUB_KEYED_TABLES
from venuelake.sources.workspace import materialize

# Ordering columns that determine which of a club's rows is newer.
VERSION_COLUMNS = ["scraped_at", "record_id"]


def open_bridges(silver: Datasets, root: str) -> Release:
    """Open the three service bridge tables under ``root``, initializing them from a Silver snapshot if missing."""
    release = Release.current(silver["clubs"].sparkSession, root)
    if release.number:
        return release
    by_club = silver["clubs"].filter("location_id IS NOT NULL").groupBy("location_id")
    versions = by_club.agg(
        F.max("scraped_at").alias("scraped_at"),
        F.lit(SNAPSHOT_RECORD_ID).alias("record_id"),
    )
    bridges = {
        f"bridge_club_{kind}": silver[dataset]
        .select("location_id", f"{kind}_id")
        .dropna()
        .distinct()
        for kind, dataset in SERVICE_KINDS.items()
    }
    return CLUB_KEYED_TABLES.upsert(
        release, versions, bridges | {"versions": versions}
    ).publish()


def sync_bridges(release: Release, records: DataFrame) -> Release:
    """Replace the services of each club that has a newer record, updating all three bridge tables in one release."""
    id_columns = {
        f"{kind}_ids": F.col(f"{field}.id") for kind, field in SERVICE_KINDS.items()
    }
    latest = get_latest_records(records.withColumns(id_columns), list(id_columns))
    updates = materialize(
        filter_newer_rows(
            latest,
            CLUB_KEYED_TABLES.read(release, "versions"),
            "location_id",
            VERSION_COLUMNS,
        )
    )
    tables = {"versions": updates.select("location_id", *VERSION_COLUMNS)}
    for kind in SERVICE_KINDS:
        bridge_rows = updates.select(
            "location_id",
            F.explode(F.array_distinct(f"{kind}_ids")).alias(f"{kind}_id"),
        )
        tables[f"bridge_club_{kind}"] = bridge_rows.dropna()
    return CLUB_KEYED_TABLES.upsert(release, updates, tables).publish()


def read_bridge_rows(release: Release) -> DataFrame:
    """Union the three stored bridge tables as ``location_id``, ``service_kind`` and ``service_id``."""

    def read_bridge(kind: str) -> DataFrame:
        df = CLUB_KEYED_TABLES.read(release, f"bridge_club_{kind}")
        return df.select(
            "location_id",
            F.lit(kind).alias("service_kind"),
            F.col(f"{kind}_id").alias("service_id"),
        )

    return union_all(map(read_bridge, SERVICE_KINDS))


def diff_bridges(before: Release, after: Release) -> DataFrame:
    """Compare two releases and label each bridge row as ``inserted``, ``deleted`` or ``kept``."""
    old_rows = read_bridge_rows(before)
    new_rows = read_bridge_rows(after)
    combined = old_rows.withColumn("is_new", F.lit(False)).unionByName(
        new_rows.withColumn("is_new", F.lit(True))
    )
    outcome = (
        F.when(F.bool_and("is_new"), "inserted")
        .when(F.bool_or("is_new"), "kept")
        .otherwise("deleted")
    )
    return combined.groupBy(*old_rows.columns).agg(outcome.alias("outcome"))
