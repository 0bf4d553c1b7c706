"""Refresh all incrementally loaded tables from the days with new or changed records."""

from datetime import date

from pyspark.sql import SparkSession

from venuelake.operators.days import filter_days
from venuelake.plans.history import bridges, clubs, restatement, sketches, versions
from venuelake.plans.history.merging import get_day_fingerprints
from venuelake.plans.lake.records import read_loaded
from venuelake.plans.lake.snapshot import CLUBS_AND_SERVICES
from venuelake.schemas import DAY_COLUMN, SILVER_SCHEMAS
from venuelake.sources.files import Folder
from venuelake.sources.releases import Release
from venuelake.sources.tables import (
    create_small_dataframe,
    read_silver,
    read_table,
    records_root,
    silver_paths,
)


def refresh_history(spark: SparkSession, data_dir: str, root: str) -> list[date]:
    """Merge the changed days into the five tables under ``root``, and return those days.

    The tables are seeded from the Silver snapshot in ``data_dir``, or start empty if there is none. Records written by
    ``load_records`` have per-day fingerprints in their metadata, so unchanged days are never read. A plain Parquet
    table must be scanned to compute the fingerprints.
    """
    checkpoint = Release.current(spark, root)
    source_release = Release.current(spark, records_root(data_dir))
    bronze = (
        None if source_release.number else read_table(spark, data_dir, "bronze_records")
    )
    fingerprints = (
        source_release.notes["days"]
        if source_release.number
        else get_day_fingerprints(bronze)
    )
    merged = checkpoint.notes.get("days", {})
    changed_days = sorted(
        date.fromisoformat(day)
        for day, fingerprint in fingerprints.items()
        if merged.get(day) != fingerprint
    )
    if not changed_days:
        return changed_days

    records = (
        read_loaded(source_release, "records", changed_days)
        if source_release.number
        else filter_days(bronze, DAY_COLUMN, changed_days)
    )
    if Folder(spark, silver_paths(data_dir)["clubs"]).exists():
        snapshot = read_silver(spark, data_dir, *CLUBS_AND_SERVICES)
    else:
        snapshot = {
            dataset: create_small_dataframe(spark, [], SILVER_SCHEMAS[dataset])
            for dataset in CLUBS_AND_SERVICES
        }
    clubs.upsert_clubs(snapshot["clubs"], records, f"{root}/clubs")
    versions.load_history(records, f"{root}/versions")
    bridges.sync_bridges(bridges.open_bridges(snapshot, f"{root}/bridges"), records)
    restatement.restate_days(records, f"{root}/scrape_dates")
    sketches.store_club_summaries(records, f"{root}/summaries")
    checkpoint.publish(days=merged | fingerprints)
    return changed_days
