"""Incremental loads of the clubs table, which holds the latest row for each club."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelake.operators.ranking import latest_per_key
from venuelake.plans.history.merging import (
    SNAPSHOT_RECORD_ID,
    STORED_COLUMNS,
    merge_days,
)
from venuelake.plans.lake.cleaning import get_daily_records
from venuelake.sources.releases import Release

# Ordering columns for deduplicating the snapshot by ID; the row that sorts highest is kept.
SNAPSHOT_ORDER = [
    "scraped_at",
    "club_name",
    "city_state",
    "sales_available",
    "price_black",
]


def upsert_clubs(snapshot: DataFrame, records: DataFrame, root: str) -> DataFrame:
    """Upsert each new or changed Bronze day into the clubs table under ``root``, and return the table.

    The table is initialized from the clubs ``snapshot``, deduplicated by ID. Clubs are never deleted.
    ``outcome`` indicates whether a club was ``inserted``, ``updated`` or ``kept`` since the initial load.
    A crawl covers nearly every club, so each day's merge rewrites the table instead of appending deltas.
    """
    release = Release.current(records.sparkSession, root)
    if not release.number:
        order_columns = list(dict.fromkeys([*SNAPSHOT_ORDER, *snapshot.columns]))
        initial_clubs = latest_per_key(
            snapshot.filter("location_id IS NOT NULL"), ["location_id"], order_columns
        )
        initial_clubs = initial_clubs.withColumns(
            {"record_id": F.lit(SNAPSHOT_RECORD_ID), "outcome": F.lit("kept")}
        )
        release = release.replace({"clubs": initial_clubs}).publish()

    def merge_batch(current: Release, updates: DataFrame) -> Release:
        return current.replace({"clubs": _merge_clubs(current.read("clubs"), updates)})

    def prepare_batch(new_records: DataFrame) -> DataFrame:
        return get_daily_records(new_records, STORED_COLUMNS)

    return merge_days(
        release, records, ["location_id"], prepare_batch, merge_batch
    ).read("clubs")


def _merge_clubs(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each club's newer row and cumulative ``outcome``. Each input must have at most one row per club."""
    row_struct = F.struct(*STORED_COLUMNS)
    old_rows = existing.select("location_id", row_struct.alias("old"), "outcome")
    joined = old_rows.join(
        updates.select("location_id", row_struct.alias("new")), "location_id", "full"
    )
    is_insert = F.isnull("old")
    is_newer = F.struct("new.scraped_at", "new.record_id") > F.struct(
        "old.scraped_at", "old.record_id"
    )
    outcome = F.when(is_insert, "inserted").when(
        is_newer & (F.col("outcome") == "kept"), "updated"
    )
    merged = joined.select(
        F.when(is_insert | is_newer, F.col("new")).otherwise(F.col("old")).alias("row"),
        outcome.otherwise(F.col("outcome")).alias("outcome"),
    )
    return merged.select("row.*", "outcome")
