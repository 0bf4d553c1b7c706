"""Shared helpers for incremental loads, which merge Bronze records into stored tables instead of overwriting them.

Each step publishes its data together with the fingerprints of the processed days. An interrupted load therefore
leaves readable tables and can resume, reloading a day is idempotent, and a day with new records is merged again.
Always pass all records for a day.
"""

from collections.abc import Callable, Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelake.operators.days import filter_days
from venuelake.plans.lake.cleaning import rejection_reason
from venuelake.schemas import DAY_COLUMN, SILVER_SCHEMAS
from venuelake.sources.releases import DAYS_PER_PASS, Release
from venuelake.sources.workspace import scratch_folder, store

# Columns stored per club: the Silver columns plus the source record id.
STORED_COLUMNS = [*SILVER_SCHEMAS["clubs"].names, "record_id"]

# Initial snapshot rows get the maximum record id, so only a strictly later timestamp replaces them.
SNAPSHOT_RECORD_ID = 2**63 - 1


def get_day_fingerprints(records: DataFrame) -> dict[str, list[int]]:
    """Return the record count and maximum record id per ISO date. At least one changes whenever the day's data does."""
    fingerprints = records.groupBy(DAY_COLUMN).agg(F.count("*"), F.max("record_id"))
    return {str(day): fingerprint for day, *fingerprint in fingerprints.collect()}


def find_changed_days(records: DataFrame, release: Release) -> dict[date, list[int]]:
    """Return the current fingerprint of each day that is new or has changed since the release, in date order."""
    merged = release.notes.get("days", {})
    current = sorted(get_day_fingerprints(records).items())
    return {
        date.fromisoformat(day): fingerprint
        for day, fingerprint in current
        if merged.get(day) != fingerprint
    }


def publish_merged(draft: Release, fingerprints: dict[date, list[int]]) -> Release:
    """Publish a draft, recording the fingerprints of the merged days in its metadata."""
    return draft.publish(
        days=draft.notes.get("days", {})
        | {str(day): fingerprint for day, fingerprint in fingerprints.items()}
    )


def merge_days(
    release: Release,
    records: DataFrame,
    required: Sequence[str],
    prepare: Callable[[DataFrame], DataFrame],
    merge: Callable[[Release, DataFrame], Release],
) -> Release:
    """Merge and publish each changed day in date order, quarantining records that lack a ``required`` value.

    A backfill runs ``prepare`` on several days in one pass and stages the result partitioned by day.
    """
    changed_days = find_changed_days(records, release)
    for days in batched(changed_days, DAYS_PER_PASS):
        batch = filter_days(records, DAY_COLUMN, days)
        rejected = batch.select("*", rejection_reason(*required)).filter(
            "reason IS NOT NULL"
        )
        release = release.replace_days(
            {"quarantine": rejected.hint("rebalance", DAY_COLUMN)}, DAY_COLUMN, days
        )
        with scratch_folder(records.sparkSession) as temp_dir:
            staged = store(prepare(batch), temp_dir, DAY_COLUMN)
            for day in days:
                release = publish_merged(
                    merge(release, filter_days(staged, DAY_COLUMN, [day])),
                    {day: changed_days[day]},
                )
    return release
