"""SCD Type 2 club dimension, with one row per period in which a club's tracked columns are unchanged."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuelake.operators.days import filter_days
from venuelake.plans.history.merging import find_changed_days, publish_merged
from venuelake.plans.lake.cleaning import get_daily_records
from venuelake.schemas import DAY_COLUMN, PRICE_COLUMNS
from venuelake.sources.releases import Release
from venuelake.sources.workspace import scratch_folder, store

TRACKED_COLUMNS = [
    "club_name",
    "city_state",
    "sales_available",
    "promotion_id",
    *PRICE_COLUMNS,
]


def build_club_versions(
    daily_records: DataFrame, open_versions: DataFrame | None = None
) -> DataFrame:
    """Build each club's versions from ``daily_records``, continuing from the ``open_versions`` of earlier days.

    ``valid_to`` is the start date of the next version, or null for an open version.
    """
    snapshots = daily_records.select(
        "location_id",
        F.lit(1).alias("version_number"),
        F.col(DAY_COLUMN).alias("valid_from"),
        *TRACKED_COLUMNS,
    )
    if open_versions is not None:
        snapshots = snapshots.unionByName(open_versions.drop("valid_to"))
    club_window = Window.partitionBy("location_id").orderBy("valid_from")
    tracked_values = F.struct(*TRACKED_COLUMNS)
    version_starts = snapshots.withColumn(
        "unchanged",
        F.equal_null(tracked_values, F.lag(tracked_values).over(club_window)),
    ).filter("NOT unchanged")
    return version_starts.select(
        "location_id",
        (
            F.first("version_number").over(club_window)
            + F.row_number().over(club_window)
            - 1
        ).alias("version_number"),
        "valid_from",
        F.lead("valid_from").over(club_window).alias("valid_to"),
        *TRACKED_COLUMNS,
    )


def load_history(records: DataFrame, root: str) -> DataFrame:
    """Merge new and changed days into the history under ``root``, and return the full history.

    Appending a later day reads and rewrites only the ``open`` versions; ``closed`` ones are partitioned by ``valid_to``.
    Loading an earlier day rolls the history back to the day before it and replays the stored ``daily`` rows from there.
    """
    spark = records.sparkSession
    release = Release.current(spark, root)
    changed_days = find_changed_days(records, release)
    daily_records = get_daily_records(
        filter_days(records, DAY_COLUMN, changed_days), TRACKED_COLUMNS
    ).select(DAY_COLUMN, "location_id", *TRACKED_COLUMNS)
    template = build_club_versions(daily_records)
    release = release.declare(
        open=template.schema, closed=template.drop("valid_to").schema
    )
    if changed_days:
        loaded_days = map(date.fromisoformat, release.notes.get("days", {}))
        replay_days = sorted(
            {*changed_days, *(day for day in loaded_days if day > min(changed_days))}
        )
        recent_versions = release.read("open").unionByName(
            release.read_days("closed", "valid_to", replay_days)
        )
        open_before_replay = recent_versions.filter(
            F.col("valid_from") < replay_days[0]
        )
        draft = release.replace_days(
            {"daily": daily_records}, DAY_COLUMN, list(changed_days)
        )
        with scratch_folder(spark) as temp_dir:
            versions = store(
                build_club_versions(
                    draft.read_days("daily", DAY_COLUMN, replay_days),
                    open_before_replay,
                ),
                temp_dir,
            )
            draft = draft.replace({"open": versions.filter("valid_to IS NULL")})
            draft = draft.replace_days(
                {"closed": versions.filter("valid_to IS NOT NULL")},
                "valid_to",
                replay_days,
            )
        release = publish_merged(draft, changed_days)
    return release.read("open").unionByName(release.read_days("closed", "valid_to"))
