"""Change detection across each club's daily snapshots."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from venuelake.functions.nested import struct_with
from venuelake.plans.lake.cleaning import get_daily_records
from venuelake.schemas import DAY_COLUMN, PRICE_COLUMNS, PRICE_TIERS, SERVICE_KINDS


def club_snapshot_window() -> WindowSpec:
    """Return a date-ordered window over a club's snapshots: one row per day, regardless of its raw record count."""
    return Window.partitionBy("location_id").orderBy(DAY_COLUMN)


def price_changes(records: DataFrame) -> DataFrame:
    """Return each parseable price that differs from the club's previous parseable price for that tier."""
    preceding_window = club_snapshot_window().rowsBetween(Window.unboundedPreceding, -1)

    def build_transition(tier: str) -> Column:
        price = F.col(f"price_{tier}")
        return struct_with(
            tier=tier,
            ingest_date=F.col(DAY_COLUMN),
            previous_date=F.max(F.when(F.isnotnull(price), F.col(DAY_COLUMN))).over(
                preceding_window
            ),
            old_price=F.last(price, ignorenulls=True).over(preceding_window),
            new_price=price,
        )

    transitions = get_daily_records(records, PRICE_COLUMNS).withColumn(
        "steps", F.array(*map(build_transition, PRICE_TIERS))
    )
    changes = transitions.select("location_id", F.inline("steps")).filter(
        "new_price != old_price"
    )
    return changes.withColumn("change_ratio", F.try_divide("new_price", "old_price"))


def promotion_runs(records: DataFrame) -> DataFrame:
    """Group a club's consecutive snapshots with the same promotion into runs. Missing days do not end a run."""
    window = club_snapshot_window()
    is_same_promotion = F.equal_null("promotion_id", F.lag("promotion_id").over(window))
    with_boundaries = get_daily_records(records, ["promotion_id"]).withColumns(
        {
            "starts_on": F.when(~is_same_promotion, F.col(DAY_COLUMN)),
            "is_last": F.isnull(F.lead(DAY_COLUMN).over(window)),
        }
    )
    runs = with_boundaries.withColumn(
        "first_date", F.max("starts_on").over(window)
    ).filter("promotion_id IS NOT NULL")
    return runs.groupBy("location_id", "promotion_id", "first_date").agg(
        F.max(DAY_COLUMN).alias("last_date"),
        F.count("*").alias("days_seen"),
        F.bool_or("is_last").alias("ongoing"),
    )


def service_changes(records: DataFrame) -> DataFrame:
    """Return the services that each club has added or removed since its previous snapshot.

    Only the ID arrays are read and shuffled, and only their differences are exploded.
    """
    window = club_snapshot_window()
    ids = struct_with(
        **{
            kind: F.coalesce(f"{field}.id", F.array())
            for kind, field in SERVICE_KINDS.items()
        }
    )
    snapshots = get_daily_records(records.withColumn("ids", ids), ["ids"])
    with_previous = snapshots.withColumns(
        {
            "previous_date": F.lag(DAY_COLUMN).over(window),
            "old": F.lag("ids").over(window),
        }
    )
    differences = [
        struct_with(
            service_kind=kind,
            change_kind=change,
            moved=F.array_except(f"{left}.{kind}", f"{right}.{kind}"),
        )
        for kind in SERVICE_KINDS
        for change, left, right in (("added", "ids", "old"), ("removed", "old", "ids"))
    ]
    return (
        with_previous.filter("ids != old")
        .select("*", F.inline(F.array(*differences)))
        .withColumn("service_id", F.explode("moved"))
        .filter("service_id IS NOT NULL")
        .select(
            DAY_COLUMN,
            "location_id",
            "service_kind",
            "service_id",
            "change_kind",
            "previous_date",
        )
    )


def snapshots_as_of(records: DataFrame) -> DataFrame:
    """Return each club's latest record as of each ingest date, with the days since the club was last seen.

    Each snapshot is forward-filled over the table's dates until the club's next snapshot, avoiding a range join.
    """
    value_columns = ["record_id", "scraped_at", "city_state", "price_black"]
    window = club_snapshot_window()
    snapshots = get_daily_records(records, value_columns).select(
        "location_id",
        DAY_COLUMN,
        F.max_by(F.struct(*value_columns), F.struct("scraped_at", "record_id"))
        .over(window)
        .alias("known"),
        F.lead(DAY_COLUMN).over(window).alias("replaced_on"),
    )
    snapshots = snapshots.withColumn(
        "dates", records.agg(F.sort_array(F.collect_set(DAY_COLUMN))).scalar()
    )
    start = F.array_position("dates", F.col(DAY_COLUMN)).cast("int")
    stop = F.coalesce(
        F.array_position("dates", F.col("replaced_on")).cast("int"), F.size("dates") + 1
    )
    filled = snapshots.withColumn(
        "as_of_date", F.explode(F.slice("dates", start, stop - start))
    )
    return filled.select(
        "as_of_date",
        "location_id",
        "known.*",
        F.datediff("as_of_date", DAY_COLUMN).alias("days_unseen"),
    )
