"""Data quality reports on parsed Bronze records: duplicates, nulls, and values that Silver would drop."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuelake.functions.aggregates import total
from venuelake.functions.dates import local_date
from venuelake.functions.nested import struct_with
from venuelake.operators.profiles import find_duplicate_keys
from venuelake.plans.lake.cleaning import FIELD_PARSERS, raw_text, typed
from venuelake.plans.lake.silver import normalize_day_key
from venuelake.schemas import (
    DAY_COLUMN,
    PRICE_TIERS,
    RAW_FIELDS,
    SERVICE_KINDS,
    WEEKDAYS,
)


def duplicate_location_ids(records: DataFrame) -> DataFrame:
    """Find duplicate raw location ids per day. Fewer ``scrape_times`` than ``records`` indicates replays."""
    return find_duplicate_keys(
        records,
        [DAY_COLUMN, "location_id"],
        F.count_distinct("scraped_at").alias("scrape_times"),
        F.min("record_id").alias("first_record_id"),
        F.max("record_id").alias("last_record_id"),
    ).withColumnRenamed("row_count", "records")


def null_profile(records: DataFrame) -> DataFrame:
    """Count nulls per day and raw field, over all records and over each club's latest record.

    Each record is encoded as a null bitmask with one bit per field. Bitmasks are aggregated before exploding to rows.
    """
    # A service list is null exactly when its ids are, and the ids alone are much cheaper to read.
    field_paths = [
        f"{field}.id" if field in SERVICE_KINDS.values() else field
        for field in RAW_FIELDS
    ]
    null_mask = sum(
        F.shiftleft(F.isnull(path).cast("int"), bit)
        for bit, path in enumerate(field_paths)
    ).alias("pattern")
    record_masks = records.select(
        DAY_COLUMN, typed("location_id"), typed("scraped_at"), "record_id", null_mask
    )
    per_club = record_masks.groupBy("location_id", DAY_COLUMN, "pattern").agg(
        F.count("*").alias("raw"),
        F.max(F.struct("scraped_at", "record_id")).alias("recency"),
    )
    is_latest = (
        F.row_number().over(
            Window.partitionBy("location_id", DAY_COLUMN).orderBy(F.desc("recency"))
        )
        == 1
    )
    per_club = per_club.withColumn("is_kept", is_latest & F.isnotnull("location_id"))
    mask_counts = per_club.groupBy(DAY_COLUMN, "pattern").agg(
        F.sum("raw").alias("raw"), F.count_if("is_kept").alias("kept")
    )
    per_field = mask_counts.select(
        "*", F.posexplode(F.lit(list(RAW_FIELDS))).alias("bit", "field_name")
    )
    is_null = F.getbit("pattern", "bit") == 1
    return per_field.groupBy(DAY_COLUMN, "field_name").agg(
        F.sum("raw").alias("raw_rows"),
        total("raw", where=is_null).alias("raw_nulls"),
        F.sum("kept").alias("kept_rows"),
        total("kept", where=is_null).alias("kept_nulls"),
    )


def type_failures(records: DataFrame) -> DataFrame:
    """Count non-null raw values and parse failures per day and typed field, with one example failure."""
    parse_results = [
        struct_with(
            field_name=name,
            is_present=F.isnotnull(raw_text(name)),
            unreadable=F.when(F.isnull(typed(name)), raw_text(name)),
        )
        for name in FIELD_PARSERS
    ]
    # Nearly all records have the same parse results, so aggregate before exploding to one row per field.
    result_counts = records.groupBy(
        DAY_COLUMN, F.array(*parse_results).alias("readings")
    ).count()
    per_field = result_counts.select(DAY_COLUMN, "count", F.inline_outer("readings"))
    return per_field.groupBy(DAY_COLUMN, "field_name").agg(
        total("count", where=F.col("is_present")).alias("present"),
        total("count", where=F.isnotnull("unreadable")).alias("failures"),
        F.min("unreadable").alias("example"),
    )


def unmapped_keys(records: DataFrame) -> DataFrame:
    """Report price tiers and schedule day keys that have no Silver mapping, with their counts and date ranges."""
    unknown_tiers = F.array_except(
        F.map_keys("prices"), F.lit(list(PRICE_TIERS.values()))
    )
    unknown_days = F.array_except(F.map_keys("schedules"), F.lit(list(WEEKDAYS)))
    keys_by_field = F.create_map(
        F.lit("prices"), unknown_tiers, F.lit("schedules"), unknown_days
    )
    unmapped = (
        records.select(
            DAY_COLUMN,
            "location_id",
            F.explode(keys_by_field).alias("field_name", "keys"),
        )
        .withColumn("nested_key", F.explode("keys"))
        .filter(
            (F.col("field_name") == "prices")
            | F.isnull(normalize_day_key(F.col("nested_key")))
        )
    )
    return unmapped.groupBy("field_name", "nested_key").agg(
        F.count("*").alias("records"),
        F.count_distinct(typed("location_id")).alias("clubs"),
        F.min(DAY_COLUMN).alias("first_date"),
        F.max(DAY_COLUMN).alias("last_date"),
    )


def ingest_health(records: DataFrame) -> DataFrame:
    """Report daily volume, volume change, invalid ids and timestamps, replays and late-arriving records.

    A replay has the same club and scrape timestamp as a record with a lower id. Instead of ranking each pair's
    records, this finds the ingest date of its first record and counts all remaining valid records as replays.
    """
    typed_keys = records.select(
        DAY_COLUMN, "record_id", typed("location_id"), typed("scraped_at")
    )
    has_valid_key = F.isnotnull("location_id") & F.isnotnull("scraped_at")
    lag_days = F.datediff(DAY_COLUMN, local_date("scraped_at"))
    daily_stats = typed_keys.groupBy(DAY_COLUMN).agg(
        F.count("*").alias("records"),
        F.count_if(F.isnull("location_id")).alias("bad_ids"),
        F.count_if(F.isnull("scraped_at")).alias("bad_times"),
        F.count_if(has_valid_key).alias("usable"),
        F.count_if(lag_days > 0).alias("late_records"),
        F.max(lag_days).alias("max_lag_days"),
    )
    first_seen = typed_keys.groupBy("location_id", "scraped_at").agg(
        F.min_by(DAY_COLUMN, "record_id").alias(DAY_COLUMN)
    )
    original_counts = first_seen.groupBy(DAY_COLUMN).agg(
        F.count_if(has_valid_key).alias("originals")
    )
    return daily_stats.join(F.broadcast(original_counts), DAY_COLUMN, "left").select(
        DAY_COLUMN,
        "records",
        (F.col("records") - F.lag("records").over(Window.orderBy(DAY_COLUMN))).alias(
            "volume_change"
        ),
        "bad_ids",
        "bad_times",
        (F.col("usable") - F.coalesce("originals", F.lit(0))).alias("replays"),
        "late_records",
        "max_lag_days",
    )
