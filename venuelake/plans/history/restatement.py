"""Partition club rows by scrape date, so that late-arriving records restate the dates they belong to."""

from datetime import MAXYEAR, MINYEAR

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from venuelake.functions.dates import local_date
from venuelake.operators.days import count_rows_per_day
from venuelake.operators.decoding import with_column_once
from venuelake.operators.joins import union_all
from venuelake.operators.ranking import first_per_key
from venuelake.plans.history.merging import STORED_COLUMNS, merge_days
from venuelake.plans.lake.cleaning import get_latest_records, typed
from venuelake.schemas import DATE, DAY_COLUMN, INTEGER, SILVER_SCHEMAS, struct_of
from venuelake.sources.releases import Release

# Schema of a club row within a scrape date partition.
FILED_ROW = StructType(
    [
        *SILVER_SCHEMAS["clubs"],
        *struct_of(record_id=INTEGER, ingest_date=DATE, first_ingested=DATE),
    ]
)

# Number of club rows that one task can sort in memory.
ROWS_PER_TASK = 200_000

MAX_BROADCAST_KEYS = 1_000_000


def restate_days(records: DataFrame, root: str) -> DataFrame:
    """Upsert each club's latest record into the partition for its local scrape date, and return the full table.

    An ingest day rewrites only the partitions it has records for. Timestamp ties go to the earlier ingest day, so
    a later replay is a no-op. ``first_ingested`` is the earliest ingest day for that club and scrape date.
    """
    dated = with_column_once(records, "scrape_date", local_date(typed("scraped_at")))
    # A sentinel like 9999-12-31T23:59:59Z maps to an out-of-range local date that cannot name a partition directory.
    is_valid_date = F.year("scrape_date").between(MINYEAR, MAXYEAR)
    dated = dated.withColumn("scrape_date", F.when(is_valid_date, F.col("scrape_date")))
    release = Release.current(records.sparkSession, root).declare(clubs=FILED_ROW)
    release = merge_days(
        release,
        dated,
        ["location_id", "scraped_at", "scrape_date"],
        _deduplicate_scrapes,
        _merge_ingest_day,
    )
    return release.read_days("clubs", "scrape_date")


def restatement_summary(restated: DataFrame) -> DataFrame:
    """Summarise each scrape date: club count, clubs added or replaced by late records, and the day it last changed."""
    is_first_late = F.col("first_ingested") > F.col("scrape_date")
    is_current_late = F.col(DAY_COLUMN) > F.col("scrape_date")
    return restated.groupBy("scrape_date").agg(
        F.count("*").alias("clubs"),
        F.count_if(is_first_late).alias("added_clubs"),
        F.count_if(is_current_late & ~is_first_late).alias("replaced_clubs"),
        F.max(DAY_COLUMN).alias("settled_on"),
    )


def _deduplicate_scrapes(dated: DataFrame) -> DataFrame:
    """Return the latest record per club, ingest day and scrape date."""
    num_partitions = _estimate_num_partitions(dated, dated.count())
    latest = get_latest_records(
        dated.filter("scrape_date IS NOT NULL"),
        STORED_COLUMNS,
        [DAY_COLUMN, "scrape_date"],
        tasks=num_partitions,
    )
    return latest.select(
        *STORED_COLUMNS,
        DAY_COLUMN,
        F.col(DAY_COLUMN).alias("first_ingested"),
        "scrape_date",
    )


def _merge_ingest_day(release: Release, arrivals: DataFrame) -> Release:
    """Merge one ingest day into the affected scrape date partitions.

    Most incoming rows go to a new partition and most existing rows are unchanged, so both are passed through. Only
    the few late arrivals and the existing rows with matching keys are deduplicated. If there are too many late keys
    to broadcast, all rows in their partitions are deduplicated in a single shuffle.
    """
    row_counts = count_rows_per_day(arrivals, "scrape_date")
    merge_keys = ["location_id", "scrape_date"]
    affected_days = sorted(row_counts)
    restated_days = [day for day in affected_days if str(day) in release.parts["clubs"]]
    existing = release.read_days("clubs", "scrape_date", restated_days)
    has_partition = F.col("scrape_date").isin(restated_days)
    late_arrivals = arrivals.filter(has_partition)
    late_count = sum(row_counts[day] for day in restated_days)
    passthrough = [arrivals.filter(~has_partition)]
    if late_count <= MAX_BROADCAST_KEYS:
        late_keys = F.broadcast(late_arrivals.select(merge_keys))
        passthrough.append(existing.join(late_keys, merge_keys, "left_anti"))
        candidates = existing.join(late_keys, merge_keys, "left_semi").unionByName(
            late_arrivals
        )
    else:
        candidates = existing.unionByName(late_arrivals).repartition(
            _estimate_num_partitions(existing, existing.count() + late_count),
            *merge_keys,
        )
    candidates = candidates.withColumn(
        "first_ingested", F.min("first_ingested").over(Window.partitionBy(*merge_keys))
    )
    latest = first_per_key(
        candidates, merge_keys, [F.desc("scraped_at"), DAY_COLUMN, F.desc("record_id")]
    )
    return release.replace_days(
        {"clubs": union_all([*passthrough, latest])}, "scrape_date", affected_days
    )


def _estimate_num_partitions(df: DataFrame, num_rows: int) -> int:
    return max(
        df.sparkSession.sparkContext.defaultParallelism, num_rows // ROWS_PER_TASK + 1
    )
