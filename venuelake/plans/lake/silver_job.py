"""Silver job: transform daily Bronze lines into six validated, published datasets."""

from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from venuelake.functions.aggregates import total
from venuelake.functions.dates import day_folder
from venuelake.operators.checks import CheckFailed
from venuelake.operators.decoding import decode_records
from venuelake.plans.lake import silver
from venuelake.plans.lake.cleaning import rejection_reason, typed, get_typed_records
from venuelake.schemas import (
    DAY_COLUMN,
    INTEGER,
    RAW_FIELDS,
    SILVER_SCHEMAS,
    TEXT,
    struct_of,
)
from venuelake.sources.bronze import read_lines
from venuelake.sources.files import Folder
from venuelake.sources.releases import DAYS_PER_PASS, Release
from venuelake.sources.tables import Datasets
from venuelake.sources.workspace import scratch_folder, store

# Minimum staged bytes per task and day. Limits small files, as each task writes one file per day and dataset.
MIN_FILE_BYTES = 1 << 20

KEY_REPORT = struct_of(dataset=TEXT, row_count=INTEGER)


def read_bronze(
    spark: SparkSession, bronze_root: str, run_date: date
) -> tuple[DataFrame, DataFrame]:
    """Read one Bronze day and return its parsed records (all raw fields) and its malformed lines (raw text)."""
    decoded_df = decode_records(
        read_lines(spark, bronze_root, [run_date]), F.col("line_text")
    )
    records_df = decoded_df.filter("is_record").select(DAY_COLUMN, *RAW_FIELDS)
    malformed_df = decoded_df.filter("NOT is_record").select(
        DAY_COLUMN, "line_place.file_path", "line_text"
    )
    return records_df, malformed_df


def build_silver(
    spark: SparkSession, bronze_root: str, silver_root: str, run_dates: Sequence[date]
) -> Release:
    """Atomically overwrite the ``run_dates`` partitions of all Silver datasets, leaving other days unchanged.

    In addition to the six datasets, each day gets a ``quarantine`` of rejected lines, a ``profile`` (counts of lines,
    rejected lines, distinct ids, and nulls per field in the retained records) and a ``key_report``.
    Bronze is read, parsed and shuffled once: the deduplicated records are staged as Parquet, so each output reads
    only the columns it needs. Raises ``CheckFailed`` without publishing unless each dataset has exactly one row per
    key in the records.
    """
    draft = Release(spark, str(silver_root)).declare(
        **SILVER_SCHEMAS, key_report=KEY_REPORT
    )
    for days in batched(run_dates, DAYS_PER_PASS):
        with scratch_folder(spark) as staging_dir:
            staged_df = store(
                _get_latest_and_rejected(read_lines(spark, bronze_root, days)),
                staging_dir,
            )
            num_partitions = (
                Folder(spark, staging_dir).size() // (MIN_FILE_BYTES * len(days)) + 1
            )
            draft = _write_and_validate(draft, staged_df.coalesce(num_partitions), days)
    return draft.publish_parts()


def read_days(release: Release, days: Sequence[date] | None = None) -> Datasets:
    """Read the six datasets of a Silver release, including the ``ingest_date`` column."""
    return {
        dataset: release.read_days(dataset, DAY_COLUMN, days)
        for dataset in SILVER_SCHEMAS
    }


def day_paths(spark: SparkSession, silver_root: str, run_date: date) -> dict[str, str]:
    """Return each dataset's published partition path for a day, defaulting to ``<dataset>/year=/month=/day=``."""
    release = Release.current(spark, silver_root)
    if str(run_date) in release.parts.get("clubs", ()):
        return {
            dataset: release.path(dataset, str(run_date)) for dataset in SILVER_SCHEMAS
        }
    return {
        dataset: f"{release.root}/{dataset}/{day_folder(run_date)}"
        for dataset in SILVER_SCHEMAS
    }


def _write_and_validate(
    draft: Release, staged_df: DataFrame, days: Sequence[date]
) -> Release:
    latest_df = get_typed_records(staged_df, [DAY_COLUMN, *silver.RECORD_COLUMNS])
    datasets = silver.build_datasets(latest_df, [DAY_COLUMN])
    observations = {dataset: Observation() for dataset in SILVER_SCHEMAS}
    outputs = {
        "key_report": _build_key_report(latest_df),
        "profile": _profile(staged_df),
        **{
            name: df.observe(observations[name], F.count("*").alias("rows"))
            for name, df in datasets.items()
        },
        "quarantine": staged_df.filter("reason IS NOT NULL").select(
            DAY_COLUMN, "reason", "file_path", "line_text"
        ),
    }
    draft = draft.replace_days(outputs, DAY_COLUMN, days)
    report = draft.read("key_report", map(str, days)).collect()
    for dataset, observation in observations.items():
        row_count = observation.get["rows"]
        key_count = sum(row.row_count for row in report if row.dataset == dataset)
        if row_count != key_count:
            raise CheckFailed(
                f"The Silver key check failed: {dataset} has {row_count} rows for {key_count} keys"
            )
    return draft


def _build_key_report(latest_df: DataFrame) -> DataFrame:
    """Count distinct keys per day and dataset. Keys are counted within each record, so only club rows are shuffled."""
    key_counts = {"clubs": F.lit(1), **silver.child_key_counts()}
    per_club_df = latest_df.groupBy(DAY_COLUMN, "location_id").agg(
        *(F.max(count).alias(name) for name, count in key_counts.items())
    )
    per_day_df = per_club_df.groupBy(DAY_COLUMN).agg(
        *(total(name).alias(name) for name in key_counts)
    )
    return per_day_df.unpivot(DAY_COLUMN, list(key_counts), *KEY_REPORT.names)


def _get_latest_and_rejected(lines: DataFrame) -> DataFrame:
    """Return the latest raw record per club and day with its ``lines`` count, plus every rejected line."""
    decoded_df = decode_records(lines, F.col("line_text")).withColumn(
        "club", typed("location_id")
    )
    is_rejected = F.isnull("club")
    rejected_text = F.when(is_rejected, F.col("line_text")).alias("line_text")
    keyed_df = decoded_df.select(
        DAY_COLUMN,
        "club",
        # Give each rejected line its own grouping key, so all survive deduplication without creating a hot key.
        F.when(is_rejected, F.col("line_place")).alias("rejected_at"),
        F.struct(typed("scraped_at"), "line_place").alias("recency"),
        F.struct(
            *RAW_FIELDS, rejection_reason("location_id", decoded=True), rejected_text
        ).alias("line"),
    )
    deduplicated_df = keyed_df.groupBy(DAY_COLUMN, "club", "rejected_at").agg(
        F.max_by("line", "recency").alias("line"), F.count("*").alias("lines")
    )
    return deduplicated_df.select(
        DAY_COLUMN, "line.*", "rejected_at.file_path", "lines"
    )


def _profile(staged_df: DataFrame) -> DataFrame:
    null_counts = F.array(
        *(
            F.expr(f"count_if(reason IS NULL AND {field} IS NULL)")
            for field in RAW_FIELDS
        )
    )
    per_day_df = staged_df.groupBy(DAY_COLUMN).agg(
        F.sum("lines").alias("lines"),
        F.count("reason").alias("rejected_lines"),
        F.count_if(F.isnull("reason")).alias("distinct_ids"),
        F.map_from_arrays(F.lit(list(RAW_FIELDS)), null_counts).alias("by_field"),
    )
    return per_day_df.select(
        "*", F.explode("by_field").alias("field_name", "nulls")
    ).drop("by_field")
