"""Track every message from the topic to Silver, so each Silver row can be traced to its Bronze line and message."""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelake.functions.aggregates import total
from venuelake.functions.dates import file_partition_date, local_date
from venuelake.functions.json_text import replace_line_breaks
from venuelake.operators.checks import require_passed
from venuelake.operators.joins import skew_aware_join, union_all
from venuelake.operators.ranking import latest_per_key, number_rows
from venuelake.plans.lake.cleaning import typed
from venuelake.plans.lake.silver_job import build_silver, read_days
from venuelake.schemas import (
    DATE,
    DAY_COLUMN,
    FLAG,
    INSTANT,
    INTEGER,
    MESSAGE_SCHEMA,
    TEXT,
    struct_of,
)
from venuelake.sources.bronze import add_line_numbers, read_lines
from venuelake.sources.files import Folder
from venuelake.sources.landing import read_landed
from venuelake.sources.releases import Release
from venuelake.sources.tables import create_small_dataframe
from venuelake.sources.topic import (
    MESSAGE_POSITION_COLUMNS,
    MESSAGES_PER_BATCH,
    FolderTopic,
    decode_messages,
)
from venuelake.sources.workspace import cached, delete_checkpoints, materialize
from venuelake.streaming.batches import append_by_day
from venuelake.streaming.drain import land_messages
from venuelake.streaming.ordered import for_each_ordered_batch

_MESSAGE = {"batch_number": INTEGER, "msg_partition": INTEGER, "msg_offset": INTEGER}

# Audit record written for each message at ingestion, since messages may expire from the topic before Silver is built.
RECEIPT = struct_of(
    **_MESSAGE,
    ingest_date=DATE,
    is_record=FLAG,
    location_id=INTEGER,
    scraped_at=INSTANT,
    hash=INTEGER,
)

LINEAGE = struct_of(
    **_MESSAGE,
    outcome=TEXT,
    location_id=INTEGER,
    kept_partition=INTEGER,
    kept_offset=INTEGER,
    file_name=TEXT,
    line_number=INTEGER,
    silver_rows=INTEGER,
)

_CLUB_DAY = [DAY_COLUMN, "location_id"]


def build_message_lineage(
    spark: SparkSession,
    topic: FolderTopic,
    lake_root: str,
    messages_per_batch: int = MESSAGES_PER_BATCH,
) -> DataFrame:
    """Ingest the topic into the lake, rebuild Silver for days with new messages, and return the full lineage table.

    A message's ``outcome`` is ``bad_message``, ``bad_id``, ``superseded`` or ``kept``. Each Silver row comes from the
    kept message with the same ``ingest_date`` and ``location_id``, stored at ``line_number`` of Bronze ``file_name``.
    Raises ``CheckFailed`` without publishing the lineage if it does not reconcile with Bronze, quarantine and Silver.
    """
    lake = Folder(spark, lake_root)

    def write_batch(messages: DataFrame, name: str, batch_number: int) -> None:
        with cached(
            decode_messages(messages, ["location_id", "scraped_at"])
        ) as decoded_df:
            # Write audit records first to populate the cache, or both concurrent landing jobs would decode the batch.
            append_by_day(
                _build_audit_records(decoded_df, batch_number),
                lake.path("receipts"),
                name,
            )
            land_messages(
                decoded_df, lake.path("bronze"), lake.path("quarantine/messages"), name
            )

    for_each_ordered_batch(
        spark, topic, lake.path("checkpoint"), messages_per_batch, write_batch
    )
    release = Release.current(spark, lake.path("lineage")).declare(lineage=LINEAGE)
    is_unprocessed = F.col("batch_number") > release.notes.get("batch_number", 0)
    unprocessed_df = read_landed(spark, lake.path("receipts"), RECEIPT).filter(
        is_unprocessed
    )
    if last_batch_by_day := dict(
        unprocessed_df.groupBy(DAY_COLUMN).agg(F.max("batch_number")).collect()
    ):
        days = sorted(last_batch_by_day)
        silver = build_silver(spark, lake.path("bronze"), lake.path("silver"), days)
        draft = _write_lineage(release, lake, silver, days)
        require_passed(
            draft.read_days("reconciliation", DAY_COLUMN, days),
            "The reconciliation of the lineage",
        )
        release = draft.publish(batch_number=max(last_batch_by_day.values()))
    return release.read_days("lineage", DAY_COLUMN)


def _build_audit_records(decoded: DataFrame, batch_number: int) -> DataFrame:
    audit_columns = {
        "batch_number": F.lit(batch_number).cast("bigint"),
        "hash": F.xxhash64(replace_line_breaks(F.col("msg_value").cast("string"))),
        **dict.fromkeys((DAY_COLUMN, "day"), local_date("produced_at")),
    }
    return decoded.withColumns(audit_columns).select(*map(typed, RECEIPT.names), "day")


def _write_lineage(
    release: Release, lake: Folder, silver: Release, days: Sequence[date]
) -> Release:
    """Return a draft with the lineage and reconciliation for ``days``. Bronze and Silver are read once for both."""
    spark = release.spark
    # Replace each line with its hash so that line numbering does not rescan the full text.
    hashed_df = materialize(
        read_lines(spark, lake.path("bronze"), days).withColumn(
            "line_text", F.xxhash64("line_text")
        )
    )
    lines_df, line_counts = add_line_numbers(hashed_df)
    line_offsets_df = _build_daily_line_offsets(spark, line_counts)
    lines_df = lines_df.join(F.broadcast(line_offsets_df), DAY_COLUMN).selectExpr(
        DAY_COLUMN,
        "file_name",
        "line_number",
        "line_text AS hash",
        "lines_before + day_line - 1 AS position",
    )
    silver_counts_df = materialize(_count_silver_rows(silver, days))

    lineage_df = _join_lineage(
        read_landed(spark, lake.path("receipts"), RECEIPT, days),
        lines_df,
        silver_counts_df,
    )
    draft = release.replace_days(
        {"lineage": lineage_df.hint("rebalance", DAY_COLUMN)}, DAY_COLUMN, days
    )
    reconciliation_df = _reconcile_counts(
        draft.read_days("lineage", DAY_COLUMN, days),
        lake,
        silver,
        days,
        line_offsets_df,
        silver_counts_df,
    )
    draft = draft.replace_days({"reconciliation": reconciliation_df}, DAY_COLUMN, days)
    delete_checkpoints(hashed_df, silver_counts_df)
    return draft


def _build_daily_line_offsets(
    spark: SparkSession, line_counts: Mapping[date, int]
) -> DataFrame:
    """Return each Bronze day's line count (``lines``) and the cumulative count for earlier days (``lines_before``)."""
    days = sorted(line_counts)
    counts = [line_counts[day] for day in days]
    offset_rows = list(zip(days, counts, accumulate(counts, initial=0)))
    return create_small_dataframe(
        spark, offset_rows, f"{DAY_COLUMN} date, lines bigint, lines_before bigint"
    )


def _count_silver_rows(silver: Release, days: Sequence[date]) -> DataFrame:
    """Count rows per club and day in the clubs dataset (``clubs``) and across all six datasets (``silver_rows``)."""
    datasets = read_days(silver, days)
    keys_df = union_all(
        df.select(*_CLUB_DAY, F.lit(name == "clubs").alias("is_club"))
        for name, df in datasets.items()
    )
    return keys_df.groupBy(*_CLUB_DAY).agg(
        F.count_if("is_club").alias("clubs"), F.count("*").alias("silver_rows")
    )


def _join_lineage(
    audit_df: DataFrame, lines: DataFrame, silver_counts_df: DataFrame
) -> DataFrame:
    """Build the lineage, joining messages to Bronze lines by position since each day is written in message order."""
    landed_df = number_rows(
        audit_df.filter("is_record"), [DAY_COLUMN, *_MESSAGE], "position"
    )
    landed_df = landed_df.join(lines, ["position", DAY_COLUMN, "hash"], "left")

    latest_df = latest_per_key(
        audit_df.filter("location_id IS NOT NULL"), _CLUB_DAY, ["scraped_at", *_MESSAGE]
    )
    latest_df = latest_df.select(*_CLUB_DAY, F.struct(*_MESSAGE).alias("kept"))
    latest_df = latest_df.join(silver_counts_df, _CLUB_DAY, "left")
    is_latest = F.struct(*_MESSAGE) == F.col("kept")
    outcome = (
        F.when(~F.col("is_record"), "bad_message")
        .when(F.isnull("location_id"), "bad_id")
        .when(is_latest, "kept")
    )
    derived_columns = {
        "outcome": outcome.otherwise("superseded"),
        **{
            name.replace("msg", "kept"): F.col("kept")[name]
            for name in MESSAGE_POSITION_COLUMNS
        },
        "silver_rows": F.zeroifnull(F.when(is_latest, F.col("silver_rows"))),
    }
    messages_df = union_all(
        [
            skew_aware_join(landed_df, latest_df, _CLUB_DAY, "left"),
            audit_df.filter("NOT is_record"),
        ]
    )
    return messages_df.withColumns(derived_columns).select(DAY_COLUMN, *LINEAGE.names)


def _reconcile_counts(
    lineage: DataFrame,
    lake: Folder,
    silver: Release,
    days: Sequence[date],
    line_offsets_df: DataFrame,
    silver_counts_df: DataFrame,
) -> DataFrame:
    """Compare the lineage count (``traced``) with the actual count (``stored``) for each day and ``measure``."""
    spark, outcome = silver.spark, F.col("outcome")
    quarantined_df = read_landed(
        spark, lake.path("quarantine/messages"), MESSAGE_SCHEMA, days
    ).select(file_partition_date().alias(DAY_COLUMN))
    measures = {
        "landed_messages": outcome != "bad_message",
        "matched_lines": F.isnotnull("line_number"),
        "quarantined_messages": outcome == "bad_message",
        "quarantined_lines": outcome == "bad_id",
        "clubs": outcome == "kept",
        "silver_rows": F.col("silver_rows"),
    }
    stored_counts = [
        _unpivot_measures(
            line_offsets_df,
            "stored",
            landed_messages=F.col("lines"),
            matched_lines=F.col("lines"),
        ),
        _unpivot_measures(quarantined_df, "stored", quarantined_messages=F.lit(1)),
        _unpivot_measures(
            silver.read_days("quarantine", DAY_COLUMN, days),
            "stored",
            quarantined_lines=F.lit(1),
        ),
        _unpivot_measures(
            silver_counts_df,
            "stored",
            clubs=F.col("clubs"),
            silver_rows=F.col("silver_rows"),
        ),
    ]
    counts = union_all(
        [_unpivot_measures(lineage, "traced", **measures), *stored_counts]
    ).groupBy(DAY_COLUMN, "measure")
    counts = counts.agg(
        total("traced").alias("traced"), total("stored").alias("stored")
    )
    return counts.withColumn("passed", F.col("traced") == F.col("stored"))


def _unpivot_measures(df: DataFrame, name: str, **measures: Column) -> DataFrame:
    """Unpivot ``measures`` into rows of day, ``measure`` and value, with the value in the column ``name``."""
    measure_map = F.map_from_arrays(
        F.lit(list(measures)),
        F.array(*(column.cast("bigint") for column in measures.values())),
    )
    return df.select(DAY_COLUMN, F.explode(measure_map).alias("measure", name))
