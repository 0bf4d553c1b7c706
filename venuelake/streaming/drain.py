"""Ingest messages from the topic into Bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelake.concurrency import run_concurrently
from venuelake.functions.dates import (
    file_partition_date,
    date_partition_path,
    local_date,
)
from venuelake.functions.json_text import parse_json
from venuelake.operators.joins import union_all
from venuelake.plans.lake.cleaning import rejection_reason
from venuelake.schemas import DAY_COLUMN, MESSAGE_SCHEMA, TEXT, struct_of
from venuelake.sources.bronze import append_lines, list_bronze_days, read_lines
from venuelake.sources.landing import read_landed
from venuelake.sources.topic import (
    MESSAGE_POSITION_COLUMNS,
    MESSAGES_PER_BATCH,
    FolderTopic,
    decode_messages,
)
from venuelake.sources.workspace import cached
from venuelake.streaming.batches import for_each_batch, quarantine_messages
from venuelake.streaming.ordered import for_each_ordered_batch


def drain_to_bronze(
    messages: DataFrame, bronze_root: str, quarantine_root: str, checkpoint: str
) -> None:
    """Ingest each uncommitted message exactly once, partitioned by the local date on which it was produced.

    Values holding a single JSON object in valid UTF-8 become Bronze lines with their content unchanged, in topic order
    within each batch. All other messages are quarantined. The input stream determines the batch size.
    """

    def write_batch(batch_df: DataFrame, name: str) -> None:
        land_messages(batch_df, bronze_root, quarantine_root, name)

    for_each_batch(decode_messages(messages, fields=()), checkpoint, write_batch)


def drain_folder(
    spark: SparkSession,
    topic: FolderTopic,
    bronze_root: str,
    quarantine_root: str,
    checkpoint: str,
    messages_per_batch: int = MESSAGES_PER_BATCH,
) -> None:
    """Ingest a ``FolderTopic`` like ``drain_to_bronze``, batching by message count in partition and offset order.

    Bronze line order, which breaks timestamp ties, is therefore independent of file layout and batch boundaries.
    """

    def write_batch(messages: DataFrame, name: str, _: int) -> None:
        with cached(decode_messages(messages, fields=())) as decoded_df:
            land_messages(decoded_df, bronze_root, quarantine_root, name)

    for_each_ordered_batch(spark, topic, checkpoint, messages_per_batch, write_batch)


def land_messages(
    decoded: DataFrame, bronze_root: str, quarantine_root: str, name: str
) -> None:
    """Idempotently write a named batch of decoded messages to Bronze and quarantine."""
    lines_df = decoded.filter("is_record").select(
        *MESSAGE_POSITION_COLUMNS,
        local_date("produced_at").alias(DAY_COLUMN),
        F.col("msg_value").cast("string").alias("line_text")
    )
    run_concurrently(
        decoded.sparkSession,
        lambda: append_lines(lines_df, MESSAGE_POSITION_COLUMNS, bronze_root, name),
        lambda: quarantine_messages(
            decoded.select("*", rejection_reason(decoded=True)), quarantine_root, name
        ),
    )


def build_drain_report(
    spark: SparkSession, bronze_root: str, quarantine_root: str
) -> DataFrame:
    """Count ``landed`` lines, ``quarantined`` messages and distinct raw location IDs per date partition ``folder``."""
    raw_location_id = parse_json(F.col("line_text"), struct_of(location_id=TEXT))[
        "location_id"
    ]
    lines_df = read_lines(spark, bronze_root, list_bronze_days(spark, bronze_root))
    landed_df = lines_df.select(
        DAY_COLUMN, F.lit(True).alias("is_line"), raw_location_id.alias("location_id")
    )
    quarantined_df = read_landed(spark, quarantine_root, MESSAGE_SCHEMA).select(
        file_partition_date().alias(DAY_COLUMN), F.lit(False).alias("is_line")
    )
    messages_df = union_all([landed_df, quarantined_df])
    daily_counts_df = messages_df.groupBy(DAY_COLUMN).agg(
        F.count_if("is_line").alias("landed"),
        F.count_if(~F.col("is_line")).alias("quarantined"),
        F.count_distinct("location_id").alias("locations"),
    )
    return daily_counts_df.select(
        date_partition_path(DAY_COLUMN).alias("folder"),
        "landed",
        "quarantined",
        "locations",
    )
