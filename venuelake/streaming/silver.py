"""Incrementally update the six Silver tables directly from the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelake.operators.joins import filter_newer_rows
from venuelake.plans.lake.cleaning import get_latest_records, rejection_reason
from venuelake.plans.lake.silver import RECORD_COLUMNS, build_datasets
from venuelake.schemas import INSTANT, INTEGER, SILVER_SCHEMAS, struct_of
from venuelake.sources.releases import Release
from venuelake.sources.tables import Datasets
from venuelake.sources.topic import MESSAGE_POSITION_COLUMNS, decode_messages
from venuelake.sources.upserts import CLUB_KEYED_TABLES
from venuelake.sources.workspace import scratch_folder, store
from venuelake.streaming.batches import for_each_batch, quarantine_messages

# Schema of the table that tracks the source message for each club's rows.
VERSIONS = struct_of(
    location_id=INTEGER, scraped_at=INSTANT, msg_partition=INTEGER, msg_offset=INTEGER
)


def upsert_records(spark: SparkSession, records: DataFrame, root: str) -> None:
    """Atomically replace a club's rows in all six tables when a decoded message is newer than the stored version."""
    release = Release.current(spark, root).declare(versions=VERSIONS)
    latest_records = get_latest_records(
        records, RECORD_COLUMNS, place=MESSAGE_POSITION_COLUMNS
    )
    updates = filter_newer_rows(
        latest_records,
        CLUB_KEYED_TABLES.read(release, "versions"),
        "location_id",
        VERSIONS.names[1:],
    )
    with scratch_folder(spark) as scratch_dir:
        updates = store(updates, scratch_dir)
        if not updates.isEmpty():
            tables = build_datasets(updates) | {
                "versions": updates.select(*VERSIONS.names)
            }
            CLUB_KEYED_TABLES.upsert(release, updates, tables).publish()


def topic_to_silver(
    messages: DataFrame, root: str, quarantine_root: str, checkpoint: str
) -> None:
    """Upsert each micro-batch into the tables under ``root`` and quarantine invalid messages."""
    decoded = decode_messages(messages).select(
        "*", rejection_reason("location_id", decoded=True)
    )
    # Only quarantined messages need the raw payload.
    decoded = decoded.withColumn(
        "msg_value", F.when(F.isnotnull("reason"), F.col("msg_value"))
    )

    def process_batch(batch: DataFrame, batch_id: str) -> None:
        quarantine_messages(batch, quarantine_root, batch_id)
        upsert_records(messages.sparkSession, batch, root)

    for_each_batch(decoded, checkpoint, process_batch)


def read_live_silver(spark: SparkSession, root: str) -> Datasets:
    """Read the six Silver tables as of the last applied batch."""
    release = Release.current(spark, root).declare(**SILVER_SCHEMAS)
    return {
        dataset: CLUB_KEYED_TABLES.read(release, dataset) for dataset in SILVER_SCHEMAS
    }
