"""Streaming jobs over a directory of input tables. Each processes all available input and returns its stored results."""

import math

from pyspark.sql import DataFrame, SparkSession

from venuelake.plans.lake.silver import clubs_with_child_counts
from venuelake.schemas import DAY_COLUMN, TABLE_SCHEMAS
from venuelake.sources.tables import (
    BYTES_PER_BATCH,
    read_table,
    stream_parquet,
    table_path,
)
from venuelake.sources.topic import MESSAGES_PER_BATCH, FolderTopic
from venuelake.sources.workspace import new_work_path
from venuelake.streaming import alerts, clubs, drain, lineage, replays, silver, traffic

# The lineage report targets at least LINEAGE_BATCHES batches, subject to a minimum batch size of SMALLEST_BATCH.
LINEAGE_BATCHES = 4
SMALLEST_BATCH = 50


def _get_topic(data_dir: str) -> FolderTopic:
    return FolderTopic(table_path(data_dir, "topic_messages"))


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _get_topic(data_dir).stream(spark)


def _read_record_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_parquet(
        spark,
        table_path(data_dir, "bronze_records"),
        TABLE_SCHEMAS["bronze_records"],
        BYTES_PER_BATCH,
    )


def _new_job_paths(spark: SparkSession) -> tuple[str, str, str]:
    """Return new output, quarantine and checkpoint paths for a job."""
    root = new_work_path(spark, "stream")
    return f"{root}/output", f"{root}/quarantine", f"{root}/checkpoint"


def drain_topic_to_bronze(
    spark: SparkSession, data_dir: str, batch_size: int = MESSAGES_PER_BATCH
) -> DataFrame:
    """Drain the topic into daily Bronze partitions and return counts of ingested and quarantined messages."""
    bronze_root, quarantine_root, checkpoint = _new_job_paths(spark)
    drain.drain_folder(
        spark,
        _get_topic(data_dir),
        bronze_root,
        quarantine_root,
        checkpoint,
        batch_size,
    )
    return drain.build_drain_report(spark, bronze_root, quarantine_root)


def message_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's batch number, processing outcome and resulting Silver row count."""
    topic = _get_topic(data_dir)
    batch_size = min(
        max(math.ceil(topic.read(spark).count() / LINEAGE_BATCHES), SMALLEST_BATCH),
        MESSAGES_PER_BATCH,
    )
    lineage_df = lineage.build_message_lineage(
        spark, topic, new_work_path(spark, "lake"), batch_size
    )
    return lineage_df.select(
        "msg_offset",
        "batch_number",
        DAY_COLUMN,
        "outcome",
        "location_id",
        "kept_offset",
        "silver_rows",
    )


def stream_latest_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest record for each club from the Bronze stream."""
    output_root, _, checkpoint = _new_job_paths(spark)
    return clubs.track_clubs(
        _read_record_stream(spark, data_dir), output_root, checkpoint
    )


def stream_city_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain club count, sales availability and average price per city as clubs are updated or change city."""
    output_root, _, checkpoint = _new_job_paths(spark)
    return clubs.track_cities(
        _read_record_stream(spark, data_dir), output_root, checkpoint
    )


def stream_drop_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate club observations replayed by at-least-once delivery."""
    deduplicated = replays.deduplicate_messages(
        _read_message_stream(spark, data_dir), *_new_job_paths(spark)
    )
    return deduplicated.select("location_id", "scraped_at", "msg_offset", "club_name")


def stream_topic_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert topic messages into the six Silver tables and return each club with its child row counts."""
    output_root, quarantine_root, checkpoint = _new_job_paths(spark)
    silver.topic_to_silver(
        _read_message_stream(spark, data_dir), output_root, quarantine_root, checkpoint
    )
    return clubs_with_child_counts(
        silver.read_live_silver(spark, output_root), ["scraped_at", "city_state"]
    )


def stream_ingest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate topic volume, bad messages and distinct clubs over five-minute tumbling windows."""
    output_root, _, checkpoint = _new_job_paths(spark)
    return traffic.track_ingest_windows(
        _read_message_stream(spark, data_dir), output_root, checkpoint
    )


def stream_drain_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize topic traffic using a 30-second inactivity gap."""
    output_root, _, checkpoint = _new_job_paths(spark)
    return traffic.track_sessions(
        _read_message_stream(spark, data_dir), output_root, checkpoint
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for incoming prices that differ from the published price by more than 10%."""
    output_root, _, checkpoint = _new_job_paths(spark)
    published_clubs = read_table(spark, data_dir, "silver_clubs")
    price_alerts = alerts.write_price_alerts(
        _read_message_stream(spark, data_dir), published_clubs, output_root, checkpoint
    )
    return price_alerts.select(
        "msg_offset",
        "location_id",
        "tier",
        "published_price",
        "new_price",
        "price_ratio",
    )
