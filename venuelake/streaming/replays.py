"""Deduplicate club observations, regardless of how often or how late the topic redelivers them."""

from pyspark.sql import DataFrame

from venuelake.functions.dates import local_date
from venuelake.operators.ranking import first_per_key
from venuelake.plans.lake.cleaning import rejection_reason, typed
from venuelake.schemas import MESSAGE_SCHEMA
from venuelake.sources.landing import read_landed
from venuelake.sources.topic import MESSAGE_POSITION_COLUMNS, decode_messages
from venuelake.streaming.batches import (
    append_by_day,
    for_each_batch,
    quarantine_messages,
    add_first_seen_rows,
)

OBSERVATION = ["location_id", "scraped_at"]


def deduplicate_messages(
    messages: DataFrame, output_root: str, quarantine_root: str, checkpoint: str
) -> DataFrame:
    """Append the first message for each club and scrape timestamp, and return the full output.

    The output retains the original payload and is partitioned by the local date of ``produced_at``, so
    an untrusted timestamp in the payload never determines a partition path.
    """
    fields = [*OBSERVATION, "club_name"]
    reason = rejection_reason(*OBSERVATION, decoded=True)
    decoded = decode_messages(messages, fields).select(
        *MESSAGE_SCHEMA.names, *map(typed, fields), reason
    )

    def append_batch(batch: DataFrame, batch_id: str) -> None:
        valid_messages = batch.filter("reason IS NULL AND NOT is_first").drop(
            "reason", "is_first"
        )
        deduplicated = first_per_key(
            valid_messages, OBSERVATION, MESSAGE_POSITION_COLUMNS
        ).join(batch.filter("is_first"), OBSERVATION, "semi")
        append_by_day(
            deduplicated.withColumn("day", local_date("produced_at")),
            output_root,
            batch_id,
        )
        quarantine_messages(batch, quarantine_root, batch_id)

    for_each_batch(
        add_first_seen_rows(decoded, OBSERVATION), checkpoint, append_batch, "update"
    )
    return read_landed(
        messages.sparkSession, output_root, decoded.drop("reason").schema
    )
