"""Shared streaming helpers for micro-batch processing and stateful tracking of first-seen keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelake.functions.dates import local_date
from venuelake.operators.joins import union_all
from venuelake.schemas import MESSAGE_SCHEMA
from venuelake.sources.landing import land_batch
from venuelake.sources.workspace import cached, scratch_folder


def for_each_batch(
    stream_df: DataFrame,
    checkpoint: str,
    batch_handler: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> None:
    """Call ``batch_handler`` with each micro-batch and its name until all currently available input is processed.

    Spark commits a batch only after ``batch_handler`` returns, and replays an uncommitted batch with the same rows.
    Batch names are stable across replays, sort in batch order and differ between checkpoints.

    Stateful streams run in ``update`` mode. Spark disables adaptive query execution for their batches, so they are
    staged as Parquet and read back in the caller's session, where skew handling still applies.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"{batch_id:012d}-{spark.sparkContext.getLocalProperty('sql.streaming.queryId')[:8]}"
        if output_mode == "append":
            with cached(batch_df):
                batch_handler(batch_df, batch_name)
        else:
            with scratch_folder(spark) as scratch_path:
                batch_df.write.parquet(scratch_path)
                batch_handler(
                    spark.read.schema(batch_df.schema).parquet(scratch_path), batch_name
                )

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    writer.foreachBatch(process_batch).trigger(
        availableNow=True
    ).start().awaitTermination()


def append_by_day(df: DataFrame, root: str, batch_name: str) -> None:
    """Append rows partitioned by ``day``, rebalancing to avoid small files and split oversized partitions."""
    land_batch(df.hint("rebalance", "day"), "day", root, batch_name)


def add_first_seen_rows(stream_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Add a marker row of ``key_columns`` and ``is_first`` when a key first appears, skipping keys containing nulls.

    Keys are kept in the state store, so they never expire and each batch looks up only its own keys.
    """
    first_seen_df = (
        stream_df.select(*key_columns)
        .dropna()
        .dropDuplicates()
        .withColumn("is_first", F.lit(True))
    )
    return union_all([stream_df.withColumn("is_first", F.lit(False)), first_seen_df])


def quarantine_messages(messages: DataFrame, root: str, batch_name: str) -> None:
    """Write messages that have a rejection ``reason``, with their position and raw bytes, partitioned by local date."""
    rejected_df = messages.filter("reason IS NOT NULL")
    append_by_day(
        rejected_df.select(
            *MESSAGE_SCHEMA.names, "reason", local_date("produced_at").alias("day")
        ),
        root,
        batch_name,
    )
