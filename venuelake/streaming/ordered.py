"""Read a folder topic in ordered batches with a bounded message count, regardless of its file layout."""

import json
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelake.functions.nested import struct_with
from venuelake.operators.ranking import number_rows
from venuelake.schemas import MESSAGE_SCHEMA
from venuelake.sources.files import Folder
from venuelake.sources.tables import split_large_partitions, stream_parquet
from venuelake.sources.topic import MESSAGE_POSITION_COLUMNS, FolderTopic
from venuelake.streaming.batches import for_each_batch

BATCH_ENTRY_SCHEMA = """batch_number bigint, batch string, messages bigint,
    first_partition bigint, first_offset bigint, last_partition bigint, last_offset bigint"""

_SORT_COLUMNS = [*MESSAGE_POSITION_COLUMNS, "file"]


def for_each_ordered_batch(
    spark: SparkSession,
    topic: FolderTopic,
    checkpoint: str,
    batch_size: int,
    process_batch: Callable[[DataFrame, str, int], None],
) -> None:
    """Call ``process_batch`` with each batch of uncommitted messages, its ID and its 1-based batch number.

    A stream discovers new files and reads only the message positions (partition and offset). These are split into
    ranges of at most ``batch_size`` messages, the plan is saved, and each range is read from its source files.
    A batch is committed once ``process_batch`` returns. On restart, only the uncommitted batch is retried, with the
    same messages and ID, even if ``batch_size`` has changed.
    """
    checkpoint_dir = Folder(spark, checkpoint)

    def process_backlog(positions: DataFrame, backlog_id: str) -> None:
        if not checkpoint_dir.exists(f"cuts/{backlog_id}.json"):
            checkpoint_dir.create_text(
                f"cuts/{backlog_id}.json",
                json.dumps(_plan_batches(positions, batch_size)),
            )
        batch_ranges = json.loads(checkpoint_dir.read_text(f"cuts/{backlog_id}.json"))
        last_commit_path = checkpoint_dir.last("batches/*.json")
        commit = (
            json.loads(checkpoint_dir.read_text(last_commit_path))
            if last_commit_path
            else {"batch_number": 0, "batch": ""}
        )
        for index, batch_range in enumerate(batch_ranges):
            if (batch_id := f"{backlog_id}-{index:08d}") > commit["batch"]:
                commit = {
                    "batch_number": commit["batch_number"] + 1,
                    "batch": batch_id,
                    "messages": batch_range["messages"],
                }
                for bound in ("first", "last"):
                    commit[f"{bound}_partition"], commit[f"{bound}_offset"], _ = (
                        batch_range[bound]
                    )
                process_batch(
                    _read_batch(
                        spark, batch_range, batch_ranges[index - 1] if index else None
                    ),
                    batch_id,
                    commit["batch_number"],
                )
                checkpoint_dir.create_text(
                    f"batches/{commit['batch_number']:012d}.json", json.dumps(commit)
                )

    message_stream = _with_source_file(
        stream_parquet(spark, topic.path, MESSAGE_SCHEMA, bytes_per_batch=None)
    )
    for_each_batch(message_stream.select(_SORT_COLUMNS), checkpoint, process_backlog)


def read_committed_batches(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return each committed batch's number, ID, message count, and first and last partition and offset."""
    checkpoint_dir = Folder(spark, checkpoint)
    return spark.read.schema(BATCH_ENTRY_SCHEMA).json(
        [checkpoint_dir.path("batches")] if checkpoint_dir.exists("batches") else []
    )


def _with_source_file(messages: DataFrame) -> DataFrame:
    return messages.withColumn("file", F.col("_metadata.file_path")).fillna(
        {"msg_partition": 0}
    )


def _plan_batches(positions: DataFrame, batch_size: int) -> list[dict]:
    """Split message positions into one range per batch. Skip the sort if the backlog fits in a single batch."""

    def collect_ranges(batched_positions: DataFrame) -> list[dict]:
        batches = batched_positions.groupBy("batch").agg(
            F.count("*").alias("messages"),
            F.min(F.struct(*_SORT_COLUMNS)).alias("first"),
            F.max(F.struct(*_SORT_COLUMNS)).alias("last"),
            F.array(F.min("msg_offset"), F.max("msg_offset")).alias("offsets"),
            F.collect_set("file").alias("files"),
        )
        return [batch.asDict() for batch in sorted(batches.collect())]

    single_batch_plan = collect_ranges(positions.withColumn("batch", F.lit(0)))
    if all(batch["messages"] <= batch_size for batch in single_batch_plan):
        return single_batch_plan
    return collect_ranges(
        number_rows(positions, _SORT_COLUMNS, "position").withColumn(
            "batch", F.expr(f"position div {batch_size}")
        )
    )


def _read_batch(
    spark: SparkSession, batch_range: dict, previous_range: dict | None
) -> DataFrame:
    def at_or_before_end(position_range: dict) -> Column:
        return F.struct(*_SORT_COLUMNS) <= struct_with(
            **dict(zip(_SORT_COLUMNS, position_range["last"]))
        )

    messages = _with_source_file(
        spark.read.schema(MESSAGE_SCHEMA).parquet(*map(unquote, batch_range["files"]))
    )
    # Unlike the struct comparison, the offset range filter is pushed down to the scan.
    messages = messages.filter(
        F.col("msg_offset").between(*batch_range["offsets"])
        & at_or_before_end(batch_range)
    )
    messages = (
        messages.filter(~at_or_before_end(previous_range))
        if previous_range
        else messages
    ).drop("file")
    return split_large_partitions(messages, "msg_value", MESSAGE_POSITION_COLUMNS)
