"""Monitor topic traffic by tumbling window and by session. No watermark is set, so late messages are never dropped."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from venuelake.functions.aggregates import total
from venuelake.plans.lake.cleaning import typed
from venuelake.sources.releases import Release
from venuelake.sources.topic import decode_messages
from venuelake.sources.upserts import KeyedTables
from venuelake.streaming.batches import for_each_batch, add_first_seen_rows

PERIOD_SECONDS = 300

# Inactivity gap after which a drain session ends.
IDLE_SECONDS = 30

BY_PERIOD = KeyedTables(["window_start"])
BY_SLOT = KeyedTables(["slot"])


def track_ingest_windows(messages: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Maintain and return the volume, bad message count and exact distinct club count per five-minute window.

    A club is counted on its first occurrence in a window. Each batch upserts only the windows it changes.
    """
    message_metrics = decode_messages(messages, ["location_id"]).select(
        _slot_start("produced_at", PERIOD_SECONDS).alias("window_start"),
        typed("location_id"),
        F.lit(1).alias("messages"),
        F.length("msg_value").alias("message_bytes"),
        (~F.col("is_record")).cast("int").alias("bad_messages"),
    )
    grouped_by_window = add_first_seen_rows(
        message_metrics, ["window_start", "location_id"]
    ).groupBy("window_start")
    sums = (
        total(metric).alias(metric)
        for metric in ("messages", "message_bytes", "bad_messages")
    )
    updates = grouped_by_window.agg(*sums, F.count_if("is_first").alias("clubs"))
    return _upsert_stream(updates, BY_PERIOD, "periods", root, checkpoint)


def track_sessions(messages: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Maintain the ``slots`` table and return the sessions derived from it.

    The state is one row per non-empty time slot. A late message updates its slot, which may merge two sessions.
    """
    return sessionize_slots(
        _upsert_stream(
            aggregate_traffic_slots(messages), BY_SLOT, "slots", root, checkpoint
        )
    )


def _upsert_stream(
    updates: DataFrame,
    keyed_tables: KeyedTables,
    table: str,
    root: str,
    checkpoint: str,
) -> DataFrame:
    spark = updates.sparkSession

    def upsert_batch(batch: DataFrame, _: str) -> None:
        keyed_tables.upsert(
            Release.current(spark, root), batch, {table: batch}
        ).publish()

    for_each_batch(updates, checkpoint, upsert_batch, "update")
    return keyed_tables.read(
        Release.current(spark, root).declare(**{table: updates.schema}), table
    )


def aggregate_traffic_slots(
    messages: DataFrame, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Aggregate messages by ``slot``. Each slot is as long as the inactivity gap, so it never spans two sessions."""
    return messages.groupBy(_slot_start("produced_at", idle_seconds).alias("slot")).agg(
        F.min("produced_at").alias("session_start"),
        F.max("produced_at").alias("session_end"),
        F.count("*").alias("messages"),
        total(F.length("msg_value")).alias("message_bytes"),
        F.min("msg_offset").alias("min_offset"),
        F.max("msg_offset").alias("max_offset"),
    )


def sessionize_slots(slots: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Merge slots from ``aggregate_traffic_slots`` into sessions when they are less than ``idle_seconds`` apart.

    The topic has no natural partition key, so slots are partitioned by day (a few thousand each). A summary with
    one row per day links sessions across midnight. Each session is identified by its start time, ``opened``.
    """
    intraday_window = Window.partitionBy("day").orderBy("session_start")
    cross_day_window = Window.orderBy("day")
    start = F.col("session_start")

    def is_new_session(window: WindowSpec) -> Column:
        return (
            F.timestamp_add(
                "SECOND", F.lit(idle_seconds), F.lag("session_end").over(window)
            )
            <= start
        )

    slots = (
        slots.withColumn("day", F.to_date(start))
        .withColumn("opens", F.when(is_new_session(intraday_window), start))
        .withColumn("opened", F.max("opens").over(intraday_window))
    )
    daily_summary = slots.groupBy("day").agg(
        *_session_aggregates(), F.max("opened").alias("opened")
    )
    daily_summary = daily_summary.withColumn(
        "opens",
        F.when(F.coalesce(is_new_session(cross_day_window), F.lit(True)), start),
    )
    previous_session_start = F.max(F.greatest("opens", "opened")).over(
        cross_day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    first_sessions = F.broadcast(
        daily_summary.select(
            "day", F.coalesce("opens", previous_session_start).alias("first_of_day")
        )
    )
    sessionized = slots.join(first_sessions, "day").withColumn(
        "opened", F.coalesce("opened", "first_of_day")
    )
    return sessionized.groupBy("opened").agg(*_session_aggregates()).drop("opened")


def _session_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll up slots into session or daily totals."""
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("messages").alias("messages"),
        F.sum("message_bytes").alias("message_bytes"),
        F.min("min_offset").alias("min_offset"),
        F.max("max_offset").alias("max_offset"),
    ]


def _slot_start(timestamp_col: str, seconds: int) -> Column:
    """Round a timestamp down to the start of its slot, with slots aligned to midnight UTC each day."""
    midnight = F.to_date(timestamp_col).cast("timestamp_ntz")
    elapsed = F.timestamp_diff("SECOND", midnight, timestamp_col)
    return F.timestamp_add("SECOND", elapsed - elapsed % seconds, midnight)
