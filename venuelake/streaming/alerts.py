"""Alert on incoming prices that deviate from published prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelake.functions.dates import local_date
from venuelake.functions.nested import struct_with
from venuelake.functions.scalars import finite_positive
from venuelake.plans.lake.cleaning import get_typed_records
from venuelake.schemas import PRICE_COLUMNS, PRICE_TIERS
from venuelake.sources.landing import read_landed
from venuelake.sources.topic import MESSAGE_POSITION_COLUMNS, decode_messages
from venuelake.sources.workspace import scratch_folder, store
from venuelake.streaming.batches import append_by_day, for_each_batch

# Alert when the absolute difference exceeds the published price divided by this value.
TOLERANCE_PARTS = 10


def write_price_alerts(
    messages: DataFrame, clubs: DataFrame, output_root: str, checkpoint: str
) -> DataFrame:
    """Append each micro-batch's price alerts exactly once, and return all alerts written so far.

    Published prices are computed once and reused across batches. The stream is stateless.
    """
    spark = messages.sparkSession
    incoming_df = extract_incoming_prices(messages)
    with scratch_folder(spark) as scratch_path:
        published_df = store(get_published_prices(clubs), scratch_path)

        def append_alerts(batch_df: DataFrame, batch_name: str) -> None:
            append_by_day(
                detect_price_deviations(batch_df, published_df), output_root, batch_name
            )

        for_each_batch(incoming_df, checkpoint, append_alerts)
        return read_landed(
            spark,
            output_root,
            detect_price_deviations(incoming_df, published_df).drop("day").schema,
        )


def get_published_prices(clubs: DataFrame) -> DataFrame:
    """Return one row per club with its maximum finite, positive price in each tier."""
    max_prices = [
        F.max(finite_positive(F.col(f"price_{tier}"))).alias(f"published_{tier}")
        for tier in PRICE_TIERS
    ]
    return (
        clubs.filter("location_id IS NOT NULL").groupBy("location_id").agg(*max_prices)
    )


def extract_incoming_prices(messages: DataFrame) -> DataFrame:
    """Extract the partition, offset, timestamp, club ID and four prices from each message with a valid club ID."""
    decoded_df = decode_messages(messages, ["location_id", "prices"])
    return get_typed_records(
        decoded_df, [*MESSAGE_POSITION_COLUMNS, "produced_at", *PRICE_COLUMNS]
    )


def detect_price_deviations(incoming: DataFrame, published: DataFrame) -> DataFrame:
    """Return one row per message and tier whose price deviates from the published price by more than 10%."""
    tier_structs = [
        struct_with(
            tier=tier,
            published_price=F.col(f"published_{tier}"),
            new_price=F.col(f"price_{tier}"),
        )
        for tier in PRICE_TIERS
    ]
    published_price = F.col("published_price")
    new_price = F.col("new_price")
    return (
        incoming.join(published, "location_id")
        .select(
            *MESSAGE_POSITION_COLUMNS,
            local_date("produced_at").alias("day"),
            "location_id",
            F.inline(F.array(*tier_structs)),
        )
        .filter(TOLERANCE_PARTS * F.abs(new_price - published_price) > published_price)
        .withColumn("price_ratio", new_price / published_price)
    )
