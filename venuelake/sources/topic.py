"""The raw topic of keyless UTF-8 JSON messages, backed by Kafka or a Parquet directory.

Both backends return the columns of ``schemas.MESSAGE_SCHEMA``. A message's position is its partition and offset.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelake.functions.json_text import decode_utf8
from venuelake.functions.scalars import to_utc_ntz
from venuelake.operators.decoding import decode_records
from venuelake.schemas import MESSAGE_SCHEMA, RAW_FIELDS
from venuelake.sources.tables import BYTES_PER_BATCH, stream_parquet

MESSAGE_POSITION_COLUMNS = ("msg_partition", "msg_offset")

MESSAGES_PER_BATCH = 10_000_000


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, read recursively from a directory. ``msg_partition`` defaults to 0."""

    path: str
    bytes_per_batch: int = BYTES_PER_BATCH

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the beginning. Each batch is at most ``bytes_per_batch``, or one larger file."""
        return stream_parquet(
            spark, self.path, MESSAGE_SCHEMA, self.bytes_per_batch
        ).fillna({"msg_partition": 0})

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        return (
            spark.read.schema(MESSAGE_SCHEMA)
            .parquet(self.path, recursiveFileLookup=True)
            .fillna({"msg_partition": 0})
        )

    def publish(self, messages: DataFrame) -> None:
        """Append messages, preserving their partitions, offsets and timestamps."""
        messages.select(*MESSAGE_SCHEMA.names).write.mode("append").parquet(self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; ``options`` holds the brokers and credentials."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    messages_per_batch: int = MESSAGES_PER_BATCH

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the earliest offset, in batches of at most ``messages_per_batch``."""
        options = self.reader_options(spark.sparkContext.defaultParallelism)
        return from_kafka(spark.readStream.format("kafka").options(**options).load())

    def reader_options(self, cores: int) -> dict[str, str]:
        """Return the Kafka source options. Reads use all ``cores``, even for a single-partition topic."""
        batch_options = {
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
            "minPartitions": str(cores),
        }
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **batch_options,
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        """Return the Kafka sink options. Writes must be acknowledged by all in-sync replicas."""
        return {"topic": self.name, "kafka.acks": "all", **self.options}

    def publish(self, messages: DataFrame) -> None:
        """Send the message values; Kafka assigns partitions, offsets and timestamps."""
        messages.selectExpr("msg_value AS value").write.format("kafka").options(
            **self.writer_options()
        ).save()


Topic = FolderTopic | KafkaTopic


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to ``MESSAGE_SCHEMA``."""
    return kafka_df.select(
        F.col("partition").cast("bigint"), "offset", to_utc_ntz("timestamp"), "value"
    ).toDF(*MESSAGE_SCHEMA.names)


def decode_messages(
    messages: DataFrame, fields: Iterable[str] = RAW_FIELDS
) -> DataFrame:
    """Add ``is_record`` (the value is a single JSON object in valid UTF-8) and the raw ``fields`` to each message."""
    text_df = messages.withColumn("_text", decode_utf8(F.col("msg_value")))
    return decode_records(text_df, F.col("_text"), fields).drop("_text")
