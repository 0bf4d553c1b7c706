"""Readers for the input tables, each stored as a ``<name>.parquet`` file or directory in the data directory."""

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from venuelake.concurrency import parallel_map
from venuelake.schemas import SILVER_SCHEMAS, TABLE_SCHEMAS
from venuelake.sources.files import Folder
from venuelake.sources.releases import Release

Datasets = dict[str, DataFrame]

BYTES_PER_BATCH = 4 << 30

TEXT_BYTES_PER_TASK = 64 << 20

# By default, the file source ignores new files that are over a week older than the latest file it has seen.
MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def records_root(data_dir: str) -> str:
    """Return the root directory of the records loaded from Bronze."""
    return f"{str(data_dir).rstrip('/')}/bronze_records"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. For ``bronze_records``, prefer records loaded from Bronze."""
    if (
        name == "bronze_records"
        and (release := Release.current(spark, records_root(data_dir))).number
    ):
        return release.read("records").select(TABLE_SCHEMAS[name].names)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_json_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table of JSON text, repartitioning by its ID column if needed to parse on all cores."""
    return repartition_for_parallelism(
        read_table(spark, data_dir, name), TABLE_SCHEMAS[name].names[:1]
    )


def repartition_for_parallelism(
    rows: DataFrame, unique_key: Sequence[str]
) -> DataFrame:
    """Repartition if the scan has fewer splits than the cluster has cores. Large inputs are not shuffled.

    JSON compresses so well that a few small files can take minutes to parse.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, *unique_key)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def split_large_partitions(
    rows: DataFrame, text: str, order_by: Sequence[str]
) -> DataFrame:
    """Range-partition by ``order_by`` if column ``text`` exceeds ``TEXT_BYTES_PER_TASK`` in any partition.

    Spark sizes input splits by compressed bytes, so one split can decompress to gigabytes of JSON, too large to cache
    as a single block. Range boundaries are sampled, so the target partition size is half the limit.
    """
    row_sizes_df = rows.select(
        F.spark_partition_id().alias("task"), F.octet_length(text).alias("bytes")
    )
    partition_sizes_df = row_sizes_df.groupBy("task").agg(F.sum("bytes").alias("bytes"))
    max_bytes, total_bytes = partition_sizes_df.agg(
        F.max("bytes"), F.sum("bytes")
    ).first()
    if (max_bytes or 0) <= TEXT_BYTES_PER_TASK:
        return rows
    return rows.repartitionByRange(
        math.ceil(2 * total_bytes / TEXT_BYTES_PER_TASK), *order_by
    )


def read_silver(spark: SparkSession, data_dir: str, *datasets: str) -> Datasets:
    """Read the named Silver datasets (all six by default) with their declared schemas."""
    return {
        dataset: read_table(spark, data_dir, f"silver_{dataset}")
        for dataset in datasets or SILVER_SCHEMAS
    }


def silver_paths(data_dir: str) -> dict[str, str]:
    """Return the paths of the six Silver datasets."""
    return {
        dataset: table_path(data_dir, f"silver_{dataset}") for dataset in SILVER_SCHEMAS
    }


def read_datasets(spark: SparkSession, paths: Mapping[str, str]) -> Datasets:
    """Read each named dataset from a Parquet file or directory, using its stored schema."""

    def read_parquet(path: str) -> DataFrame:
        folder = Folder(spark, path)
        if not (folder.is_file() or folder.last("*.parquet")):
            raise FileNotFoundError(f"no Parquet file at {path}")
        return spark.read.parquet(path, pathGlobFilter="*.parquet")

    return dict(zip(paths, parallel_map(spark, read_parquet, paths.values())))


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema)


def materialize_report(report: DataFrame) -> DataFrame:
    """Materialize a small, fixed-size report on the driver so it can be validated and saved without recomputation."""
    return create_small_dataframe(report.sparkSession, report.collect(), report.schema)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, bytes_per_batch: int | None
) -> DataFrame:
    """Stream a Parquet file or growing directory. Each batch is at most ``bytes_per_batch``, or one larger file."""
    if Folder(spark, path).is_file():
        # The file source only accepts directories and globs, so match a single file with a glob pattern.
        parent, separator, file_name = str(path).rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    rate_limit_options = (
        {} if bytes_per_batch is None else {"maxBytesPerTrigger": bytes_per_batch}
    )
    reader = spark.readStream.schema(schema).options(
        maxFileAge=MAX_FILE_AGE, **rate_limit_options
    )
    return reader.parquet(str(path), recursiveFileLookup=True)
