"""Idempotent batch writes to append-only date partitions.

A batch is stored in ``year=/month=/day=/batch=<name>``. It is written to a staging directory and then renamed into
place one partition at a time. Retrying an interrupted batch skips the partitions it has already committed,
even if they have since been compacted.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from venuelake.functions.dates import DATE_PARTITION_GLOB, day_folder, folder_day
from venuelake.sources.files import Folder

# Compaction works in ``_compaction/<day>/<run>``, staging output in ``new`` and archiving the partition to ``old``.
COMPACTION_DIR = "_compaction"


def land_batch(
    df: DataFrame,
    day_column: str,
    root: str,
    batch: str,
    file_format: str = "parquet",
    then_by: Sequence[str] = (),
) -> None:
    """Write ``df`` partitioned by ``day_column`` and ``then_by``. Rows sorted by these columns keep their order."""
    folder = Folder(df.sparkSession, root)
    with folder.temporary_child("_attempt") as staging_dir:
        df.write.partitionBy(day_column, *then_by).format(file_format).save(
            folder.path(staging_dir)
        )
        for staged_path in folder.glob(f"{staging_dir}/{day_column}=*"):
            partition_dir = day_folder(
                date.fromisoformat(staged_path.rpartition("=")[2])
            )
            target, archive_glob = (
                f"{partition_dir}/batch={batch}",
                f"{COMPACTION_DIR}/{partition_dir}/*/old/batch={batch}",
            )
            if not folder.exists(target) and not folder.glob(archive_glob):
                folder.move(staged_path, target)


def list_landed_days(spark: SparkSession, root: str) -> list[date]:
    """Return the partition dates in ascending order."""
    return [folder_day(path) for path in Folder(spark, root).glob(DATE_PARTITION_GLOB)]


def read_landed(
    spark: SparkSession,
    root: str,
    schema: StructType,
    days: Iterable[date] | None = None,
) -> DataFrame:
    """Read the landed Parquet data for ``days`` (all by default) without listing other partitions."""
    folder = Folder(spark, root)
    partition_dirs = map(
        day_folder, list_landed_days(spark, root) if days is None else days
    )
    paths = [
        folder.path(partition_dir)
        for partition_dir in partition_dirs
        if folder.exists(partition_dir)
    ]
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
