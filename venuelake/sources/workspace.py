"""Shared working storage that is accessible to all executors and survives executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from venuelake.sources.files import Folder, generate_unique_name


def get_shared_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset.

    It then gets a temporary folder, which is removed when the program ends.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="venuelake-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage for the output of one run."""
    return f"{get_shared_root(spark)}/{generate_unique_name(prefix)}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path in shared storage for an intermediate table, and delete it on exit."""
    shared_root = Folder(spark, get_shared_root(spark))
    with shared_root.temporary_child("scratch") as scratch_dir:
        yield shared_root.path(scratch_dir)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the block. Lineage is preserved, so it can be recomputed after executor loss."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly compute a DataFrame and truncate its lineage with a reliable checkpoint."""
    get_shared_root(frame.sparkSession)
    return frame.checkpoint()


def materialize_with_count(
    frame: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count all rows, or those matching ``condition``, in the same pass."""
    materialized_df, (row_count,) = materialize_with_metrics(
        frame, F.count_if(F.lit(True) if condition is None else condition)
    )
    return materialized_df, row_count


def materialize_with_metrics(
    frame: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Materialize a DataFrame and compute aggregates over all rows in the same pass."""
    observation = Observation()
    metric_names = [f"aggregate_{i}" for i in range(len(aggregates))]
    materialized_df = materialize(
        frame.observe(
            observation,
            *(
                aggregate.alias(name)
                for aggregate, name in zip(aggregates, metric_names)
            ),
        )
    )
    return materialized_df, [observation.get[name] for name in metric_names]


def delete_checkpoints(*materialized_dfs: DataFrame) -> None:
    """Delete the checkpoints created by ``materialize``. The DataFrames must not be read afterwards."""
    for df in materialized_dfs:
        sc = df.sparkSession.sparkContext
        rdd = df._jdf.queryExecution().logical().rdd()
        cleaner = sc._jsc.sc().cleaner()
        if cleaner.isDefined():
            cleaner.get().doCleanCheckpoint(rdd.id())


def store(frame: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a DataFrame as a new Parquet table and read it back, so later scans benefit from pruning."""
    frame.write.partitionBy(*partition_by).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
