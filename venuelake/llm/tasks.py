"""Run this package's numpy code inside Spark tasks, on Arrow batches of bounded size."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

import venuelake
from venuelake.sources.files import Folder, generate_unique_name
from venuelake.sources.workspace import get_shared_root

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 4 << 20
SMALL_GROUP_BYTES = 1 << 18
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library to the executors once per application, so that it need not be installed there."""
    sc = spark.sparkContext
    package_dir = Path(venuelake.__file__).parent
    # If the library is running from an archive, --py-files has already distributed it to the executors.
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    shared_dir = Folder(spark, get_shared_root(spark))
    archive_name = f"{generate_unique_name(package_dir.name)}.zip"
    shared_dir.create_file(archive_name, buffer.getvalue())
    sc.addPyFile(shared_dir.uri(archive_name))
    _shipped_app_ids.add(sc.applicationId)


def map_batches(
    frame: DataFrame, work: Callable[[Batches], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Ship this library and apply ``work`` with ``mapInArrow``, calling ``release_memory`` before and after each task."""

    def process_partition(batches: Batches) -> Batches:
        release_memory()
        yield from work(batches)
        release_memory()

    ship_library(frame.sparkSession)
    return frame.mapInArrow(process_partition, schema)


def apply_and_release(work: Callable[..., pa.Table], *groups: pa.Table) -> pa.Table:
    """Apply ``work`` to ``applyInArrow`` groups, then call ``release_memory`` unless the groups are small."""
    result = work(*groups)
    if sum(group.nbytes for group in groups) > SMALL_GROUP_BYTES:
        release_memory()
    return result


def release_memory() -> None:
    """Release unused memory from Arrow's pool and the C heap (used by numpy) to the operating system.

    Spark reuses Python workers across tasks, so each worker would otherwise retain its peak memory, even when idle.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def map_slices(
    frame: DataFrame, by: str, work: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``work``, which returns a dict of columns, to batch slices holding a few megabytes of column ``by``."""
    return map_batches(
        frame,
        lambda batches: (
            pa.record_batch(work(batch)) for batch in slice_batches(batches, by)
        ),
        schema,
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    by: str,
    max_bytes: int = SLICE_BYTES,
    max_rows: int = 10_000,
) -> Batches:
    """Split batches into slices with at most ``max_bytes`` in column ``by``. An oversized value gets its own slice."""
    for batch in batches:
        byte_offsets = np.cumulative_sum(
            pc.binary_length(batch[by]).fill_null(0).to_numpy(), include_initial=True
        )
        start = 0
        while start < batch.num_rows:
            n_rows = (
                np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            batch_slice = batch.slice(start, int(np.clip(n_rows, 1, max_rows)))
            yield batch_slice
            start += batch_slice.num_rows


@contextmanager
def transient_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each write in the block finishes, instead of waiting for garbage collection."""
    previous = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous)
