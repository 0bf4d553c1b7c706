"""Tests that Python workers release freed memory to the OS after finishing their work."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa

from tests.support import collect_sorted_rows
from venuelake.llm.tasks import SMALL_GROUP_BYTES, apply_and_release, map_batches

USED_BYTES = 200 << 20


def make_memory_helpers():
    """Return helpers defined locally, so workers can unpickle them without importing this module."""

    def get_rss_bytes() -> int:
        return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf(
            "SC_PAGE_SIZE"
        )

    def fragment_heap() -> list:
        """Allocate many small arrays and retain a few, so the heap cannot simply shrink from the top."""
        return [np.ones(1 << 16, np.uint8) for _ in range(USED_BYTES >> 16)][::-100]

    return get_rss_bytes, fragment_heap


def test_worker_releases_memory_after_task(spark):
    get_rss_bytes, fragment_heap = make_memory_helpers()

    def process_batches(batches):
        for _ in batches:
            baseline_rss = get_rss_bytes()
            map_batches.kept_between_tasks = fragment_heap()
            yield pa.record_batch({"pid": [os.getpid()], "before": [baseline_rss]})

    [(pid, baseline_rss)] = collect_sorted_rows(
        map_batches(
            spark.range(1, numPartitions=1), process_batches, "pid long, before long"
        )
    )
    idle_rss = int(Path(f"/proc/{pid}/statm").read_text().split()[1]) * os.sysconf(
        "SC_PAGE_SIZE"
    )
    assert idle_rss - baseline_rss < USED_BYTES / 4


def test_memory_is_released_after_large_group():
    get_rss_bytes, fragment_heap = make_memory_helpers()
    group = pa.table({"value": np.zeros(SMALL_GROUP_BYTES)})
    retained_arrays = []
    baseline_rss = get_rss_bytes()

    def process_group(table: pa.Table) -> pa.Table:
        retained_arrays.append(fragment_heap())
        return table

    assert apply_and_release(process_group, group) is group
    assert get_rss_bytes() - baseline_rss < USED_BYTES / 4
