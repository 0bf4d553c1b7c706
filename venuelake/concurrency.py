"""Submit independent Spark actions concurrently, so that short jobs share the cluster."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 10


def parallel_map(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to the items concurrently and return the results in input order.

    The actions inherit the caller's job group, so cancelling the caller cancels them too.
    """
    items = list(items)
    if len(items) == 1:
        return [action(items[0])]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument actions concurrently with ``parallel_map`` and return the results in input order."""
    return parallel_map(spark, lambda action: action(), actions)
