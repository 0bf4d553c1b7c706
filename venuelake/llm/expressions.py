"""Helpers for column expressions that process a whole text within a single row."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute an array's inclusive prefix scan in O(n log n). ``combine`` must be associative and defaults to sum."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda total, i: F.coalesce(combine(total, F.get(acc, i - stride)), total),
        )

    def scan(array: Column) -> Column:
        exponents = F.sequence(
            F.lit(0), F.floor(F.log2(F.greatest(F.array_size(array), F.lit(1))))
        )
        return F.aggregate(exponents, array, scan_step)

    return let(values, scan)
