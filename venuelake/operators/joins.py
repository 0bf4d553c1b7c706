"""Join and union helpers shared by the reports."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one row per key, in a form that lets Spark split skewed partitions.

    Adaptive query execution splits a skewed join only if both sides read directly from a shuffle. An aggregate
    is already partitioned by its key, so a plain join to it sends all rows of a hot key to one task. The
    null-safe comparison partitions by different expressions, which forces a shuffle on both sides.
    Spark still broadcasts ``lookup_df`` when it is small enough. Null keys match each other.
    """
    key_aliases = {key: f"_attached_{key}" for key in keys}
    join_conditions = [F.equal_null(key, alias) for key, alias in key_aliases.items()]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def filter_newer_rows(
    incoming: DataFrame, existing: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Return incoming rows with a new key or a greater version than the existing row.

    Versions are compared by ``version_cols``, with nulls lowest. Both inputs must have one row per key.
    """
    joined = incoming.join(
        existing.select(key, F.struct(*version_cols).alias("_stored")), key, "left"
    )
    return joined.filter(
        F.isnull("_stored") | (F.struct(*version_cols) > F.col("_stored"))
    ).drop("_stored")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def row_count(df: DataFrame) -> Column:
    """Return the row count of ``df`` as a scalar subquery for use in another DataFrame."""
    return df.agg(F.count("*")).scalar()
