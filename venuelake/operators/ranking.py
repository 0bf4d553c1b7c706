"""Select, rank and number rows without shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelake.operators.joins import skew_aware_join
from venuelake.sources.workspace import materialize


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``n`` rows per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to ``order_by``."""
    return top_per_key(df, keys, order_by, 1).drop("place")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, with nulls lowest. End ``order_by`` with a unique tiebreaker."""
    return first_per_key(df, keys, [F.desc_nulls_last(column) for column in order_by])


def most_common(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the most frequent combination of ``value_cols`` per key; ties go to the smallest, nulls last.

    ``variants`` counts the key's distinct combinations, ``agreeing_rows`` the rows with the selected one and
    ``total_rows`` all its rows.
    """
    value_counts = df.groupBy(*keys, *value_cols).count()
    tiebreakers = [expr for col in value_cols for expr in (F.isnull(col), col)]
    modes = value_counts.groupBy(*keys).agg(
        F.min(F.struct(F.negative("count"), *tiebreakers)).alias("chosen"),
        F.count("*").alias("variants"),
        F.max("count").alias("agreeing_rows"),
        F.sum("count").alias("total_rows"),
    )
    return modes.select(
        *keys,
        *(f"chosen.{col}" for col in value_cols),
        "variants",
        "agreeing_rows",
        "total_rows",
    )


def rank_by_count(
    df: DataFrame, count_col: str, rank_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows with a greater ``count_col``.

    The window runs over distinct counts only. Counts that sum to N have at most sqrt(2N) distinct values.
    """
    ties = df.groupBy(*within, count_col).agg(F.count("*").alias("tied"))
    running_total = F.sum("tied").over(
        Window.partitionBy(*within).orderBy(F.desc(count_col))
    )
    ranks = ties.select(
        *within, count_col, (running_total - F.col("tied") + 1).alias(rank_col)
    )
    return skew_aware_join(df, ranks, [*within, count_col])


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 0-based row number using a distributed sort instead of a single-partition window.

    ``order_by`` must define a total order.
    """
    position_cols = {
        "_part": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_cols))
    partitions = sorted_df.groupBy("_part").agg(
        F.count("*").alias("size"), F.min("_serial").alias("first_serial")
    )
    rows_before = F.sum("size").over(Window.orderBy("_part")) - F.col("size")
    # Safe to broadcast: one row per sort partition, regardless of data size.
    offsets = F.broadcast(
        partitions.select(
            "_part", (rows_before - F.col("first_serial")).alias("_shift")
        )
    )
    return sorted_df.join(offsets, "_part").select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(output_col)
    )
