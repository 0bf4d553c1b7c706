"""Exact medians per key, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelake.operators.joins import skew_aware_join

ACCURACY = 10_000


def median_per_key(
    df: DataFrame, keys: Sequence[str], value_col: str, accuracy: int = ACCURACY
) -> DataFrame:
    """Return the exact ``median`` of ``value_col`` and the ``row_count`` per key. Values must be finite.

    Spark's built-in ``median`` holds a group's values in one task's memory. Here a quantile sketch first bounds
    the median, with a margin of three times its rank error of 1 / ``accuracy``. Values outside the bounds are
    only counted, so a group sorts less than a thousandth of its rows, and the result is still exact.
    """
    return median_within_bounds(
        df, df.groupBy(*keys).agg(*median_bounds(value_col, accuracy)), keys, value_col
    )


def median_bounds(value_col: str, accuracy: int = ACCURACY) -> list[Column]:
    """Return ``low`` and ``high`` aggregates that bound the median, for use in one pass with other aggregates."""
    margin = 3 / accuracy
    quantiles = F.percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy)
    return [quantiles[0].alias("low"), quantiles[1].alias("high")]


def median_within_bounds(
    df: DataFrame, bounds: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute ``median_per_key`` using each key's precomputed ``median_bounds``."""
    bounds = bounds.select(*keys, "low", "high")
    clamped = F.least(F.greatest(value_col, "low"), "high").alias("value")
    value_counts = (
        skew_aware_join(df.select(*keys, value_col), bounds, keys)
        .groupBy(*keys, clamped)
        .count()
    )

    window = Window.partitionBy(*keys)
    ranked = value_counts.withColumns(
        {
            "up_to_here": F.sum("count").over(window.orderBy("value")),
            "row_count": F.sum("count").over(window),
        }
    )
    lower = F.expr("min(value) FILTER (WHERE 2 * up_to_here >= row_count)")
    upper = F.expr("min(value) FILTER (WHERE 2 * up_to_here > row_count)")
    return ranked.groupBy(*keys).agg(
        (lower / 2 + upper / 2).alias("median"), F.max("row_count").alias("row_count")
    )
