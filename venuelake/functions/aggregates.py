"""Null-safe and order-independent sum aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal sums are exact, whereas the rounding error of floating-point sums depends on row order.
STABLE_DECIMAL_TYPE = "decimal(28, 15)"


def total(number: Column | str, where: Column | None = None) -> Column:
    """Sum ``number`` over the rows matching the optional ``where`` condition, returning 0 instead of null."""
    if where is not None:
        number = F.when(where, F.col(number) if isinstance(number, str) else number)
    return F.coalesce(F.sum(number), F.lit(0))


def steady_sum(number: Column) -> Column:
    """Sum values deterministically to 15 decimal places. They must fit in ``STABLE_DECIMAL_TYPE``.

    This avoids order-dependent rounding errors, which iterative algorithms would amplify.
    """
    return F.sum(number.cast(STABLE_DECIMAL_TYPE)).cast("double")
