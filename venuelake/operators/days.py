"""Helpers for a table's distinct dates, which stay small (one per day) regardless of the table's row count."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def build_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Return the distinct dates with the ``previous_day`` and ``next_day`` present in the data. Safe to broadcast."""
    window = Window.orderBy(date_col)
    adjacent_days = {
        "previous_day": F.lag(date_col).over(window),
        "next_day": F.lead(date_col).over(window),
    }
    return df.select(date_col).distinct().withColumns(adjacent_days)


def trailing_days_window(date_col: str, n_days: int) -> WindowSpec:
    """Return a window over the last ``n_days`` calendar days, including the current one. Expects one row per date."""
    return Window.orderBy(F.unix_date(date_col)).rangeBetween(1 - n_days, 0)


def list_days(df: DataFrame, date_col: str) -> list[date]:
    """Return the distinct dates in ascending order."""
    return sorted(row[date_col] for row in df.select(date_col).distinct().collect())


def count_rows_per_day(df: DataFrame, date_col: str) -> dict[date, int]:
    """Return the row count for each date."""
    return dict(df.groupBy(date_col).count().collect())


def filter_days(df: DataFrame, date_col: str, days: Sequence[date]) -> DataFrame:
    """Filter to the given dates with a predicate that can be pushed down to the scan."""
    return df.filter(F.col(date_col).isin(list(days)))
