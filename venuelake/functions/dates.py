"""Helpers for business dates and their ``year=/month=/day=`` partition paths."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from venuelake.schemas import LOCAL_ZONE

# Zero-padded width of each partition column, in directory order.
DATE_PARTITION_WIDTHS = {"year": 4, "month": 2, "day": 2}

DATE_PARTITION_GLOB = "year=*/month=*/day=*"


def local_date(timestamp: Column | str, timezone: str = LOCAL_ZONE) -> Column:
    """Convert a UTC ``timestamp_ntz`` to its date in ``timezone``."""
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(timezone), timestamp))


def day_folder(day: date) -> str:
    """The relative folder of a date, such as ``year=2026/month=09/day=05``."""
    return f"year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"


def folder_day(path: str) -> date:
    """Parse the date from a path that ends in a date partition."""
    return date(*(int(segment.partition("=")[2]) for segment in path.split("/")[-3:]))


def date_partition_columns(day: Column | str) -> dict[str, Column]:
    """Derive zero-padded year, month and day partition columns from a date column."""
    return {
        field: F.lpad(F.date_part(F.lit(field), day).cast("string"), width, "0")
        for field, width in DATE_PARTITION_WIDTHS.items()
    }


def date_partition_path(day: Column | str) -> Column:
    """Return the relative partition path for a date column, in the same format as ``day_folder``."""
    return F.format_string(
        "year=%s/month=%s/day=%s", *date_partition_columns(day).values()
    )


def file_partition_date() -> Column:
    """Extract the partition date from the input file's path, at any directory depth."""
    path_suffix = F.substring_index("_metadata.file_path", "/year=", -1)
    year, month, day = (
        F.substring(path_suffix, start, width)
        for start, width in ((1, 4), (12, 2), (19, 2))
    )
    return F.to_date(F.concat_ws("-", year, month, day))
