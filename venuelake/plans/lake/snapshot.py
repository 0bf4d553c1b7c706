"""Shared views over a Silver snapshot, used as inputs to many reports.

A snapshot may contain null ids, duplicates and orphan rows; each view documents which rows it retains.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelake.functions.geo import is_valid_position
from venuelake.operators.joins import skew_aware_join, union_all
from venuelake.operators.ranking import first_per_key, most_common
from venuelake.schemas import SERVICE_KINDS, service_columns
from venuelake.sources.tables import Datasets

SERVICE_KEY = ["service_kind", "service_id"]

POSITION_COLUMNS = ["latitude", "longitude"]

# Input datasets for reports on clubs and their services.
CLUBS_AND_SERVICES = ("clubs", *SERVICE_KINDS.values())


def _distinct_without_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Select distinct rows of ``columns`` with no nulls. Unlike ``dropna``, the filters are pushed down to the scan."""
    for column in columns:
        df = df.filter(F.isnotnull(column))
    return df.select(*columns).distinct()


def club_ids(silver: Datasets) -> DataFrame:
    """Return the distinct non-null ``location_id`` values in the clubs dataset."""
    return _distinct_without_nulls(silver["clubs"], "location_id")


def club_cities(silver: Datasets) -> DataFrame:
    """Return distinct non-null (``location_id``, ``city_state``) pairs. An id may map to several cities."""
    return _distinct_without_nulls(silver["clubs"], "location_id", "city_state")


def club_positions(clubs_df: DataFrame) -> DataFrame:
    """Return one valid position per non-null ``location_id``, choosing the smallest latitude, then longitude."""
    valid_df = clubs_df.filter(
        F.isnotnull("location_id") & is_valid_position(*POSITION_COLUMNS)
    )
    return first_per_key(
        valid_df.select("location_id", *POSITION_COLUMNS),
        ["location_id"],
        POSITION_COLUMNS,
    )


def listed_plans(silver: Datasets) -> DataFrame:
    """Return distinct non-null (``location_id``, ``plan_name``) pairs."""
    return _distinct_without_nulls(silver["club_plans"], "location_id", "plan_name")


def service_rows(silver: Datasets) -> DataFrame:
    """Union the three service datasets under ``service_*`` columns, adding ``service_kind`` and dropping null service ids."""

    def select_services(kind: str) -> DataFrame:
        df = silver[SERVICE_KINDS[kind]].select(
            F.lit(kind), "location_id", *service_columns(kind)
        )
        return df.toDF("service_kind", "location_id", *service_columns("service"))

    return union_all(map(select_services, SERVICE_KINDS)).filter(
        "service_id IS NOT NULL"
    )


def listed_services(silver: Datasets) -> DataFrame:
    """Return distinct non-null (``location_id``, ``service_kind``, ``service_id``) combinations."""
    return _distinct_without_nulls(service_rows(silver), "location_id", *SERVICE_KEY)


def offered_services(silver: Datasets) -> DataFrame:
    """Return the ``listed_services`` rows whose club exists in the clubs dataset."""
    return skew_aware_join(
        listed_services(silver), club_ids(silver), ["location_id"], "left_semi"
    )


def service_baskets(silver: Datasets) -> DataFrame:
    """Return ``offered_services`` as pairs of ``basket`` (club id) and ``item`` (e.g. ``activity:7``)."""
    return offered_services(silver).select(
        F.col("location_id").alias("basket"),
        F.concat_ws(":", *SERVICE_KEY).alias("item"),
    )


def service_names(silver: Datasets) -> DataFrame:
    """Return every service with its most frequent non-null ``service_name``, breaking ties by ascending name."""
    name_counts_df = service_rows(silver).groupBy(*SERVICE_KEY, "service_name").count()
    return first_per_key(
        name_counts_df,
        SERVICE_KEY,
        [F.isnull("service_name"), F.desc("count"), "service_name"],
    ).drop("count")


def canonical_services(silver: Datasets) -> DataFrame:
    """Return each service's most frequent text variant, its variant count (``wordings``) and the matching row count."""
    _, *text_columns = service_columns("service")
    return most_common(
        service_rows(silver), SERVICE_KEY, text_columns
    ).withColumnRenamed("variants", "wordings")
