"""Build the six Silver datasets from each club's latest record.

Child datasets are deduplicated within each record before it is exploded, so none of them needs a shuffle.
The ``by`` argument lists extra columns, such as the date, to pass through as the leading output columns.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelake.functions.nested import constant_map, deduplicate_by_field, struct_with
from venuelake.operators.joins import union_all
from venuelake.schemas import (
    PRICE_TIERS,
    SERVICE_KINDS,
    SILVER_SCHEMAS,
    WEEKDAYS,
    service_columns,
)
from venuelake.sources.tables import Datasets

# Typed record columns required to build the six datasets.
RECORD_COLUMNS = [
    *SILVER_SCHEMAS["clubs"].names,
    "plan_names",
    "schedules",
    *SERVICE_KINDS.values(),
]

# Maps each child dataset to the name of its per-club row count column.
CHILD_COUNTS = {
    "facilities": "facility_rows",
    "features": "feature_rows",
    "activities": "activity_rows",
    "club_plans": "plan_rows",
    "schedules": "schedule_rows",
}


def build_datasets(latest: DataFrame, by: Sequence[str] = ()) -> Datasets:
    """Build all six datasets. Each one re-evaluates ``latest``, so materialize or cache it first."""
    datasets = {
        "clubs": clubs(latest, by),
        **{
            dataset: services(latest, kind, by)
            for kind, dataset in SERVICE_KINDS.items()
        },
        "club_plans": club_plans(latest, by),
        "schedules": schedules(latest, by),
    }
    return {dataset: datasets[dataset] for dataset in SILVER_SCHEMAS}


def clubs(latest: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the clubs dataset."""
    return latest.select(*by, *SILVER_SCHEMAS["clubs"].names)


def services(latest: DataFrame, kind: str, by: Sequence[str] = ()) -> DataFrame:
    """Build the dataset for one service kind, keeping the first element per service ID in each record."""
    return latest.select(*by, "location_id", _service_rows(SERVICE_KINDS[kind], kind))


def extract_all_services(latest: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Extract all three service datasets in a single pass, tagging each row with its ``service_kind``."""
    service_structs = [
        struct_with(service_kind=kind, elements=F.col(field))
        for kind, field in SERVICE_KINDS.items()
    ]
    services_df = latest.select(*by, "location_id", F.inline(F.array(*service_structs)))
    return services_df.select(
        *by, "location_id", "service_kind", _service_rows("elements", "service")
    )


@cache
def _service_rows(elements: str, kind: str) -> Column:
    return F.inline(deduplicate_by_field(F.col(elements), "id")).alias(
        *service_columns(kind)
    )


def club_plans(latest: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the club plans dataset."""
    return latest.select(
        *by, "location_id", F.explode(F.array_distinct("plan_names")).alias("plan_name")
    )


def schedules(latest: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the schedules dataset, deduplicating by weekday and hours and keeping the smallest non-null label."""
    days = latest.select(
        *by,
        "location_id",
        F.explode(_normalize_schedules()).alias("day_key", "entries"),
    )
    day_name = F.try_element_at(constant_map(WEEKDAYS), "day_key").alias("day_name")
    return days.select(
        *by,
        "location_id",
        day_name,
        F.inline(_day_hours()).alias("weekday_original", "opening_hours"),
    )


def normalize_day_key(key: Column) -> Column:
    """Map a schedule key to its canonical form, ignoring case. Return null for an unknown key."""
    # Lowercase only the letters of the known keys with ``translate``, because ``lower`` can be locale-dependent.
    letters = "".join(sorted(set("".join(WEEKDAYS).lower())))
    canonical_keys = constant_map({day_key.lower(): day_key for day_key in WEEKDAYS})
    return F.try_element_at(canonical_keys, F.translate(key, letters.upper(), letters))


@cache
def _normalize_schedules() -> Column:
    """Drop unknown keys from ``schedules`` and merge keys that differ only in case, such as ``Lun`` and ``lun``."""
    schedule = F.col("schedules")

    def merge_day_entries(day_key: Column, _: Column) -> Column:
        entry_arrays = F.map_values(
            F.map_filter(schedule, lambda key, _: normalize_day_key(key) == day_key)
        )
        return F.flatten(F.array_compact(entry_arrays))

    is_normalized = F.array_size(
        F.array_intersect(F.map_keys(schedule), F.lit(list(WEEKDAYS)))
    ) == F.size(schedule)
    return F.when(
        ~is_normalized, F.transform_values(constant_map(WEEKDAYS), merge_day_entries)
    ).otherwise(schedule)


@cache
def _day_hours() -> Column:
    hours = F.col("entries.table")
    labelled_hours = F.sort_array(
        F.filter(hours, lambda entry: F.isnotnull(entry["weekday"]))
    )
    return deduplicate_by_field(hours, "time", preferred=labelled_hours)


@cache
def child_key_counts() -> dict[str, Column]:
    """Return an expression per child dataset that counts a record's distinct keys, i.e. its expected row count."""

    def build_schedule_keys(day: Column) -> Column:
        day_key = normalize_day_key(day["key"])
        return F.when(
            F.isnotnull(day_key),
            F.transform(day["value"]["table"]["time"], lambda x: F.array(day_key, x)),
        )

    keys = {dataset: F.col(f"{dataset}.id") for dataset in SERVICE_KINDS.values()} | {
        "club_plans": F.col("plan_names")
    }
    keys["schedules"] = F.flatten(
        F.array_compact(F.transform(F.map_entries("schedules"), build_schedule_keys))
    )
    return {
        dataset: F.array_size(F.array_distinct(key_array))
        for dataset, key_array in keys.items()
    }


def clubs_with_child_counts(
    silver: Datasets, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each club with the given ``columns`` and its row count in each of the five child datasets."""
    keys = [*by, "location_id"]
    children = union_all(
        silver[name].select(*keys, F.lit(name).alias("dataset"))
        for name in CHILD_COUNTS
    )
    counts = children.groupBy(*keys).agg(
        *(
            F.count_if(F.col("dataset") == name).alias(count_column)
            for name, count_column in CHILD_COUNTS.items()
        )
    )
    return (
        silver["clubs"]
        .select(*keys, *columns)
        .join(counts, keys, "left")
        .fillna(0, list(CHILD_COUNTS.values()))
    )


def unpivot_prices(typed_clubs: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the four price columns into ``tier`` and ``price`` rows, including null prices."""
    tiers = [
        struct_with(tier=tier, price=F.col(f"price_{tier}")) for tier in PRICE_TIERS
    ]
    return typed_clubs.select(*id_columns, F.inline(F.array(*tiers)))
