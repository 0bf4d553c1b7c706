"""Duplicate and null key checks for the six Silver datasets, computed from one shared aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelake.functions.aggregates import total
from venuelake.operators.joins import union_all
from venuelake.schemas import SERVICE_KINDS, SILVER_SCHEMAS, SILVER_KEYS
from venuelake.sources.tables import Datasets

# Key columns across all datasets. Activity, facility and feature IDs all map to ``service_id``.
KEY_COLUMNS = ("location_id", "service_id", "plan_name", "day_name", "opening_hours")

_KEY_ALIASES = {f"{kind}_id": "service_id" for kind in SERVICE_KINDS}


def count_keys(silver: Datasets, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count`` per ``dataset`` and ``repeated_key``, using null-safe key equality.

    Unique keys are aggregated under a null ``repeated_key``, so valid data produces only a few rows.
    ``has_null`` flags keys with a null in any column.
    """
    keys_df = union_all(
        _keys(silver[dataset], dataset, by) for dataset in SILVER_SCHEMAS
    )
    key_counts = keys_df.groupBy(*by, "dataset", "has_null", *KEY_COLUMNS).count()
    duplicate_key = F.when(F.col("count") > 1, F.struct(*KEY_COLUMNS)).alias(
        "repeated_key"
    )
    return key_counts.groupBy(*by, "dataset", "has_null", duplicate_key).agg(
        F.sum("count").alias("row_count")
    )


def build_key_report(key_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows, duplicate keys, surplus rows and null-key rows per dataset. Only duplicates fail the check."""
    return key_counts.groupBy(*by, "dataset").agg(
        total("row_count").alias("row_count"),
        F.count("repeated_key").alias("duplicate_keys"),
        total(F.col("row_count") - 1, where=F.isnotnull("repeated_key")).alias(
            "surplus_rows"
        ),
        total("row_count", where=F.col("has_null")).alias("null_key_rows"),
        (F.count("repeated_key") == 0).alias("passed"),
    )


def duplicated_keys(key_counts: DataFrame) -> DataFrame:
    """Return each duplicate key with its row count. Key columns that do not apply to a dataset are null."""
    return key_counts.filter("repeated_key IS NOT NULL").select(
        "dataset", "repeated_key.*", "row_count"
    )


def _keys(df: DataFrame, dataset: str, by: Sequence[str]) -> DataFrame:
    """Select the key columns, cast to their declared types. Missing columns are null; the schema check reports them."""
    keys = {}
    for name in SILVER_KEYS[dataset]:
        column = F.col(name) if name in df.columns else F.lit(None)
        keys[_KEY_ALIASES.get(name, name)] = column.try_cast(
            SILVER_SCHEMAS[dataset][name].dataType.simpleString()
        )
    has_null = F.array_contains(F.array(*map(F.isnull, keys.values())), True)
    return df.select(*by, F.lit(dataset), has_null, *keys.values()).toDF(
        *by, "dataset", "has_null", *keys
    )
