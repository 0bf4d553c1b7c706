"""Validation, previews and failing-key reports for the Silver datasets and the Gold model built on them."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelake.operators.checks import require_passed
from venuelake.operators.joins import union_all
from venuelake.operators.profiles import diff_schemas
from venuelake.plans.lake.gold import CHILDREN, DIMENSIONS
from venuelake.plans.lake.keys import duplicated_keys, build_key_report, count_keys
from venuelake.schemas import SILVER_SCHEMAS
from venuelake.sources.releases import Release
from venuelake.sources.tables import Datasets, create_small_dataframe
from venuelake.sources.workspace import materialize

# Maps each previewed dataset to (row limit, label column, detail column).
PREVIEWS = {
    "clubs": (5, "club_name", "city_state"),
    "features": (5, "feature_name", "feature_description"),
    "activities": (5, "activity_name", "activity_description"),
    "club_plans": (10, "plan_name", None),
    "schedules": (10, "day_name", "opening_hours"),
}


def validate(
    spark: SparkSession, silver: Datasets, report_root: str, strict: bool = False
) -> DataFrame:
    """Publish ``key_report``, ``duplicated_keys`` and ``schema_report``, and return ``key_report``.

    If ``strict`` is set, raise ``CheckFailed`` after publishing when there are duplicate keys or schema mismatches.
    """
    key_counts = materialize(count_keys(silver))
    reports = {
        "key_report": _build_dataset_report(spark, silver, key_counts),
        "duplicated_keys": duplicated_keys(key_counts),
        "schema_report": schema_report(spark, silver).coalesce(1),
    }
    release = Release.current(spark, report_root).replace(reports).publish()
    if strict:
        require_passed(
            release.read("schema_report"),
            "The Silver schema check",
            passed=F.lit(False),
        )
        require_passed(release.read("key_report"), "The Silver key check")
    return release.read("key_report")


def _build_dataset_report(
    spark: SparkSession, silver: Datasets, key_counts: DataFrame
) -> DataFrame:
    """Build the key report with column counts for all six datasets, including empty ones."""
    column_counts = [(dataset, len(df.columns)) for dataset, df in silver.items()]
    all_datasets = create_small_dataframe(
        spark, column_counts, "dataset string, column_count bigint"
    )
    report = (
        all_datasets.join(F.broadcast(build_key_report(key_counts)), "dataset", "left")
        .fillna(0)
        .fillna(True)
    )
    metric_columns = [
        "row_count",
        "column_count",
        "duplicate_keys",
        "surplus_rows",
        "null_key_rows",
    ]
    return report.select("dataset", *metric_columns, "passed")


def schema_report(spark: SparkSession, silver: Datasets) -> DataFrame:
    """Report missing columns, undeclared columns and type mismatches against the declared schemas."""
    rows = [
        (name, *mismatch)
        for name in silver
        for mismatch in diff_schemas(silver[name].schema, SILVER_SCHEMAS[name])
    ]
    return create_small_dataframe(
        spark,
        rows,
        "dataset string, column_name string, declared_type string, stored_type string",
    )


def build_previews(silver: Datasets) -> DataFrame:
    """Return the first few rows of each dataset in ``PREVIEWS``, ordered independently of storage layout."""
    sort_order = [
        F.asc_nulls_last(column) for column in ("location_id", "label", "detail")
    ]

    def build_preview(dataset: str) -> DataFrame:
        row_limit, label, detail = PREVIEWS[dataset]
        detail = F.col(detail) if detail else F.lit(None).cast("string")
        projected = silver[dataset].select(
            "location_id", F.col(label).alias("label"), detail.alias("detail")
        )
        row_number = F.row_number().over(Window.orderBy(*sort_order))
        return (
            projected.orderBy(*sort_order)
            .limit(row_limit)
            .select(F.lit(dataset).alias("dataset"), row_number.alias("place"), "*")
        )

    return union_all(map(build_preview, PREVIEWS))


def find_failing_keys(model: Datasets) -> DataFrame:
    """Return the keys that fail Gold tests: duplicate dimension keys and orphaned club ids.

    The other key tests cannot fail, because those dimensions are derived from the same rows as their bridge tables.
    """

    def count_ids(test_name: str, relations: Iterable[str]) -> DataFrame:
        columns = ["test_name", "relation_name", "key_value"]
        ids = union_all(
            model[name]
            .select(F.lit(test_name), F.lit(name), model[name].columns[0])
            .toDF(*columns)
            for name in relations
        )
        return (
            ids.filter("key_value IS NOT NULL")
            .groupBy(*columns)
            .agg(F.count("*").alias("row_count"))
        )

    duplicates = count_ids(
        "unique", [name for name in DIMENSIONS if name != "dim_plan"]
    ).filter("row_count > 1")
    club_ids = (
        model["dim_club"].select(F.col("location_id").alias("key_value")).distinct()
    )
    orphaned = count_ids("relationships", CHILDREN).join(
        club_ids, "key_value", "left_anti"
    )
    return duplicates.unionByName(orphaned)
