"""Daily pipeline jobs that run on a directory of input tables. Each job writes to a new working directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelake.concurrency import parallel_map
from venuelake.operators.joins import union_all
from venuelake.operators.profiles import count_non_nulls, profile_relations
from venuelake.plans.lake import (
    daily,
    gold,
    pages,
    quarantine,
    silver,
    silver_job,
    snapshot,
    warehouse,
)
from venuelake.plans.lake.cleaning import get_daily_records, typed
from venuelake.schemas import (
    COLLECTION_FIELDS,
    DAY_COLUMN,
    SERVICE_KINDS,
    SILVER_SCHEMAS,
)
from venuelake.sources import bronze
from venuelake.sources.catalog import qualify_name, create_temp_schema
from venuelake.sources.tables import (
    create_small_dataframe,
    read_json_table,
    read_silver,
    read_table,
    silver_paths,
)
from venuelake.sources.topic import FolderTopic, decode_messages
from venuelake.sources.workspace import new_work_path


def publish_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one message per listed club, and return the main fields decoded back from the topic."""
    pages_df = read_json_table(spark, data_dir, "api_pages")
    root = new_work_path(spark, "publish")
    topic = FolderTopic(f"{root}/topic")
    pages.publish_pages(pages_df, topic, f"{root}/unreadable_pages")
    return decode_messages(topic.read(spark)).select(
        F.col("msg_partition").alias("fetch_id"),
        F.col("msg_offset").cast("int").alias("list_index"),
        "location_id",
        "club_name",
        "address_first_line",
        "address_second_line",
        "city_state",
        typed("latitude"),
        typed("longitude"),
        typed("promotion_name"),
        "source_url",
        typed("scraped_at"),
        *(
            F.when(F.isnotnull(name), F.size(name)).alias(f"n_{name}")
            for name in COLLECTION_FIELDS
        ),
    )


def unreadable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the API responses that have no locations array, each with its failure reason."""
    return pages.find_unreadable_pages(read_json_table(spark, data_dir, "api_pages"))


def _import_bronze(spark: SparkSession, data_dir: str) -> str:
    root = new_work_path(spark, "bronze")
    bronze.append_lines(
        read_table(spark, data_dir, "bronze_lines"), ["line_id"], root, "import"
    )
    return root


def read_bronze_day(
    spark: SparkSession, data_dir: str, run_date: date = date(2026, 9, 5)
) -> DataFrame:
    """Write Bronze partitioned by date, then save the malformed lines and return untyped records for ``run_date``."""
    root = _import_bronze(spark, data_dir)
    records, bad_lines = silver_job.read_bronze(spark, root, run_date)
    bad_lines.write.parquet(f"{root}_bad_lines")
    return records.select(
        DAY_COLUMN,
        "location_id",
        "club_name",
        "city_state",
        "opened",
        "scraped_at",
        F.col("promotion.name").alias("promotion_name"),
        F.array_size("plan_names").alias("n_plan_names"),
        F.array_size("activities").alias("n_activities"),
    )


def compact_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the original small Bronze files, compact each date partition in place, and report on the result."""
    root = new_work_path(spark, "bronze")
    bronze.restore_files(read_table(spark, data_dir, "bronze_lines"), root, "import")
    days = bronze.list_bronze_days(spark, root)
    report_rows = []
    parallel_map(
        spark,
        lambda day: bronze.compact_day(spark, root, day, report=report_rows.append),
        days,
    )
    return create_small_dataframe(spark, sorted(report_rows), bronze.COMPACTION_REPORT)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Silver job on every Bronze date partition, and return one row per club and day from its output."""
    root = _import_bronze(spark, data_dir)
    release = silver_job.build_silver(
        spark,
        root,
        new_work_path(spark, "silver"),
        bronze.list_bronze_days(spark, root),
    )
    columns = ["scraped_at", "city_state", "price_black"]
    return silver.clubs_with_child_counts(
        silver_job.read_days(release), columns, [DAY_COLUMN]
    )


def _read_daily_records(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return get_daily_records(read_table(spark, data_dir, "bronze_records"), columns)


def daily_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per club and day, with fields trimmed, cast and flattened."""
    return silver.clubs(
        _read_daily_records(spark, data_dir, *SILVER_SCHEMAS["clubs"].names),
        [DAY_COLUMN],
    )


def daily_club_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activities, facilities and features from the latest record per club and day."""
    return silver.extract_all_services(
        _read_daily_records(spark, data_dir, *SERVICE_KINDS.values()), [DAY_COLUMN]
    )


def daily_club_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan names from the latest record per club and day."""
    return silver.club_plans(
        _read_daily_records(spark, data_dir, "plan_names"), [DAY_COLUMN]
    )


def daily_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schedule from the latest record per club and day, one row per weekday and opening hours."""
    return silver.schedules(
        _read_daily_records(spark, data_dir, "schedules"), [DAY_COLUMN]
    )


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six Silver datasets into warehouse tables and reconcile the row counts."""
    return warehouse.load_datasets(
        spark, silver_paths(data_dir), create_temp_schema(spark)
    )


def _register_silver_tables(spark: SparkSession, data_dir: str) -> str:
    """Register the six Silver datasets as external tables in a new schema, and return the schema name."""
    schema = create_temp_schema(spark)
    paths = silver_paths(data_dir)
    parallel_map(
        spark,
        lambda name: spark.catalog.createTable(
            qualify_name(schema, name.upper()), paths[name], "parquet"
        ),
        paths,
    )
    return schema


def build_staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the six staging views, and return row and non-null counts for each of their columns."""
    schema = _register_silver_tables(spark, data_dir)

    def profile_view(name: str) -> DataFrame:
        view = spark.table(qualify_name(schema, name))
        return count_non_nulls(view, view.columns).select(
            F.lit(name).alias("view_name"), "*"
        )

    return union_all(map(profile_view, gold.create_staging_views(spark, schema)))


def build_gold_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the staging views and the ten Gold views, and count each relation's rows, columns and keys."""
    schema = _register_silver_tables(spark, data_dir)
    gold.create_staging_views(spark, schema)
    gold.create_gold_views(spark, schema)
    profile_df = profile_relations(gold.read_gold_views(spark, schema))
    column_count = F.size("column_names").cast("bigint").alias("column_count")
    return profile_df.select("relation_name", "row_count", column_count, "key_values")


def _build_gold_relation(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    relation = gold.RELATIONS[name]
    return relation.build(read_silver(spark, data_dir, relation.dataset))


def dim_club(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the club dimension table."""
    return _build_gold_relation(spark, data_dir, "dim_club")


def fact_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the schedule fact table."""
    return _build_gold_relation(spark, data_dir, "fact_schedule")


def gold_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the activity, facility, feature and plan dimensions, including all text variants."""

    def build_dimension(kind: str) -> DataFrame:
        df = _build_gold_relation(spark, data_dir, f"dim_{kind}")
        renamed_df = df.toDF(*(column.replace(kind, "member") for column in df.columns))
        return renamed_df.select(F.lit(kind).alias("member_kind"), "*")

    return union_all(map(build_dimension, gold.MEMBERS))


def gold_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the four bridge tables that link clubs to activities, facilities, features and plans."""

    def build_bridge(kind: str) -> DataFrame:
        df = _build_gold_relation(spark, data_dir, f"bridge_club_{kind}")
        return df.withColumnRenamed(f"{kind}_id", "service_id").select(
            F.lit(kind).alias("member_kind"), "*"
        )

    return union_all(map(build_bridge, gold.MEMBERS))


def canonical_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service dimensions with one row per ID, using its most frequent text variant."""
    return snapshot.canonical_services(
        read_silver(spark, data_dir, *SERVICE_KINDS.values())
    )


def gold_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the thirty Gold tests, store the report and return it."""
    return gold.check_gold(
        gold.build_gold_relations(read_silver(spark, data_dir)),
        new_work_path(spark, "gold_tests"),
    )


def quarantine_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid Silver rows, publish Gold from the rest, and return row counts by dataset and outcome."""
    release = quarantine.publish_valid_rows(
        spark, read_silver(spark, data_dir), new_work_path(spark, "gold")
    )
    return release.read("outcomes")


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from fetched pages to published Gold for every date, and return a summary per date."""
    pages_df = read_json_table(spark, data_dir, "api_pages")
    return daily.run_days(
        pages_df, new_work_path(spark, "lake"), create_temp_schema(spark)
    )
