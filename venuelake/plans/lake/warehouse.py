"""Load Silver datasets into warehouse tables and reconcile row counts."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from venuelake.concurrency import parallel_map
from venuelake.operators.checks import require_passed
from venuelake.plans.lake.silver_job import day_paths
from venuelake.sources.catalog import WarehouseConnector, replace_table
from venuelake.sources.tables import create_small_dataframe, read_datasets

REPORT = "table_name string, column_names string, source_rows bigint, loaded_rows bigint, loaded_locations bigint"


def load_day(
    spark: SparkSession,
    run_date: date,
    silver_root: str,
    schema: str,
    connector: WarehouseConnector | None = None,
) -> DataFrame:
    """Load one day of Silver data into the six tables of ``schema``. See ``load_datasets``."""
    return load_datasets(
        spark, day_paths(spark, silver_root, run_date), schema, connector
    )


def load_datasets(
    spark: SparkSession,
    paths: Mapping[str, str],
    schema: str,
    connector: WarehouseConnector | None = None,
) -> DataFrame:
    """Create or replace one table per Parquet dataset, with upper-case table and column names.

    Writes to the session catalog unless a ``connector`` is given. Fails before modifying any table if a dataset
    has no Parquet files, and after loading if a table's row count differs from its source's. Returns a
    reconciliation report with one row per table.
    """
    sources = {
        dataset.upper(): df for dataset, df in read_datasets(spark, paths).items()
    }
    location_count = F.count_distinct("LOCATION_ID")

    def load_table(table: str) -> tuple:
        source_df = sources[table].toDF(
            *(column.upper() for column in sources[table].columns)
        )
        if connector:
            # Count explicitly, as not every data source reports observed metrics on write.
            source_count = source_df.count()
            loaded_df = connector.replace_table(source_df, schema, table)
            loaded_counts = loaded_df.agg(F.count("*"), location_count).first()
        else:
            observation = Observation()
            source_df = source_df.observe(observation, F.count("*").alias("rows"))
            loaded_df, loaded_counts = replace_table(
                source_df,
                schema,
                table,
                lambda: observation.get["rows"],
                location_count,
            )
            source_count = observation.get["rows"]
        return table, ",".join(loaded_df.columns), source_count, *loaded_counts

    report_df = create_small_dataframe(
        spark, parallel_map(spark, load_table, sources), REPORT
    )
    require_passed(
        report_df, "The load", passed=F.col("source_rows") == F.col("loaded_rows")
    )
    return report_df
