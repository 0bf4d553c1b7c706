"""Manage warehouse schemas and tables in the session catalog or through an external connector."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from venuelake.operators.checks import CheckFailed
from venuelake.sources.files import generate_unique_name
from venuelake.sources.workspace import store, new_work_path

# Table comment that identifies tables created by this module.
LOADED_COMMENT = "Loaded from Silver"


def quote_identifier(name: str) -> str:
    """Quote and escape a name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def qualify_name(schema: str, name: str) -> str:
    """Return the quoted, schema-qualified name of a table or view."""
    return f"{quote_identifier(schema)}.{quote_identifier(name)}"


def ensure_schema(spark: SparkSession, schema: str, location: str) -> None:
    """Create the schema at ``location`` if it does not exist."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(schema)} LOCATION :location",
        {"location": str(location)},
    )


def create_temp_schema(spark: SparkSession) -> str:
    """Create a new schema in shared storage for a single run's tables."""
    schema = generate_unique_name("warehouse")
    ensure_schema(spark, schema, new_work_path(spark, "warehouse"))
    return schema


def replace_table(
    rows: DataFrame,
    schema: str,
    table: str,
    expected_rows: int | Callable[[], int],
    *aggregates: Column,
) -> tuple[DataFrame, Row]:
    """Create or replace a catalog table. Return it with its row count and ``aggregates``, read back in one pass.

    The rows are written to a new directory and their count is validated before the table location is switched, so a
    failed load leaves the old data readable and an interrupted load never blocks a retry. A table that has a different
    schema, or was not created by this module, is dropped and recreated in that final step.
    ``expected_rows`` may be a callable, evaluated after the write, for a source that is counted as it is copied.
    """
    spark = rows.sparkSession
    qualified_name = qualify_name(schema, table)
    location = f"{unquote(spark.catalog.getDatabase(quote_identifier(schema)).locationUri)}/{generate_unique_name(table.lower())}"
    staged = store(rows, location)
    stats = staged.agg(F.count("*"), *aggregates).first()
    expected_count = expected_rows() if callable(expected_rows) else expected_rows
    if stats[0] != expected_count:
        raise CheckFailed(
            f"The load of {table} wrote {stats[0]} of {expected_count} rows, and the table stays as it is"
        )
    created_by_loader = (
        spark.catalog.tableExists(qualified_name)
        and spark.catalog.getTable(qualified_name).description == LOADED_COMMENT
    )
    if created_by_loader and spark.table(qualified_name).dtypes == staged.dtypes:
        spark.sql(
            f"ALTER TABLE {qualified_name} SET LOCATION :location",
            {"location": location},
        )
    else:
        spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        spark.catalog.createTable(
            qualified_name, location, "parquet", staged.schema, LOADED_COMMENT
        )
    loaded = spark.table(qualified_name)
    if set(loaded.inputFiles()) != set(staged.inputFiles()):
        raise CheckFailed(
            f"After its load, {table} does not consist of the files that were counted"
        )
    return loaded, stats


@dataclass(frozen=True)
class WarehouseConnector:
    """Connector to an external warehouse, using a Spark data source such as ``jdbc`` with its URL and credentials."""

    source: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_option: str = "dbtable"

    def replace_table(self, rows: DataFrame, schema: str, table: str) -> DataFrame:
        """Create or replace a table and return a DataFrame that reads it back."""
        options = {**self.options, self.table_option: f"{schema}.{table}"}
        rows.write.format(self.source).options(**options).mode("overwrite").save()
        return rows.sparkSession.read.format(self.source).options(**options).load()
