"""Entry points that run the historical reports and incremental loads on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from venuelake.plans.history import (
    bridges,
    changes,
    clubs,
    restatement,
    sketches,
    trends,
    versions,
)
from venuelake.plans.lake.snapshot import CLUBS_AND_SERVICES
from venuelake.sources.tables import read_silver, read_table
from venuelake.sources.workspace import new_work_path


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_records")


def kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily network and geography KPIs directly from the raw records."""
    return trends.kpi_trend(_read_records(spark, data_dir))


def network_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returning, missing and permanently churned clubs per day."""
    return trends.network_churn(_read_records(spark, data_dir))


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a like-for-like daily price index per tier, unaffected by club openings and closures."""
    return trends.price_index(_read_records(spark, data_dir))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every price change per club and tier."""
    return changes.price_changes(_read_records(spark, data_dir))


def promotion_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous periods in which a club ran the same promotion."""
    return changes.promotion_runs(_read_records(spark, data_dir))


def service_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the services that clubs added or removed between daily snapshots."""
    return changes.service_changes(_read_records(spark, data_dir))


def snapshots_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily point-in-time snapshots of the network, forward-filling clubs that the crawl missed."""
    return changes.snapshots_as_of(_read_records(spark, data_dir))


def club_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the SCD Type 2 club dimension."""
    return versions.load_history(
        _read_records(spark, data_dir), new_work_path(spark, "history")
    )


def upsert_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each Bronze day into the stored clubs table and return the merge outcome for each club."""
    snapshot = read_table(spark, data_dir, "silver_clubs")
    merged = clubs.upsert_clubs(
        snapshot, _read_records(spark, data_dir), new_work_path(spark, "clubs")
    )
    output_columns = [
        "location_id",
        "club_name",
        "city_state",
        "sales_available",
        "price_black",
        "scraped_at",
    ]
    return merged.select(*output_columns, "outcome")


def sync_club_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the service bridge tables from Bronze and return the merge outcome for each row."""
    initial_release = bridges.open_bridges(
        read_silver(spark, data_dir, *CLUBS_AND_SERVICES),
        new_work_path(spark, "bridges"),
    )
    return bridges.diff_bridges(
        initial_release,
        bridges.sync_bridges(initial_release, _read_records(spark, data_dir)),
    )


def restate_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition club records by scrape date and summarise the changes caused by late-arriving records."""
    restated = restatement.restate_days(
        _read_records(spark, data_dir), new_work_path(spark, "scrape_days")
    )
    return restatement.restatement_summary(restated)


def approx_distinct_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct club counts from stored daily sketches."""
    summaries = sketches.store_club_summaries(
        _read_records(spark, data_dir), new_work_path(spark, "summaries")
    )
    return sketches.estimate_distinct_clubs(summaries)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles per day and tier."""
    return sketches.price_quantiles(_read_records(spark, data_dir))


def approx_hot_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters among the club ids and cities in Bronze."""
    return sketches.find_heavy_hitters(_read_records(spark, data_dir))
