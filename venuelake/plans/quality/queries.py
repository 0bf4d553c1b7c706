"""Entry points that run the data quality reports on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from venuelake.plans.lake.gold import build_gold_relations
from venuelake.plans.lake.keys import duplicated_keys, count_keys
from venuelake.plans.quality import (
    clubs,
    crawls,
    datasets,
    discovery,
    duplicates,
    identity,
    lines,
    records,
)
from venuelake.sources.releases import Release
from venuelake.sources.tables import (
    read_datasets,
    read_json_table,
    read_silver,
    read_table,
    silver_paths,
)
from venuelake.sources.workspace import new_work_path


def profile_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily Bronze row, column and id counts, and publish them with the duplicate id and null count reports."""
    line_stats = lines.compute_line_stats(
        read_json_table(spark, data_dir, "bronze_lines")
    )
    reports = {
        "day_profile": lines.profile_days(line_stats),
        "duplicated_ids": lines.find_duplicate_ids(line_stats),
        "field_nulls": lines.count_field_nulls(line_stats),
    }
    return (
        Release.current(spark, new_work_path(spark, "profile"))
        .replace(reports)
        .publish()
        .read("day_profile")
    )


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each Bronze day against the raw schema for missing fields, undeclared fields and JSON kind mismatches."""
    return lines.check_schema(
        lines.compute_line_stats(read_json_table(spark, data_dir, "bronze_lines"))
    )


def schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON paths observed in Bronze, with the dates each was first and last seen."""
    return discovery.discover_json_paths(
        read_json_table(spark, data_dir, "bronze_lines")
    )


def rejected_bronze_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bronze lines that cannot be loaded into Silver, with their text and rejection reason."""
    return lines.rejected_lines(read_json_table(spark, data_dir, "bronze_lines"))


def duplicate_location_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw club ids that occur more than once in a Bronze day."""
    return records.duplicate_location_ids(read_table(spark, data_dir, "bronze_records"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per raw field and day, before and after deduplicating to each club's latest record."""
    return records.null_profile(read_table(spark, data_dir, "bronze_records"))


def type_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw values that become null when cast, per day and field."""
    return records.type_failures(read_table(spark, data_dir, "bronze_records"))


def unmapped_nested_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report price tiers and schedule day keys that are present in the source but dropped in Silver."""
    return records.unmapped_keys(read_table(spark, data_dir, "bronze_records"))


def ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily volume change, invalid ids, replayed records and late arrivals."""
    return records.ingest_health(read_table(spark, data_dir, "bronze_records"))


def validate_silver(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate the six stored Silver datasets and return their row, column, null key and duplicate key counts."""
    silver = read_datasets(spark, silver_paths(data_dir))
    return datasets.validate(spark, silver, new_work_path(spark, "validation"), strict)


def silver_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate key values in each Silver dataset."""
    return duplicated_keys(count_keys(read_silver(spark, data_dir)))


def silver_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deterministic preview rows of the Silver datasets for the run log."""
    return datasets.build_previews(read_silver(spark, data_dir))


def failing_test_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate dimension keys and orphaned club ids that cause Gold tests to fail."""
    return datasets.find_failing_keys(
        build_gold_relations(read_silver(spark, data_dir))
    )


def crawl_page_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each crawl's pagination links lead from page 1 to a valid last page."""
    return crawls.page_chains(read_json_table(spark, data_dir, "api_pages"))


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city's spelling variants to its most frequent spelling."""
    return clubs.city_spellings(read_table(spark, data_dir, "silver_clubs"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices that are outliers for their city and tier."""
    return clubs.price_outliers(read_table(spark, data_dir, "silver_clubs"))


def misplaced_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clubs whose coordinates are missing, invalid or far from their city centre."""
    return clubs.misplaced_clubs(read_table(spark, data_dir, "silver_clubs"))


def relisted_club_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a stable identity to clubs relisted under new ids."""
    return identity.resolve_club_identities(
        read_table(spark, data_dir, "bronze_records")
    )


def fuzzy_duplicate_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate listings with different ids, for manual review."""
    return duplicates.find_likely_duplicates(
        read_table(spark, data_dir, "bronze_records")
    )


def manual_listing_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manual listings that likely duplicate a crawled club or another manual listing."""
    manual, crawled = (
        read_table(spark, data_dir, table)
        for table in ("manual_listings", "bronze_records")
    )
    return duplicates.match_manual_listings(manual, crawled)
