"""Dashboard queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from venuelake.plans.dashboard import hours, maps, network, pricing, services
from venuelake.plans.lake.snapshot import CLUBS_AND_SERVICES
from venuelake.sources.tables import read_silver, read_table


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overview page metrics: total clubs, cities, activities, facilities and features."""
    return network.overview(read_silver(spark, data_dir, *CLUBS_AND_SERVICES))


def dashboard_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return geography page metrics: club and city counts, concentration and sales availability."""
    return network.geography(read_table(spark, data_dir, "silver_clubs"))


def dashboard_plans_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plans and pricing page metrics: counts of plans, clubs with each price tier and clubs without plans."""
    return pricing.plans_and_pricing(
        read_silver(spark, data_dir, "clubs", "club_plans")
    )


def dashboard_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return services page metrics: average services per club and schedule coverage."""
    return network.service_averages(
        read_silver(spark, data_dir, *CLUBS_AND_SERVICES, "schedules")
    )


def dashboard_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clubs for every combination of the city, franchise and plan filters."""
    return network.filter_totals(read_silver(spark, data_dir, "clubs", "club_plans"))


def city_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's club count, share of the network and rank."""
    return network.city_distribution(read_table(spark, data_dir, "silver_clubs"))


def club_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club with its service counts, plans and number of scheduled days."""
    return network.club_detail(read_silver(spark, data_dir))


def plan_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clubs and cities where each membership plan is offered."""
    return pricing.plan_distribution(
        read_silver(spark, data_dir, "clubs", "club_plans")
    )


def price_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price range and mean per tier across the clubs that offer each plan."""
    return pricing.price_by_plan(read_silver(spark, data_dir, "clubs", "club_plans"))


def price_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price range, mean, median and ratio to the network mean per city and tier."""
    return pricing.price_by_city(read_table(spark, data_dir, "silver_clubs"))


def cheapest_clubs_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three cheapest clubs on sale per city and price tier."""
    return pricing.cheapest_clubs(read_table(spark, data_dir, "silver_clubs"))


def promotion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each promotion's reach and its prices relative to unpromoted clubs in the same city."""
    return pricing.promotion_summary(read_table(spark, data_dir, "silver_clubs"))


def club_service_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the star schema into one row per club and service, including their names."""
    return services.denormalize_services(
        read_silver(spark, data_dir, *CLUBS_AND_SERVICES)
    )


def service_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the club count, club share and rank of each activity, facility and feature."""
    return services.distribution(read_silver(spark, data_dir, *CLUBS_AND_SERVICES))


def service_coverage_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each city's clubs that offer each service."""
    return services.coverage_by_city(read_silver(spark, data_dir, *CLUBS_AND_SERVICES))


def service_gaps_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each city, find services that are common in the network but not offered by any of its clubs."""
    return services.gaps_by_city(read_silver(spark, data_dir, *CLUBS_AND_SERVICES))


def service_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the club count, confidence and lift for each pair of co-occurring services."""
    return services.affinity(read_silver(spark, data_dir, *CLUBS_AND_SERVICES))


def service_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of three to five services that clubs offer together."""
    return services.bundles(read_silver(spark, data_dir, *CLUBS_AND_SERVICES))


def schedule_coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of clubs that list opening hours for each day of the week."""
    return hours.coverage_by_day(read_silver(spark, data_dir, "clubs", "schedules"))


def weekly_open_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each club's open minutes per week, accounting for overlapping and overnight intervals."""
    return hours.weekly_open_minutes(read_table(spark, data_dir, "silver_schedules"))


def open_clubs_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open clubs per city at the start of each hour of the week."""
    return hours.open_clubs_by_hour(read_silver(spark, data_dir, "clubs", "schedules"))


def free_text_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse opening hours, including Spanish phrases, into time intervals."""
    return hours.parse_opening_intervals(
        read_table(spark, data_dir, "silver_schedules")
    )


def manual_opening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse manually entered opening hours into time intervals, reporting entries that need manual review."""
    return hours.parse_opening_intervals(
        read_table(spark, data_dir, "manual_schedules")
    )


def map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute club density and sales availability per map grid cell at three zoom levels."""
    return maps.map_grid(read_table(spark, data_dir, "silver_clubs"))


def nearest_club(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each club's nearest neighbour and count its neighbours within one kilometre."""
    return maps.nearest_clubs(read_table(spark, data_dir, "silver_clubs"))


def club_market_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clubs into contiguous market areas by distance, regardless of city name."""
    return maps.market_areas(read_table(spark, data_dir, "silver_clubs"))
