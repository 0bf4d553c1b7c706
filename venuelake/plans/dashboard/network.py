"""Network size and geographic distribution. Each row of the clubs dataset counts as a club, regardless of its ID."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelake.functions.aggregates import total
from venuelake.operators.joins import skew_aware_join, row_count, union_all
from venuelake.operators.ranking import rank_by_count
from venuelake.plans.lake.snapshot import SERVICE_KEY, listed_plans, service_rows
from venuelake.schemas import SERVICE_KINDS
from venuelake.sources.tables import Datasets

# Maps each dashboard filter column to the flag indicating whether a result row is grouped by it.
FILTERS = {"city_state": "by_city", "franchise": "by_franchise", "plan_name": "by_plan"}

SERVICE_COUNTS = [*SERVICE_KINDS.values(), "services"]


def _count_clubs_by(clubs: DataFrame, *keys: str) -> DataFrame:
    return clubs.groupBy(*keys).agg(
        F.count("*").alias("clubs"),
        F.count_if("sales_available").alias("clubs_on_sale"),
    )


def _count_kinds(prefix: str = "") -> list[Column]:
    return [
        F.count_if(F.col("service_kind") == kind).alias(prefix + plural)
        for kind, plural in SERVICE_KINDS.items()
    ]


def geography(clubs: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Compute club and city counts, concentration and sales availability, grouped by ``group_columns``."""
    city_club_count = F.when(F.isnotnull("city_state"), F.col("clubs"))
    city_counts = _count_clubs_by(clubs, *group_columns, "city_state")
    return city_counts.groupBy(*group_columns).agg(
        total("clubs").alias("total_clubs"),
        F.count("city_state").alias("cities_covered"),
        F.avg(city_club_count).alias("avg_clubs_per_city"),
        (F.max(city_club_count) / F.sum("clubs")).alias("top_city_share"),
        (F.sum("clubs_on_sale") / F.sum("clubs")).alias("sales_availability_rate"),
    )


def overview(silver: Datasets) -> DataFrame:
    """Count clubs and distinct cities, activities, facilities and features."""
    combined = union_all(
        [
            silver["clubs"].select("city_state"),
            service_rows(silver).select(*SERVICE_KEY),
        ]
    )
    value_counts = combined.groupBy(*combined.columns).count()
    return value_counts.agg(
        total("count", where=F.isnull("service_kind")).alias("total_clubs"),
        F.count("city_state").alias("cities_covered"),
        *_count_kinds(prefix="total_"),
    )


def city_distribution(clubs: DataFrame) -> DataFrame:
    """Return each city's club count, share of all clubs and rank."""
    city_counts = _count_clubs_by(clubs, "city_state").filter("city_state IS NOT NULL")
    return rank_by_count(
        city_counts.withColumn("club_share", F.col("clubs") / row_count(clubs)),
        "clubs",
        "city_rank",
    )


def _count_services_and_days(silver: Datasets) -> DataFrame:
    """Count distinct services (by kind and in total) and scheduled days per ``location_id``."""
    services = service_rows(silver).select("location_id", *SERVICE_KEY)
    days = silver["schedules"].select("location_id", "day_name")
    deduplicated = (
        union_all([services, days]).filter("location_id IS NOT NULL").distinct()
    )
    return deduplicated.groupBy("location_id").agg(
        *_count_kinds(),
        F.count("service_id").alias("services"),
        F.count("day_name").alias("scheduled_days"),
    )


def service_averages(silver: Datasets) -> DataFrame:
    """Compute the mean service count per club (by kind and in total) and the share of clubs with a schedule."""
    with_counts = skew_aware_join(
        silver["clubs"], _count_services_and_days(silver), ["location_id"], "left"
    )
    return with_counts.fillna(0, [*SERVICE_COUNTS, "scheduled_days"]).agg(
        *(F.avg(column).alias(f"avg_{column}_per_club") for column in SERVICE_COUNTS),
        F.avg((F.col("scheduled_days") > 0).cast("int")).alias("schedule_coverage"),
    )


def club_detail(silver: Datasets) -> DataFrame:
    """Enrich each club row with service counts, ``|``-delimited plan names and the number of scheduled days."""
    plan_names = F.array_join(F.sort_array(F.collect_list("plan_name")), "|")
    plans = listed_plans(silver).groupBy("location_id").agg(plan_names.alias("plans"))
    details = _count_services_and_days(silver).join(plans, "location_id", "full")
    return (
        skew_aware_join(silver["clubs"], details, ["location_id"], "left")
        .select(
            "location_id",
            "club_name",
            "city_state",
            "sales_available",
            *SERVICE_COUNTS,
            "plans",
            "scheduled_days",
        )
        .fillna(0, [*SERVICE_COUNTS, "scheduled_days"])
        .fillna("", ["plans"])
    )


def filter_totals(silver: Datasets) -> DataFrame:
    """Count distinct clubs for every combination of the city, franchise and plan filters.

    A club with multiple plans or rows counts once per result row. To avoid double counting, the city and
    franchise cube is computed per club first and then joined to the club's distinct plans.
    """
    club_filters = ["city_state", "franchise"]
    grouping_sets = [
        ("location_id", *subset)
        for size in range(3)
        for subset in combinations(club_filters, size)
    ]
    clubs_with_id = silver["clubs"].filter("location_id IS NOT NULL")
    club_cube = clubs_with_id.groupingSets(
        grouping_sets, "location_id", *club_filters
    ).agg(
        *((F.grouping(column) == 0).alias(FILTERS[column]) for column in club_filters),
        F.bool_or("sales_available").alias("sales_available"),
    )
    by_plan = club_cube.join(listed_plans(silver), "location_id", "left").withColumn(
        "by_plan", F.lit(True)
    )
    all_plans = club_cube.withColumn("by_plan", F.lit(False))
    return _count_clubs_by(union_all([by_plan, all_plans]), *FILTERS.values(), *FILTERS)
