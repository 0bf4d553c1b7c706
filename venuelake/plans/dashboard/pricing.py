"""Dashboard metrics for plans, prices and promotions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelake.functions.aggregates import total
from venuelake.functions.scalars import finite_positive, is_finite
from venuelake.operators.joins import skew_aware_join, row_count
from venuelake.operators.medians import median_within_bounds, median_bounds
from venuelake.operators.ranking import top_per_key
from venuelake.plans.lake.silver import unpivot_prices
from venuelake.plans.lake.snapshot import club_ids, listed_plans
from venuelake.schemas import PRICE_COLUMNS
from venuelake.sources.tables import Datasets
from venuelake.sources.workspace import materialize

CITY_TIER = ["city_state", "tier"]


def plans_and_pricing(silver: Datasets) -> DataFrame:
    """Count distinct plans, club rows with each price tier, and club rows with no matching plan row."""
    plans = silver["club_plans"]
    plan_flags = (
        plans.filter(F.isnotnull("location_id"))
        .select("location_id", F.lit(True).alias("planned"))
        .distinct()
    )
    club_counts = skew_aware_join(
        silver["clubs"], plan_flags, ["location_id"], "left"
    ).agg(
        *(
            F.count(f"price_{tier}").alias(f"clubs_with_{tier}_price")
            for tier in ("smart", "black", "fit")
        ),
        F.count_if(F.isnull("planned")).alias("clubs_without_plans"),
    )
    return club_counts.select(
        row_count(plans.select("plan_name").distinct()).alias("total_plans"), "*"
    )


def plan_distribution(silver: Datasets) -> DataFrame:
    """Return each plan's club count, club share, city count and number of clubs offering only that plan."""
    club_plans = (
        silver["club_plans"]
        .filter("plan_name IS NOT NULL")
        .select("location_id", "plan_name")
        .distinct()
    )
    # Comparing names rather than counting rows lets both uses of club_plans share one scan and shuffle.
    per_club = club_plans.groupBy("location_id").agg(
        (F.min("plan_name") == F.max("plan_name")).alias("is_sole_plan")
    )
    club_cities = (
        silver["clubs"]
        .filter("location_id IS NOT NULL")
        .select("location_id", "city_state")
        .distinct()
    )
    # AQE only splits a skewed club's partition if both sides of the final join read directly from a shuffle.
    clubs = (
        skew_aware_join(club_cities, per_club, ["location_id"])
        .hint("rebalance")
        .withColumn("club", F.col("location_id"))
    )
    plan_counts = (
        skew_aware_join(club_plans, clubs, ["location_id"], "left")
        .groupBy("plan_name")
        .agg(
            F.count_distinct("club").alias("clubs"),
            F.count_distinct("city_state").alias("cities"),
            F.count_distinct(F.when(F.col("is_sole_plan"), F.col("club"))).alias(
                "sole_plan_clubs"
            ),
        )
    )
    share = F.try_divide("clubs", row_count(club_ids(silver))).alias("club_share")
    return plan_counts.select("plan_name", "clubs", share, "cities", "sole_plan_clubs")


def price_by_plan(silver: Datasets) -> DataFrame:
    """Compute price statistics per plan and tier across the clubs that offer the plan.

    Each club counts once, using its lowest finite positive price.
    """
    min_prices = [
        F.min(finite_positive(F.col(column))).alias(column) for column in PRICE_COLUMNS
    ]
    offers = skew_aware_join(
        listed_plans(silver),
        silver["clubs"].groupBy("location_id").agg(*min_prices),
        ["location_id"],
    )
    prices = unpivot_prices(offers, "plan_name").filter("price IS NOT NULL")
    return prices.groupBy("plan_name", "tier").agg(
        F.count("*").alias("clubs"), *_price_range()
    )


def _price_range() -> list[Column]:
    return [
        F.min("price").alias("min_price"),
        F.avg("price").alias("avg_price"),
        F.max("price").alias("max_price"),
    ]


def price_by_city(clubs: DataFrame) -> DataFrame:
    """Summarize finite prices per city and tier: range, mean, exact median and ratio to the network mean."""
    prices = unpivot_prices(clubs, "city_state").filter(is_finite("price"))
    totals = F.count("*").alias("priced"), F.sum("price").alias("price_sum")
    stats = materialize(
        prices.groupBy(*CITY_TIER).agg(
            *_price_range(), *totals, *median_bounds("price")
        )
    )
    with_medians = skew_aware_join(
        stats, median_within_bounds(prices, stats, CITY_TIER, "price"), CITY_TIER
    )
    tier_means = F.broadcast(
        stats.groupBy("tier").agg(
            (F.sum("price_sum") / F.sum("priced")).alias("network_price")
        )
    )
    return with_medians.join(tier_means, "tier").select(
        *CITY_TIER,
        F.col("row_count").alias("clubs"),
        "min_price",
        "avg_price",
        F.col("median").alias("median_price"),
        "max_price",
        F.try_divide("avg_price", "network_price").alias("network_ratio"),
    )


def cheapest_clubs(clubs: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` cheapest clubs on sale per city and tier, with ratios to the group's mean on-sale price."""
    on_sale = clubs.filter(
        F.isnotnull("location_id")
        & F.isnotnull("city_state")
        & F.col("sales_available")
    )
    prices = unpivot_prices(on_sale, "city_state", "location_id").filter(
        finite_positive(F.col("price")).isNotNull()
    )
    min_prices = prices.groupBy(*CITY_TIER, "location_id").agg(
        F.min("price").alias("price")
    )
    mean_prices = min_prices.groupBy(*CITY_TIER).agg(F.avg("price").alias("mean"))
    cheapest = top_per_key(min_prices, CITY_TIER, ["price", "location_id"], top_n).join(
        mean_prices, CITY_TIER
    )
    ratio = (F.col("price") / F.col("mean")).alias("price_ratio")
    return cheapest.select(*CITY_TIER, "place", "location_id", "price", ratio)


def promotion_summary(clubs: DataFrame) -> DataFrame:
    """Summarize each promotion's reach and its black-tier prices relative to unpromoted clubs in the same city."""
    price = finite_positive(F.col("price_black"))
    label_columns = ("promotion_name", "promotion_kind")
    unpromoted = clubs.filter(F.isnull("promotion_id") & F.isnotnull("city_state"))
    baselines = unpromoted.groupBy("city_state").agg(F.avg(price).alias("baseline"))
    promoted = clubs.filter(F.isnotnull("promotion_id"))
    per_city = promoted.groupBy("promotion_id", "city_state", *label_columns).agg(
        F.count("*").alias("clubs"),
        F.count_if("sales_available").alias("on_sale"),
        F.count(price).alias("priced"),
        F.sum(price).alias("price_sum"),
    )
    compared_count = total("priced", where=F.isnotnull("baseline"))
    return (
        skew_aware_join(per_city, baselines, ["city_state"], "left")
        .groupBy("promotion_id")
        .agg(
            *(F.min(column).alias(column) for column in label_columns),
            F.sum("clubs").alias("clubs"),
            F.sum("on_sale").alias("clubs_on_sale"),
            F.count_distinct("city_state").alias("cities"),
            compared_count.alias("compared_clubs"),
            F.try_divide(
                F.sum(F.col("price_sum") / F.col("baseline")), compared_count
            ).alias("avg_price_ratio"),
        )
    )
