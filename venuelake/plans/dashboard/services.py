"""Dashboard metrics for activities, facilities and features. Each distinct non-null ID counts as one club."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelake.operators.itemsets import find_frequent_itemsets, count_pairs
from venuelake.operators.joins import skew_aware_join, row_count
from venuelake.operators.ranking import latest_per_key, rank_by_count
from venuelake.plans.lake import snapshot
from venuelake.plans.lake.snapshot import SERVICE_KEY
from venuelake.sources.tables import Datasets
from venuelake.sources.workspace import materialize

# Minimum support for common services and frequent bundles, expressed as 1 in N clubs.
COMMON_SUPPORT_DIVISOR = 5
BUNDLE_SUPPORT_DIVISOR = 10

MIN_BUNDLE_SIZE, MAX_BUNDLE_SIZE = 3, 5


def _count_clubs_by(df: DataFrame, *keys: str, name: str = "clubs") -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def denormalize_services(silver: Datasets) -> DataFrame:
    """Denormalize the star schema into one row per club and service, including their names.

    Uses each club's latest row and each service's most frequent name, so that duplicate IDs and name
    variants do not cause join fan-out.
    """
    clubs_with_id = silver["clubs"].filter("location_id IS NOT NULL")
    clubs = latest_per_key(
        clubs_with_id, ["location_id"], ["scraped_at", "club_name", "city_state"]
    )
    club_services = skew_aware_join(
        snapshot.listed_services(silver), clubs, ["location_id"]
    )
    enriched = skew_aware_join(
        club_services, snapshot.canonical_services(silver), SERVICE_KEY
    )
    return enriched.select(
        "location_id",
        "club_name",
        "city_state",
        *SERVICE_KEY,
        "service_name",
        "service_icon_slug",
    )


def distribution(silver: Datasets) -> DataFrame:
    """Return each service's club count, share of all clubs and rank within its kind."""
    club_counts = _count_clubs_by(snapshot.offered_services(silver), *SERVICE_KEY)
    with_counts = (
        snapshot.service_names(silver)
        .join(club_counts, SERVICE_KEY, "left")
        .fillna(0, ["clubs"])
    )
    with_shares = with_counts.withColumn(
        "club_share", F.try_divide("clubs", row_count(snapshot.club_ids(silver)))
    )
    return rank_by_count(
        materialize(with_shares), "clubs", "service_rank", within=["service_kind"]
    )


def coverage_by_city(silver: Datasets) -> DataFrame:
    """For each service offered in a city, compute the share of the city's clubs that offer it."""
    cities = snapshot.club_cities(silver)
    counts = _count_clubs_by(
        snapshot.listed_services(silver).join(cities, "location_id"),
        "city_state",
        *SERVICE_KEY,
    )
    with_totals = skew_aware_join(
        counts, _count_clubs_by(cities, "city_state", name="city_clubs"), ["city_state"]
    )
    coverage = (F.col("clubs") / F.col("city_clubs")).alias("coverage")
    with_names = skew_aware_join(
        with_totals, snapshot.service_names(silver), SERVICE_KEY
    )
    return with_names.select(
        "city_state", *SERVICE_KEY, "service_name", "clubs", "city_clubs", coverage
    )


def gaps_by_city(silver: Datasets) -> DataFrame:
    """For each city, find services that are common in the network but not offered by any of its clubs.

    A scalar subquery collects the common services into one array. It does not grow with the network:
    its length is at most five times the average number of services per club.
    """
    num_clubs = snapshot.club_ids(silver).count()
    cities = snapshot.club_cities(silver)
    common = _count_clubs_by(snapshot.offered_services(silver), *SERVICE_KEY).filter(
        F.col("clubs") * COMMON_SUPPORT_DIVISOR >= num_clubs
    )
    common = materialize(
        common.select(*SERVICE_KEY, (F.col("clubs") / num_clubs).alias("network_share"))
    )
    city_counts = _count_clubs_by(cities, "city_state", name="city_clubs")
    with_common_services = city_counts.withColumn(
        "common", common.agg(F.collect_list(F.struct("*"))).scalar()
    )
    expected = with_common_services.select(
        "city_state", "city_clubs", F.inline("common")
    )
    offered = skew_aware_join(
        snapshot.listed_services(silver), common, SERVICE_KEY, "left_semi"
    ).join(cities, "location_id")
    actual = offered.select("city_state", *SERVICE_KEY).distinct()
    return expected.join(actual, actual.columns, "left_anti")


def affinity(silver: Datasets) -> DataFrame:
    """Compute the club count, confidence and lift for each pair of co-occurring services, in both directions."""
    basket_items = materialize(snapshot.service_baskets(silver))
    num_clubs = snapshot.club_ids(silver).count()
    directions = F.create_map("item_a", "item_b", "item_b", "item_a")
    pairs = count_pairs(basket_items, num_clubs).select(
        F.explode(directions).alias("service_a", "service_b"), "baskets"
    )
    for side in "ab":
        pairs = skew_aware_join(
            pairs,
            _count_clubs_by(basket_items, "item").toDF(
                f"service_{side}", f"clubs_{side}"
            ),
            [f"service_{side}"],
        )
    confidence = F.col("baskets") / F.col("clubs_a")
    return pairs.select(
        "service_a",
        "service_b",
        F.col("baskets").alias("clubs_both"),
        confidence.alias("confidence"),
        (confidence * num_clubs / F.col("clubs_b")).alias("lift"),
    )


def bundles(silver: Datasets) -> DataFrame:
    """Find frequent itemsets of three to five services offered together by at least 10% of clubs."""
    basket_items = materialize(snapshot.service_baskets(silver))
    num_clubs = snapshot.club_ids(silver).count()
    itemsets = find_frequent_itemsets(
        basket_items,
        num_clubs,
        math.ceil(num_clubs / BUNDLE_SUPPORT_DIVISOR),
        MAX_BUNDLE_SIZE,
    )
    return itemsets.filter(F.array_size("items") >= MIN_BUNDLE_SIZE).select(
        F.array_join("items", ",").alias("bundle"),
        F.array_size("items").alias("bundle_size"),
        F.col("baskets").alias("clubs"),
        (F.col("baskets") / num_clubs).alias("club_share"),
    )
