"""Detect city spellings, prices and coordinates in the clubs dataset that would distort the dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelake.functions.geo import (
    chord_to_arc_km,
    chord_distance,
    is_valid_position,
    to_cartesian,
)
from venuelake.functions.scalars import is_finite
from venuelake.functions.text import fold_text
from venuelake.operators.joins import skew_aware_join
from venuelake.operators.medians import median_per_key
from venuelake.plans.lake.silver import unpivot_prices
from venuelake.plans.lake.snapshot import POSITION_COLUMNS

MIN_PRICES_FOR_OUTLIERS = 5
OUTLIER_FACTOR = 2

MIN_POSITIONS_FOR_CENTRE = 3
FAR_KM = 250


def city_spellings(clubs: DataFrame) -> DataFrame:
    """Map each city spelling to its normalized ``city_key`` and the most frequent spelling for that key."""
    spellings = (
        clubs.filter(F.isnotnull("city_state"))
        .groupBy("city_state")
        .agg(F.count("*").alias("clubs"))
    )
    keyed = spellings.withColumn("city_key", fold_text(F.col("city_state"))).filter(
        F.col("city_key") != ""
    )
    cities = keyed.groupBy("city_key").agg(
        F.min(F.struct(-F.col("clubs"), "city_state"))["city_state"].alias(
            "canonical_city"
        ),
        F.sum("clubs").alias("city_clubs"),
    )
    return skew_aware_join(keyed, cities, ["city_key"]).select(
        "city_state", "city_key", "canonical_city", "clubs", "city_clubs"
    )


def price_outliers(clubs: DataFrame) -> DataFrame:
    """Return prices above twice or below half the median for their city and tier, in groups of at least five prices."""
    group_keys = ["city_state", "tier"]
    price = F.col("price")
    median = F.col("median")
    prices = unpivot_prices(
        clubs.filter(F.isnotnull("city_state")), "location_id", "city_state"
    ).filter(is_finite(price))
    medians = median_per_key(prices, group_keys, "price").filter(
        (F.col("row_count") >= MIN_PRICES_FOR_OUTLIERS) & (median > 0)
    )
    outliers = skew_aware_join(prices, medians, group_keys).filter(
        ~price.between(median / OUTLIER_FACTOR, median * OUTLIER_FACTOR)
    )
    ratio = (price / median).alias("price_ratio")
    return outliers.select(
        "location_id", *group_keys, price, median.alias("median_price"), ratio
    )


def city_centres(clubs: DataFrame) -> DataFrame:
    """Compute the ``centre`` point (median latitude and longitude) of each city with at least three valid positions."""
    geolocated = clubs.filter(
        F.isnotnull("city_state") & is_valid_position(*POSITION_COLUMNS)
    )
    coordinates = geolocated.unpivot("city_state", POSITION_COLUMNS, "axis", "degrees")
    medians = median_per_key(coordinates, ["city_state", "axis"], "degrees")
    by_city = medians.filter(F.col("row_count") >= MIN_POSITIONS_FOR_CENTRE).groupBy(
        "city_state"
    )
    latitude, longitude = (
        F.max(F.when(F.col("axis") == axis, F.col("median")))
        for axis in POSITION_COLUMNS
    )
    return by_city.agg(to_cartesian(latitude, longitude).alias("centre"))


def misplaced_clubs(clubs: DataFrame) -> DataFrame:
    """Return clubs whose position is ``missing``, ``invalid``, or ``far`` from their city centre."""
    is_valid = is_valid_position(*POSITION_COLUMNS)
    joined = skew_aware_join(clubs, city_centres(clubs), ["city_state"], "left")
    joined = joined.withColumn(
        "distance_km",
        F.when(
            is_valid,
            chord_to_arc_km(
                chord_distance(to_cartesian(*POSITION_COLUMNS), F.col("centre"))
            ),
        ),
    )
    problem = (
        F.when(F.isnull("latitude") | F.isnull("longitude"), "missing")
        .when(~is_valid, "invalid")
        .when(F.col("distance_km") > FAR_KM, "far")
    )
    return joined.select(
        "location_id", "city_state", problem.alias("problem"), "distance_km"
    ).dropna(subset="problem")
