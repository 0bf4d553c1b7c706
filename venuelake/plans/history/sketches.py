"""Approximate aggregations using mergeable sketches whose size is bounded regardless of data volume."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuelake.operators.days import trailing_days_window
from venuelake.plans.lake.cleaning import get_daily_records, typed
from venuelake.plans.lake.silver import unpivot_prices
from venuelake.schemas import DAY_COLUMN, PRICE_COLUMNS
from venuelake.sources.releases import Release
from venuelake.sources.workspace import materialize

# 2 ** 16 HyperLogLog registers: a standard error of 0.4% in at most 64 KiB per day.
REGISTER_BITS = 16

PERCENTILES = (10, 50, 90, 99)

# Gives a rank error of 0.05%.
QUANTILE_ACCURACY = 2000

HEAVY_HITTER_FIELDS = ("location_id", "city_state")

# This many counters keep the estimation error below 0.1% of the row count. A 0.75% threshold therefore
# reports every value with at least 1% of the rows and none with less than 0.5%.
HEAVY_HITTER_COUNTERS = 4096
HEAVY_HITTER_MIN_SHARE = 0.0075


def store_club_summaries(records: DataFrame, root: str) -> DataFrame:
    """Upsert a record count and HyperLogLog sketch for each day in ``records``, and return all stored summaries."""
    sketch = F.hll_sketch_agg(typed("location_id"), REGISTER_BITS)
    summaries = records.groupBy(DAY_COLUMN).agg(
        F.count("*").alias("records"), sketch.alias("sketch")
    )
    release = Release.current(records.sparkSession, root)
    if release.number:
        summaries = materialize(summaries)
        summaries = summaries.unionByName(
            release.read("summaries").join(summaries, DAY_COLUMN, "left_anti")
        )
    return release.replace({"summaries": summaries}).publish().read("summaries")


def estimate_distinct_clubs(summaries: DataFrame) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct club counts."""
    merged_sketch = F.hll_union_agg("sketch")
    return summaries.select(
        DAY_COLUMN,
        "records",
        F.hll_sketch_estimate("sketch").alias("clubs_day"),
        F.hll_sketch_estimate(
            merged_sketch.over(trailing_days_window(DAY_COLUMN, 7))
        ).alias("clubs_week"),
        F.hll_sketch_estimate(merged_sketch.over(Window.orderBy(DAY_COLUMN))).alias(
            "clubs_to_date"
        ),
    )


def price_quantiles(records: DataFrame) -> DataFrame:
    """Estimate price percentiles per day and tier, ignoring missing or unparseable prices."""
    prices = unpivot_prices(
        get_daily_records(records, PRICE_COLUMNS), DAY_COLUMN
    ).filter("price IS NOT NULL")
    estimates = F.percentile_approx(
        "price", [percentile / 100 for percentile in PERCENTILES], QUANTILE_ACCURACY
    )
    quantiles = [
        estimates[index].alias(f"p{percentile}")
        for index, percentile in enumerate(PERCENTILES)
    ]
    return prices.groupBy(DAY_COLUMN, "tier").agg(
        F.count("*").alias("clubs"), *quantiles
    )


def find_heavy_hitters(records: DataFrame) -> DataFrame:
    """Find the raw ids and cities that account for about 1% of all rows or more, in one pass with fixed memory."""
    # There can be at most 1 / HEAVY_HITTER_MIN_SHARE heavy hitters, so a k twice that size covers all of them.
    top_k_exprs = [
        F.expr(
            f"approx_top_k({field}, {int(2 / HEAVY_HITTER_MIN_SHARE)}, {HEAVY_HITTER_COUNTERS})"
        ).alias(field)
        for field in HEAVY_HITTER_FIELDS
    ]
    return (
        records.agg(F.count("*").alias("records"), *top_k_exprs)
        .unpivot("records", list(HEAVY_HITTER_FIELDS), "field_name", "top")
        .select(
            "records",
            "field_name",
            F.inline("top").alias("field_value", "estimated_rows"),
        )
        .filter(
            F.isnotnull("field_value")
            & (F.col("estimated_rows") >= HEAVY_HITTER_MIN_SHARE * F.col("records"))
        )
        .drop("records")
    )
