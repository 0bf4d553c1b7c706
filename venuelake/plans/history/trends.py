"""Daily network-wide trend metrics.

Records are aggregated to one row per day, or per day and tier, before any unpartitioned window is applied, so
those windows stay small regardless of the network's size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelake.functions.nested import struct_with
from venuelake.operators.days import build_calendar, trailing_days_window
from venuelake.operators.joins import union_all
from venuelake.plans.dashboard.network import geography
from venuelake.plans.history.changes import club_snapshot_window
from venuelake.plans.lake.cleaning import get_daily_records, typed
from venuelake.schemas import DAY_COLUMN, PRICE_COLUMNS, PRICE_TIERS

INDEX_START = 100


def kpi_trend(records: DataFrame) -> DataFrame:
    """Compute geography KPIs for each day with clubs, plus a seven-day moving average of the club count."""
    daily_kpis = geography(
        get_daily_records(records, ["city_state", "sales_available"]), [DAY_COLUMN]
    )
    return daily_kpis.withColumn(
        "avg_clubs_7d", F.avg("total_clubs").over(trailing_days_window(DAY_COLUMN, 7))
    )


def network_churn(records: DataFrame) -> DataFrame:
    """Count each day's listed, new and returning clubs, and those newly missing or permanently churned."""
    club_window = club_snapshot_window()
    listings = records.select(DAY_COLUMN, typed("location_id")).distinct()
    listings = listings.withColumns(
        {
            "seen_before": F.lag(DAY_COLUMN).over(club_window),
            "seen_next": F.lead(DAY_COLUMN).over(club_window),
        }
    )
    listings = listings.join(
        F.broadcast(build_calendar(records, DAY_COLUMN)), DAY_COLUMN
    )

    def count_clubs_if(condition: Column) -> Column:
        return F.count_if(F.isnotnull("location_id") & condition)

    daily_counts = listings.groupBy(DAY_COLUMN).agg(
        F.count("location_id").alias("clubs"),
        count_clubs_if(F.isnull("seen_before")).alias("new_clubs"),
        count_clubs_if(F.col("seen_before") < F.col("previous_day")).alias(
            "returned_clubs"
        ),
        count_clubs_if(~F.equal_null("seen_next", "next_day")).alias("missing_clubs"),
        count_clubs_if(F.isnull("seen_next")).alias("gone_clubs"),
    )
    # Shift churn counts from the last day a club was listed to the first day it is absent.
    date_window = Window.orderBy(DAY_COLUMN)
    return daily_counts.withColumns(
        {
            name: F.lag(name, 1, 0).over(date_window)
            for name in ("missing_clubs", "gone_clubs")
        }
    )


def price_index(records: DataFrame) -> DataFrame:
    """Compute a chained Jevons index (base 100) per tier, from clubs priced on both a day and the previous day."""
    calendar = build_calendar(records, DAY_COLUMN)
    club_window = club_snapshot_window()

    def compute_log_ratio(tier: str) -> Column:
        # ln returns null for zero or negative prices.
        log_price = F.ln(f"price_{tier}")
        return (log_price - F.lag(log_price).over(club_window)).alias(tier)

    log_ratios = get_daily_records(records, PRICE_COLUMNS).select(
        DAY_COLUMN,
        F.lag(DAY_COLUMN).over(club_window).alias("previous_day"),
        *map(compute_log_ratio, PRICE_TIERS),
    )
    matched = log_ratios.join(
        F.broadcast(calendar), [DAY_COLUMN, "previous_day"], "left_semi"
    )
    tier_aggs = [
        struct_with(
            tier=tier,
            matched_clubs=F.count(tier),
            log_factor=F.coalesce(F.avg(tier), F.lit(0.0)),
        )
        for tier in PRICE_TIERS
    ]
    daily_factors = (
        union_all([matched, calendar])
        .groupBy(DAY_COLUMN)
        .agg(F.array(*tier_aggs).alias("tiers"))
    )
    cumulative_log_factor = F.sum("log_factor").over(
        Window.partitionBy("tier").orderBy(DAY_COLUMN)
    )
    return (
        daily_factors.select(DAY_COLUMN, F.inline("tiers"))
        .withColumns(
            {
                "daily_factor": F.exp("log_factor"),
                "index_value": INDEX_START * F.exp(cumulative_log_factor),
            }
        )
        .drop("log_factor")
    )
