"""Parse and aggregate club opening hours."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelake.functions.aggregates import total
from venuelake.functions.hours import (
    MINUTES_PER_DAY,
    extract_hours_text,
    parse_clock_interval,
    extract_closed_clauses,
    extract_open_clauses,
    parse_phrase_intervals,
    has_all_day_phrase,
    subtract_breaks,
)
from venuelake.functions.nested import struct_with
from venuelake.operators.decoding import with_column_once
from venuelake.operators.joins import skew_aware_join, row_count
from venuelake.plans.lake.snapshot import club_cities, club_ids
from venuelake.schemas import WEEKDAYS
from venuelake.sources.tables import Datasets

DAY_NAMES = list(WEEKDAYS.values())
DAY_HOURS = 24
WEEK_MINUTES = len(DAY_NAMES) * MINUTES_PER_DAY
WEEKEND_START = DAY_NAMES.index("Saturday") * MINUTES_PER_DAY


def _parse_clock_hours(schedules: DataFrame) -> DataFrame:
    """Drop rows without an id and add ``day`` (Monday = 0) and ``hours``, which is null if either fails to parse."""
    day_index = F.array_position(F.lit(DAY_NAMES), F.col("day_name")).cast("int") - 1
    df = schedules.filter(F.isnotnull("location_id")).withColumn("day", day_index)
    return with_column_once(
        df,
        "hours",
        F.when(F.col("day") >= 0, parse_clock_interval(F.col("opening_hours"))),
    )


def coverage_by_day(silver: Datasets) -> DataFrame:
    """Return the number and share of clubs that have a schedule row for each ``day_name``."""
    clubs = club_ids(silver)
    scheduled = silver["schedules"].select("location_id", "day_name").distinct()
    counts = (
        skew_aware_join(scheduled, clubs, ["location_id"], "left_semi")
        .groupBy("day_name")
        .agg(F.count("*").alias("clubs"))
    )
    return counts.withColumn("coverage", F.try_divide("clubs", row_count(clubs)))


def weekly_open_minutes(schedules: DataFrame) -> DataFrame:
    """Return each club's weekly and weekend open minutes, counting overlaps once, and its unparseable row count.

    Only the longest interval per start minute is kept before the sweep, so a club's window partition has at most
    one row per minute of the week, regardless of its input row count.
    """
    start, end = (
        F.col("day") * MINUTES_PER_DAY + F.col(f"hours.{bound}_minute")
        for bound in ("start", "end")
    )
    wrapped = F.array(
        struct_with(start=start, end=WEEK_MINUTES),
        struct_with(start=0, end=end - WEEK_MINUTES),
    )
    segments = F.when(end > WEEK_MINUTES, wrapped).otherwise(
        F.array(struct_with(start=start, end=end))
    )
    intervals = _parse_clock_hours(schedules).select("location_id", F.inline(segments))
    longest = intervals.groupBy("location_id", "start").agg(
        F.max("end").alias("end"), F.count("*").alias("rows")
    )

    preceding = (
        Window.partitionBy("location_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    trimmed = longest.withColumn(
        "new_from", F.greatest("start", F.max("end").over(preceding))
    )

    def sum_minutes_from(first_minute: int) -> Column:
        return F.sum(
            F.greatest(
                F.col("end") - F.greatest("new_from", F.lit(first_minute)), F.lit(0)
            )
        )

    return trimmed.groupBy("location_id").agg(
        sum_minutes_from(0).alias("open_minutes"),
        sum_minutes_from(WEEKEND_START).alias("weekend_minutes"),
        total("rows", where=F.isnull("start")).alias("unreadable_rows"),
    )


def open_clubs_by_hour(silver: Datasets) -> DataFrame:
    """Return the number and share of each city's clubs that are open at the start of each hour of the week.

    Each day is shuffled as a 24-bit mask per club and 24 sums per city. Hours are exploded after the last shuffle.
    """
    parsed = _parse_clock_hours(silver["schedules"]).filter(F.isnotnull("hours"))
    mask = F.expr(
        "shiftleft(1L, (hours.end_minute + 59) div 60) - shiftleft(1L, (hours.start_minute + 59) div 60)"
    )
    same_day_mask = mask.bitwiseAND(2**DAY_HOURS - 1)
    next_day_mask = F.shiftright(mask, DAY_HOURS)
    masks_by_day = F.create_map(
        "day", same_day_mask, (F.col("day") + 1) % len(DAY_NAMES), next_day_mask
    )
    exploded = parsed.select(
        "location_id", F.explode(masks_by_day).alias("day", "bits")
    ).filter(F.col("bits") != 0)
    club_days = exploded.groupBy("location_id", "day").agg(
        F.bit_or("bits").alias("bits")
    )

    cities = club_cities(silver)
    hour_counts = F.array(
        *(F.sum(F.getbit("bits", F.lit(hour))) for hour in range(DAY_HOURS))
    )
    city_days = (
        club_days.join(cities, "location_id")
        .groupBy("city_state", "day")
        .agg(hour_counts.alias("per_hour"))
    )
    with_totals = skew_aware_join(
        city_days, cities.groupBy("city_state").count(), ["city_state"]
    )
    city_hours = with_totals.select(
        "*", F.posexplode("per_hour").alias("hour_of_day", "open_clubs")
    )
    return city_hours.filter("open_clubs > 0").select(
        "city_state",
        F.get(F.lit(DAY_NAMES), "day").alias("day_name"),
        "hour_of_day",
        "open_clubs",
        (F.col("open_clubs") / F.col("count")).alias("open_share"),
    )


def parse_opening_intervals(schedules: DataFrame) -> DataFrame:
    """Parse each schedule row's clock times or Spanish phrase into intervals in minutes.

    ``reading`` is ``clock``, ``phrase``, ``all_day``, ``closed`` or ``unreadable``; the last two have null
    minutes. A split day yields one row per interval, and breaks like ``cerrado de 14 a 16`` are subtracted. Parsing
    is strict: text with an ambiguous or invalid time, or with a break but no opening hours, is ``unreadable``.
    Many clubs share the same text, so each distinct value is parsed only once.
    """
    text = F.col("opening_hours")
    open_intervals = F.col("opens")
    breaks = F.col("breaks")
    is_all_day = (F.array_size(open_intervals) == 0) & has_all_day_phrase(
        F.col("said_open")
    )
    full_day = F.array(struct_with(start_minute=0, end_minute=MINUTES_PER_DAY))
    parse_steps = {
        "clock": parse_clock_interval(text),
        "said": F.when(F.isnull("clock"), extract_hours_text(text)),
        "said_open": extract_open_clauses(F.col("said")),
        "said_closed": extract_closed_clauses(F.col("said")),
        "opens": parse_phrase_intervals(F.col("said_open")),
        "breaks": parse_phrase_intervals(F.col("said_closed")),
        "hours": F.when(is_all_day, full_day).otherwise(open_intervals),
        "phrase": subtract_breaks(F.col("hours"), breaks),
    }
    texts = schedules.select(text).distinct()
    for name, expr in parse_steps.items():
        texts = with_column_once(texts, name, expr)
    parse_status = (
        F.when(F.isnotnull("clock"), "clock")
        .when(is_all_day & (F.array_size(breaks) == 0), "all_day")
        .when(F.array_size("phrase") > 0, "phrase")
        .when(
            (F.array_size(open_intervals) + F.array_size(breaks) == 0)
            & (F.col("said_closed") != ""),
            "closed",
        )
        .otherwise("unreadable")
    )
    intervals = F.when(F.isnotnull("clock"), F.array("clock")).otherwise(
        F.col("phrase")
    )
    texts = texts.select(
        text, parse_status.alias("reading"), intervals.alias("intervals")
    )
    parsed = skew_aware_join(schedules, texts, ["opening_hours"], "left")
    return parsed.select(
        "location_id", "day_name", text, "reading", F.inline_outer("intervals")
    )
