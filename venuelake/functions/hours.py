"""Parse opening hours into intervals of ``start_minute`` and ``end_minute``, in minutes since midnight.

The start is inclusive and the end exclusive. An end at or before the start rolls over to the next day, so
``end_minute`` may be greater than 1440.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from venuelake.functions.nested import struct_with

MINUTES_PER_DAY = 24 * 60
NOON = MINUTES_PER_DAY // 2

_CLOCK = r"(?:[01]?\d|2[0-3]):[0-5]\d"
_CLOCK_RANGE = rf"\A *{_CLOCK} *- *(?:{_CLOCK}|24:00) *\z"

# The Spanish phrases that the source uses in place of clock times.
_CLOSED = r"(?iu)\b(?:cerrad[oa]s?|cerramos|no (?:abre|abrimos)|sin servicio|(?:descanso|excepto)(?= de \d))\b"
_OPEN = r"\b(?:abiert[oa]s?|(?<!no )abrimos)\b"
_ALL_DAY = r"(?iu)(?<!\blas |\ba )\b24 ?(?:horas|hrs?|hs?|/ ?7)\b|\b(?:abierto las 24|todo el d[ií]a|siempre abierto)\b"
_AM_SUFFIX = r"a\.? ?m\b\.?|de la (?:ma[ñn]ana|madrugada)"
_PM_SUFFIX = r"p\.? ?m\b\.?|de la (?:tarde|noche)"
_NUMERIC_TIME = r"\d\d?(?:[:.h]\d\d)?(?!\d)(?: ?(?:horas|hrs?|hs?)\b\.?)?"
_TIME = (
    rf"(?:mediod[ií]a|medianoche|{_NUMERIC_TIME}(?: ?(?:{_AM_SUFFIX}|{_PM_SUFFIX}))?)"
)
_RANGE_SEPARATOR = r" ?(?:[-–—]|al?\b|hasta\b)(?: (?:las?|el)\b)? ?"
_PHRASE_RANGE = rf"(?iu)(?<![\d:.])({_TIME}){_RANGE_SEPARATOR}({_TIME})(?!:?\d)"

# An hour from 1 to 12 with no AM/PM marker.
_AMBIGUOUS_TIME = r"^(?:[1-9]|1[0-2])(?:[:.]\d\d)?$"

# Patterns indicating that a clause's numbers are dates, rooms, ages or phone numbers rather than times.
_MONTH = "enero|febrero|marzo|abril|mayo|junio|julio|agosto|sep?tiembre|octubre|noviembre|diciembre"
_NON_TIME_NOUNS = "salas?|aulas?|pisos?|plantas?|local(?:es)?|puertas?|años|edad(?:es)?|tel(?:[eé]fono)?"
_NOT_HOURS = (
    rf"(?iu)\b(?:{_MONTH}|{_NON_TIME_NOUNS}|del \d\d? al|(?!24/7)\d\d?/\d\d?)\b"
)

# A clause that ends in "closed"; or "closed" with times, up to the next "open"; or "closed" and the rest of its clause.
_CLOSED_CLAUSE = rf"(?<![^,])[^,]*{_CLOSED}[ .]*(?![^,])|{_CLOSED}(?:[^,]*?(?:\d|medi[oa]).*?(?={_OPEN}|\z)|[^,]*)"


def _interval(start: Column, end: Column) -> Column:
    return struct_with(
        start_minute=start,
        end_minute=F.when(end > start, end).otherwise(end + MINUTES_PER_DAY),
    )


def parse_clock_interval(text: Column) -> Column:
    """Parse a plain time range such as ``5:00 - 22:30`` into an interval. Return null for any other text."""

    def parse_minutes(side: int) -> Column:
        time_text = F.substring_index(text, "-", side)
        hour, minute = (
            F.substring_index(time_text, ":", part).try_cast("int") for part in (1, -1)
        )
        return 60 * hour + minute

    return F.when(
        text.rlike(_CLOCK_RANGE), _interval(parse_minutes(1), parse_minutes(-1))
    )


def extract_hours_text(text: Column) -> Column:
    """Normalize whitespace and drop clauses unrelated to opening hours, such as ``del 1 al 15 de agosto``."""
    clauses = F.split(
        F.regexp_replace(F.regexp_replace(text, r"\p{M}", ""), r"[\s\h\v]+", " "),
        "[,;]",
    )
    return F.array_join(
        F.filter(clauses, lambda clause: ~clause.rlike(_NOT_HOURS)), ","
    )


def extract_open_clauses(text: Column) -> Column:
    """Remove the clauses that describe closures from the output of ``extract_hours_text``."""
    return F.regexp_replace(text, _CLOSED_CLAUSE, ",")


def extract_closed_clauses(text: Column) -> Column:
    """Extract the clauses that describe closures from the output of ``extract_hours_text``; empty if there are none."""
    return F.array_join(F.regexp_extract_all(text, F.lit(_CLOSED_CLAUSE), 0), ",")


def has_all_day_phrase(text: Column) -> Column:
    """Check whether the text contains an all-day phrase such as ``24 horas``."""
    return text.rlike(_ALL_DAY)


def _parse_phrase_minutes(time_text: Column) -> Column:
    """Parse a free-text time into minutes, up to 1440 for midnight. Return null if the time is invalid."""
    hour = F.regexp_extract(time_text, r"^\d+", 0).try_cast("int")
    minute = F.coalesce(
        F.regexp_extract(time_text, r"^\d+\D(\d\d)", 1).try_cast("int"), F.lit(0)
    )
    is_after_midnight = time_text.rlike("(?i)noche") & ((hour == 12) | (hour < 6))
    hour = (
        F.when(time_text.rlike("(?i)^mediod"), 12)
        .when(time_text.rlike("(?i)^medianoche"), 24)
        .when(hour > 12, F.when(~time_text.rlike("(?i)m"), hour))
        .when(time_text.rlike(f"(?iu){_AM_SUFFIX}") | is_after_midnight, hour % 12)
        .when(time_text.rlike(f"(?iu){_PM_SUFFIX}"), hour % 12 + 12)
        .otherwise(hour)
    )
    return F.when(
        (minute < 60) & (60 * hour + minute <= MINUTES_PER_DAY), 60 * hour + minute
    )


def parse_phrase_intervals(text: Column) -> Column:
    """All intervals that a phrase names, like ``de 6 a.m. a 1 p.m. y de 4 a 9 p.m.``.

    An interval is null if a time is impossible, or if a bare hour may well mean the afternoon, as the 5 in
    ``de 9 a 5`` and the 4 in ``de 8 a 12 y de 4 a 8``.
    """

    def parse_range(range_text: Column) -> Column:
        start_text, end_text = (
            F.regexp_extract(range_text, _PHRASE_RANGE, group) for group in (1, 2)
        )
        start = _parse_phrase_minutes(start_text) % MINUTES_PER_DAY
        end = _parse_phrase_minutes(end_text)
        return struct_with(first=start_text, second=end_text, start=start, end=end)

    def append_interval(acc: Column, time_range: Column) -> Column:
        start_text, end_text, start, end = (
            time_range[name] for name in ("first", "second", "start", "end")
        )
        # In "4 a 9 p.m." the start inherits the PM marker from the end.
        inherits_pm = (
            start_text.rlike(_AMBIGUOUS_TIME)
            & end_text.rlike(f"(?iu){_PM_SUFFIX}")
            & (start + NOON < end)
        )
        is_reversed = (
            (end <= start)
            & (start < end + NOON)
            & ~start_text.rlike(r"^(?:1[3-9]|2\d)")
        )
        starts_before_previous = start_text.rlike(_AMBIGUOUS_TIME) & (
            start < F.try_element_at(acc, F.lit(-1))["start_minute"]
        )
        is_unresolved = F.isnull(start + end) | (
            end_text.rlike(_AMBIGUOUS_TIME) & (is_reversed | starts_before_previous)
        )
        interval = _interval(F.when(inherits_pm, start + NOON).otherwise(start), end)
        return F.array_append(acc, F.when(is_unresolved, None).otherwise(interval))

    empty_intervals = F.array().cast(
        "array<struct<start_minute: int, end_minute: int>>"
    )
    return F.aggregate(
        F.transform(F.regexp_extract_all(text, F.lit(_PHRASE_RANGE), 0), parse_range),
        empty_intervals,
        append_interval,
    )


def subtract_breaks(intervals: Column, breaks: Column) -> Column:
    """Merge overlapping or adjacent intervals and subtract the breaks, which may fall after midnight.

    Return null if any interval or break is null, or if a break overlaps no interval, which indicates that one of
    the two was parsed incorrectly.
    """

    def overlaps(break_interval: Column, start: Column, end: Column) -> Column:
        day_offsets = F.lit([-MINUTES_PER_DAY, 0, MINUTES_PER_DAY])
        return F.exists(
            day_offsets,
            lambda offset: (break_interval["start_minute"] + offset < end)
            & (start < break_interval["end_minute"] + offset),
        )

    def is_open(minute: Column) -> Column:
        in_interval = F.exists(
            intervals,
            lambda interval: (interval["start_minute"] <= minute)
            & (minute < interval["end_minute"]),
        )
        return in_interval & ~F.exists(
            breaks, lambda break_interval: overlaps(break_interval, minute, minute + 1)
        )

    def overlaps_any_interval(break_interval: Column) -> Column:
        return F.exists(
            intervals,
            lambda interval: overlaps(
                break_interval, interval["start_minute"], interval["end_minute"]
            ),
        )

    endpoints = F.concat(
        *(
            spans[field]
            for spans in (intervals, breaks)
            for field in ("start_minute", "end_minute")
        )
    )
    two_day_endpoints = F.transform(
        endpoints,
        lambda minute: F.array(
            minute % MINUTES_PER_DAY, minute % MINUTES_PER_DAY + MINUTES_PER_DAY
        ),
    )
    boundaries = F.sort_array(F.array_distinct(F.flatten(two_day_endpoints)))
    starts = F.filter(boundaries, lambda minute: is_open(minute) & ~is_open(minute - 1))
    ends = F.filter(boundaries, lambda minute: is_open(minute - 1) & ~is_open(minute))
    is_valid = F.forall(intervals, lambda interval: F.isnotnull(interval)) & F.forall(
        breaks, overlaps_any_interval
    )
    return F.when(
        is_valid,
        F.zip_with(
            starts,
            ends,
            lambda start, end: struct_with(start_minute=start, end_minute=end),
        ),
    )
