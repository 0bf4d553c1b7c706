"""DuckDB SQL equivalents of this package's column functions, used to build the ``sql`` modules."""

from venuelake.schemas import LOCAL_ZONE

VALID_POSITION = "(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude, longitude) <> (0, 0))"


def _trim_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^[[:space:]]+|[[:space:]]+$', '', 'g')"


def integer(text: str) -> str:
    """Return SQL that parses text as a 64-bit integer, or null if invalid."""
    return (
        f"TRY_CAST(regexp_extract({_trim_whitespace(text)}, '^[+-]?[0-9]+$') AS BIGINT)"
    )


def number(text: str) -> str:
    """Return SQL that parses text as a finite double, or null if invalid."""
    pattern = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
    value = f"TRY_CAST(regexp_extract({_trim_whitespace(text)}, '{pattern}') AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def flag(text: str) -> str:
    """Return SQL that parses text as a boolean, or null if invalid."""
    normalized = f"lower({_trim_whitespace(text)})"
    return f"""CASE WHEN {normalized} IN ('true', 't', 'yes', 'y', '1') THEN true
        WHEN {normalized} IN ('false', 'f', 'no', 'n', '0') THEN false END"""


def instant(text: str) -> str:
    """Return SQL that parses ISO-8601 text as a UTC timestamp, or null if invalid."""
    time_pattern = (
        r"((?:[01]\d|2[0-3]):\d\d)(:\d\d(?:\.\d+)?)?(?:Z|([+-])(\d\d)(?::?(\d\d))?)?"
    )

    def extract_group(group: int, default: str) -> str:
        extracted = rf"regexp_extract({_trim_whitespace(text)}, '^(\d\d\d\d-\d\d-\d\d)(?:[T ]{time_pattern})?$', {group})"
        return f"coalesce(nullif({extracted}, ''), '{default}')"

    local_ts = f"TRY_CAST({extract_group(1, '?')} || ' ' || {extract_group(2, '00:00')} || {extract_group(3, ':00')} AS TIMESTAMP)"
    return f"({local_ts} - to_minutes(({extract_group(4, '+')} || '1')::INT * (60 * {extract_group(5, '0')}::INT + {extract_group(6, '0')}::INT)))"


def local_date(utc_ts: str) -> str:
    """Return SQL that converts a UTC timestamp to its local business date."""
    return f"timezone('{LOCAL_ZONE}', timezone('UTC', {utc_ts}))::DATE"


def json_object(text: str) -> str:
    """Return SQL that parses text as a single JSON object, or null if it is not one."""
    return f"CASE WHEN json_valid({text}) AND regexp_matches({text}, '^[[:space:]]*[{{]') THEN {text}::JSON END"


def distance_km(a: str, b: str) -> str:
    """Return SQL for the haversine distance in km between two rows with latitude and longitude columns."""
    return f"""2 * 6371 * asin(least(1, sqrt(pow(sin(radians({a}.latitude - {b}.latitude) / 2), 2)
        + cos(radians({a}.latitude)) * cos(radians({b}.latitude))
        * pow(sin(radians({a}.longitude - {b}.longitude) / 2), 2))))"""
