"""Strict JSON validation checks that Spark's lenient parser does not provide on its own."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from venuelake.schemas import TEXT, struct_of

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# Spark's JSON parser is limited to 1,000 nesting levels, and ``wrap_in_envelope`` uses two of them.
MAX_DEPTH = 998

# The opening quote of a string that starts with a literal or Unicode-escaped bracket.
_JSON_LIKE_STRING_START = r'"(?=[{\[]|\\u00[57][bB])'

# Standard JSON tokens. The number pattern excludes the leading minus sign.
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"


def parse_json(text: Column, data_type: DataType) -> Column:
    """Parse standard JSON as ``data_type``. A top-level ``misfit`` field captures the text of corrupt records."""
    return F.from_json(text, data_type, _OPTIONS)


def wrap_in_envelope(text: Column) -> Column:
    """Wrap the text in a JSON envelope used to verify that it is exactly one value.

    ``from_json`` ignores anything after the first value, so the text is placed in an array between two sentinels.
    The sentinel is the text's own hash, which the text cannot contain. Both are parsed at the expected positions
    only if exactly one complete value lies between them, so a single parse both validates and reads the text.
    """
    sentinel = _envelope_sentinel(text)
    return F.concat(
        F.lit('{"parts":[{"_seal":'),
        sentinel,
        F.lit("},"),
        text,
        F.lit(',{"_seal":'),
        sentinel,
        F.lit("}]}"),
    )


def _envelope_sentinel(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def parse_envelope(envelope: Column, object_type: StructType | MapType) -> Column:
    """Parse an envelope into its three ``parts``. ``misfit`` captures it on malformed JSON or a schema mismatch."""
    if isinstance(object_type, StructType):
        object_type = StructType([*object_type.fields, StructField("_seal", TEXT)])
    return parse_json(envelope, struct_of(parts=ArrayType(object_type), misfit=TEXT))


def get_envelope_payload(parsed: Column) -> Column:
    """Extract the wrapped object from the result of ``parse_envelope``."""
    return F.get(parsed["parts"], 1)


def is_single_object(parsed: Column, text: Column) -> Column:
    """Check that a ``parse_envelope`` result has an object between the text's two sentinels. Never returns null."""
    leading, trailing = (F.get(parsed["parts"], index)["_seal"] for index in (0, 2))
    return (
        F.isnotnull(get_envelope_payload(parsed))
        & F.equal_null(leading, trailing)
        & F.equal_null(trailing, _envelope_sentinel(text))
    )


def may_have_json_like_strings(text: Column) -> Column:
    """Check whether any JSON string may start with ``{`` or ``[``. Much cheaper than ``pad_json_like_strings``."""
    return (
        text.contains('"{')
        | text.contains('"[')
        | text.contains(r'"\u007')
        | text.contains(r'"\u005')
    )


def pad_json_like_strings(text: Column | str) -> Column:
    """Prepend a space to strings starting with ``{`` or ``[``, so they differ from objects and arrays read as text.

    A closing quote is never followed by an opening bracket or a backslash, so only string contents change.
    """
    return F.regexp_replace(text, _JSON_LIKE_STRING_START, '" ')


def json_kind(padded_value: Column) -> Column:
    """Classify a value read as text after ``pad_json_like_strings``: ``object``, ``array``, ``scalar`` or ``null``."""
    return (
        F.when(F.isnull(padded_value), "null")
        .when(padded_value.startswith("{"), "object")
        .when(padded_value.startswith("["), "array")
        .otherwise("scalar")
    )


def conforms_to_type(padded_value: Column, container_type: DataType) -> Column:
    """Check that a padded value matches an array, map or struct type at every depth. Null matches any type."""
    wrapped = F.concat(F.lit('{"value":'), padded_value, F.lit("}"))
    corrupt_record = parse_json(wrapped, struct_of(value=container_type, misfit=TEXT))[
        "misfit"
    ]
    return F.isnull(padded_value) | (
        padded_value.rlike(r"\A[{\[]") & F.isnull(corrupt_record)
    )


def skeleton(text: Column | str) -> Column:
    """Replace JSON string values with empty strings and numbers with zero, preserving keys and structure.

    Each match is anchored to the end of the previous one and consumes only valid tokens, so malformed JSON stays so.
    """
    without_strings = F.regexp_replace(
        text, rf'\G((?:[^"]++|{_STRING}(?=\s*:))*+){_STRING}', '$1""'
    )
    return F.regexp_replace(
        without_strings, rf'\G((?:[^"\d]++|{_STRING})*+){_NUMBER}', r"$1\0 "
    )


def exceeds_max_depth(text: Column) -> Column:
    """Check whether the nesting depth exceeds the parser's limit, ignoring brackets inside strings."""

    def update_depth(acc: Column, bracket: Column) -> Column:
        depth = acc[0] + F.when(bracket.isin("{", "["), 1).otherwise(-1)
        return F.array(depth, F.greatest(depth, acc[1]))

    brackets = F.regexp_replace(text, rf'{_STRING}|[^"{{}}\[\]]++|".*+', "")
    max_depth = F.aggregate(F.split(brackets, ""), F.lit([0, 0]), update_depth)[1]
    return F.when(F.length(brackets) > MAX_DEPTH, max_depth > MAX_DEPTH).otherwise(
        False
    )


def decode_utf8(value: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(value.cast("string"))


def replace_line_breaks(text: Column | str) -> Column:
    """Replace line breaks with spaces. This does not change the content of valid JSON."""
    return F.replace(F.replace(text, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))
