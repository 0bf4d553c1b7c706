"""Decode a column of JSON strings using a declared schema."""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from venuelake.functions.json_text import (
    conforms_to_type,
    is_single_object,
    pad_json_like_strings,
    parse_envelope,
    wrap_in_envelope,
    get_envelope_payload,
)
from venuelake.functions.nested import deduplicate_map_keys
from venuelake.schemas import NESTED_FIELDS, RAW_FIELDS, TEXT, struct_of


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that references it, but cannot inline generator output.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def decode_objects(df: DataFrame, json_text: Column, schema: StructType) -> DataFrame:
    """Add ``is_record`` (whether the text is exactly one JSON object) and one column per field of ``schema``.

    No rows are dropped: any other text yields null fields. For duplicate keys, the last value is kept.
    A nested raw field with a type mismatch at any depth is set to null entirely, without affecting the other fields.
    Each string is parsed once, and only reparsed on failure to distinguish malformed JSON from a schema mismatch.
    """
    fallback_schema = struct_of(
        **{field.name: TEXT for field in schema if field.dataType != TEXT}
    )
    return (
        with_column_once(
            df, "_parsed", parse_envelope(wrap_in_envelope(json_text), schema)
        )
        .withColumn(
            "_again",
            parse_envelope(pad_json_like_strings("_parsed.misfit"), fallback_schema),
        )
        .withColumn(
            "is_record",
            is_single_object(F.col("_parsed"), json_text) & F.isnull("_again.misfit"),
        )
        .withColumn(
            "_object",
            F.when(F.col("is_record"), get_envelope_payload(F.col("_parsed"))),
        )
        .select("*", "_object.*")
        .withColumns(
            {
                name: _null_if_shape_mismatch(name)
                for name in schema.names
                if name in NESTED_FIELDS
            }
        )
        .drop("_parsed", "_again", "_object", "_seal")
    )


@cache
def _null_if_shape_mismatch(name: str) -> Column:
    declared_type = RAW_FIELDS[name]
    value = F.col(name)
    if isinstance(declared_type, MapType):
        value = deduplicate_map_keys(value)
    return F.when(
        conforms_to_type(get_envelope_payload(F.col("_again"))[name], declared_type),
        value,
    )


def decode_records(
    df: DataFrame, json_text: Column, fields: Iterable[str] = RAW_FIELDS
) -> DataFrame:
    """Decode raw records with ``decode_objects``. Request only the fields you need, as the parser skips the rest."""
    return decode_objects(
        df, json_text, struct_of(**{name: RAW_FIELDS[name] for name in fields})
    )
