"""Profile the Bronze lines as raw JSON, before any schema is applied."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from venuelake.functions import json_text
from venuelake.functions.aggregates import total
from venuelake.functions.nested import constant_map, deduplicate_by_field
from venuelake.operators.decoding import decode_records, with_column_once
from venuelake.plans.lake.cleaning import rejection_reason
from venuelake.schemas import DAY_COLUMN, RAW_FIELDS, TEXT
from venuelake.sources.workspace import materialize

# Expected JSON kind of each raw field, derived from its declared type.
DECLARED_KINDS = {
    name: (
        "scalar"
        if data_type == TEXT
        else "array" if data_type.typeName() == "array" else "object"
    )
    for name, data_type in RAW_FIELDS.items()
}


def compute_line_stats(lines: DataFrame) -> DataFrame:
    """Compute ``count`` per day, ``kind`` and ``name`` in a single scan, as input to the reports below.

    Kind ``bad_line`` counts lines that are not a single JSON object. Kind ``record`` counts the rest, with the
    raw id as ``name``. Kinds ``object``, ``array``, ``scalar`` and ``null`` count top-level fields by name.
    """
    members = F.col("members")
    id_position = F.array_position(members["name"], "location_id").cast("int")
    records = _with_json_members(lines).select(
        DAY_COLUMN,
        F.when(F.isnull(members), "bad_line").otherwise("record").alias("line_kind"),
        F.get(members["text"], id_position - 1).alias("raw_id"),
        # Prepend a null sentinel so that the line itself gets a row.
        F.concat(F.array(F.lit(None)), F.coalesce(members, F.array())).alias("facts"),
    )
    exploded = records.select("*", F.inline_outer("facts"))
    is_line = F.isnull("name")
    kind = F.when(is_line, F.col("line_kind")).otherwise(
        json_text.json_kind(F.col("shape"))
    )
    return materialize(
        exploded.groupBy(
            DAY_COLUMN, kind.alias("kind"), F.coalesce("name", "raw_id").alias("name")
        ).count()
    )


def _with_json_members(lines: DataFrame) -> DataFrame:
    """Add ``members``: the ``name``, ``text`` and ``shape`` of each top-level field, or null for a malformed line."""
    text = F.col("line_text")
    parsed = F.col("parsed")
    map_type = MapType(TEXT, TEXT)
    payload = json_text.get_envelope_payload(parsed)
    padded_payload = json_text.parse_json(
        json_text.pad_json_like_strings(text), map_type
    )
    shapes = F.map_values(
        F.when(json_text.may_have_json_like_strings(text), padded_payload).otherwise(
            payload
        )
    )
    entries = F.arrays_zip(
        F.map_keys(payload).alias("name"),
        F.map_values(payload).alias("text"),
        shapes.alias("shape"),
    )
    is_record = json_text.is_single_object(parsed, text) & F.isnull(parsed["misfit"])
    lines = with_column_once(
        lines,
        "parsed",
        json_text.parse_envelope(json_text.wrap_in_envelope(text), map_type),
    )
    lines = lines.withColumn("listed", F.when(is_record, F.reverse(entries)))
    return lines.withColumn("members", deduplicate_by_field(F.col("listed"), "name"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that the Silver job would reject, each with its ``reason``."""
    decoded = decode_records(
        lines, json_text.replace_line_breaks("line_text"), ["location_id"]
    )
    depth_reason = F.when(F.col("is_record"), None).when(
        json_text.exceeds_max_depth(F.col("line_text")), "nested_too_deeply"
    )
    reason = F.coalesce(depth_reason, rejection_reason("location_id", decoded=True))
    return decoded.select(*lines.columns, reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )


def _field_counts(line_stats: DataFrame) -> DataFrame:
    """Return counts per declared or observed field, plus the ``records`` total, for each day that has records."""
    kind, count = F.col("kind"), F.col("count")
    daily_totals = (
        line_stats.filter(kind == "record")
        .groupBy(DAY_COLUMN)
        .agg(F.sum(count).alias("records"))
    )
    declared_fields = daily_totals.select(
        DAY_COLUMN, F.explode(F.lit(list(RAW_FIELDS))).alias("name")
    )
    fields = line_stats.filter(~kind.isin("record", "bad_line")).unionByName(
        declared_fields, allowMissingColumns=True
    )
    is_not_null = kind != "null"
    declared_kind = F.try_element_at(constant_map(DECLARED_KINDS), "name")
    field_counts = fields.groupBy(DAY_COLUMN, F.col("name").alias("field_name")).agg(
        total(count).alias("present"),
        total(count, where=is_not_null).alias("filled"),
        total(count, where=is_not_null & (kind != declared_kind)).alias("wrong_shape"),
    )
    return field_counts.join(F.broadcast(daily_totals), DAY_COLUMN)


def check_schema(line_stats: DataFrame) -> DataFrame:
    """Check each day against the declared raw schema for missing fields, undeclared fields and JSON kind mismatches."""
    is_declared = F.col("field_name").isin(list(RAW_FIELDS))
    absent_count = F.col("records") - F.col("present")
    return _field_counts(line_stats).select(
        DAY_COLUMN,
        "field_name",
        is_declared.alias("declared"),
        "present",
        absent_count.alias("absent"),
        "wrong_shape",
        (is_declared & (absent_count == 0) & (F.col("wrong_shape") == 0)).alias(
            "passed"
        ),
    )


def count_field_nulls(line_stats: DataFrame) -> DataFrame:
    """Count records with a missing or null value, per day and field."""
    null_count = (F.col("records") - F.col("filled")).alias("nulls")
    return _field_counts(line_stats).select(
        DAY_COLUMN, "field_name", "records", null_count
    )


def find_duplicate_ids(line_stats: DataFrame) -> DataFrame:
    """Return raw ids with more than one record in a day. Records without an id are grouped under null."""
    duplicates = line_stats.filter((F.col("kind") == "record") & (F.col("count") > 1))
    return duplicates.select(
        DAY_COLUMN, F.col("name").alias("location_id"), F.col("count").alias("records")
    )


def profile_days(line_stats: DataFrame) -> DataFrame:
    """Count records, malformed lines, distinct field names, and distinct and duplicate raw ids per day."""
    is_record = F.col("kind") == "record"
    is_malformed = F.col("kind") == "bad_line"
    count = F.col("count")
    return line_stats.groupBy(DAY_COLUMN).agg(
        total(count, where=is_record).alias("total_rows"),
        total(count, where=is_malformed).alias("bad_lines"),
        F.count_distinct(F.when(~is_record & ~is_malformed, F.col("name"))).alias(
            "total_columns"
        ),
        F.count_if(is_record).alias("unique_locations"),
        F.count_if(is_record & (count > 1)).alias("duplicated_ids"),
        total(count, where=is_record & F.isnull("name")).alias("null_id_rows"),
    )
