"""Tests for column functions and JSON decoding on hand-written edge cases."""

import json
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from tests.support import make_timestamp, create_df, collect_sorted_rows
from venuelake.functions.dates import (
    day_folder,
    folder_day,
    date_partition_path,
    local_date,
)
from venuelake.functions.json_text import skeleton
from venuelake.functions.scalars import (
    as_flag,
    as_instant,
    as_integer,
    as_number,
    format_iso_timestamp,
)
from venuelake.functions.text import fold_text
from venuelake.operators.decoding import decode_records
from venuelake.plans.quality.crawls import page_number
from venuelake.schemas import INTEGER, RAW_FIELDS, TEXT


def assert_maps(spark, column_fn, cases: dict, data_type: str = "string") -> None:
    input_df = create_df(spark, [(value,) for value in cases], f"value {data_type}")
    assert dict(input_df.select("value", column_fn(F.col("value"))).collect()) == cases


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session


def test_parses_integers(any_ansi_mode):
    valid = {"7": 7, "007": 7, " \t7\n": 7, "+7": 7, "-9223372036854775808": -(2**63)}
    invalid = [None, "", "7.0", "1e3", "7 7", "9223372036854775808", "٧", "\x017", "7 "]
    assert_maps(any_ansi_mode, as_integer, valid | dict.fromkeys(invalid))


def test_parses_numbers(any_ansi_mode):
    valid = {"1": 1.0, " -1.5 ": -1.5, ".5": 0.5, "5.": 5.0, "1E-2": 0.01}
    invalid = [None, "", ".", "4,6", "NaN", "Infinity", "1e999", "1d", "0x1p3", "$ 5"]
    assert_maps(any_ansi_mode, as_number, valid | dict.fromkeys(invalid))


def test_parses_booleans(any_ansi_mode):
    cases = {
        " TRUE ": True,
        "y": True,
        "1": True,
        "No": False,
        "f": False,
        "si": None,
        "": None,
        "yes no": None,
    }
    assert_maps(any_ansi_mode, as_flag, cases)


def test_parses_timestamps(any_ansi_mode):
    valid = {
        "2026-09-05": make_timestamp(5, 0),
        "2026-09-05 10:30": make_timestamp(5, 10, 30),
        "2026-09-05T10:30Z": make_timestamp(5, 10, 30),
        " 2026-09-05T00:30:15.25+01:00\n": make_timestamp(4, 23, 30, 15, 250_000),
        "2026-09-05T10:30-0530": make_timestamp(5, 16),
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
        "2026-11-01T09:30:00Z": datetime(2026, 11, 1, 9, 30),
    }
    invalid = [
        None,
        "",
        "2026",
        "2026-9-5",
        "2026-02-30",
        "2026-09-05T25:00",
        "2026-09-05 10:30 CET",
        "now",
    ]
    assert_maps(any_ansi_mode, as_instant, valid | dict.fromkeys(invalid))


def test_iso_timestamp_round_trips(spark):
    cases = {
        timestamp: timestamp
        for timestamp in (
            make_timestamp(5, 0),
            make_timestamp(5, 23, 59, 59, 1),
            datetime(2026, 3, 8, 2, 30),
        )
    }
    assert_maps(
        spark,
        lambda value: as_instant(format_iso_timestamp(value)),
        cases,
        "timestamp_ntz",
    )


def test_business_day_starts_at_local_midnight(spark):
    cases = {
        make_timestamp(5, 22, 59): "year=2026/month=09/day=05",
        make_timestamp(5, 23): "year=2026/month=09/day=06",
    }
    assert_maps(
        spark,
        lambda value: date_partition_path(local_date(value)),
        cases,
        "timestamp_ntz",
    )
    assert folder_day(f"lake/{day_folder(date(2026, 1, 2))}") == date(2026, 1, 2)


def test_record_must_be_a_single_valid_json_object(spark):
    valid = ["{}", ' {"a": [1, {"b": null}]}\r\n', '{"a": 1, "a": 2}', '{"_seal": 1}']
    # Synthetic examples of malformed or non-object JSON.
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid += ['{"a": 01}', '{"a": "\t"}', '{"a": 1,}', '{"a": [1 2]}', '{"a": "b']
    invalid += ['{},{"_seal": 1}]', '{"a": [{}', "\ufeff{}"]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    input_df = create_df(spark, [(text,) for text in expected], "text string")
    for fields in ([], ["location_id"], RAW_FIELDS):
        assert (
            dict(
                decode_records(input_df, F.col("text"), fields)
                .select("text", "is_record")
                .collect()
            )
            == expected
        )


def parse_strict_json(text: str):
    """Parse standard JSON, returning ``Ellipsis`` if it is malformed."""
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return ...


def to_type_structure(value):
    if isinstance(value, dict):
        return {name: to_type_structure(member) for name, member in value.items()}
    if isinstance(value, list):
        return [to_type_structure(element) for element in value]
    return int if isinstance(value, float) else type(value)


@pytest.fixture(scope="module")
def damaged_texts(spark):
    """Generate fuzzed copies of a JSON record, each with up to two characters inserted, replaced or deleted."""
    record = r'{"location_id": -1.5e3, "a1\":": "x\\\": 2 é", "features": [{"id": 10}, true], "prices": {"": [0]}}'
    rng, rows = random.Random(7), []
    for _ in range(5000):
        text = record
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", *'{}[]",:\\.e-05 \t'])
                + text[position + rng.randrange(2) :]
            )
        rows.append((text,))
    return create_df(spark, rows, "text string")


def test_is_record_matches_strict_parser_on_fuzzed_json(damaged_texts):
    for fields in ([], RAW_FIELDS):
        for text, is_record in collect_sorted_rows(
            decode_records(damaged_texts, F.col("text"), fields), "text", "is_record"
        ):
            assert is_record == isinstance(parse_strict_json(text), dict), text


def test_skeleton_preserves_keys_types_and_json_validity(damaged_texts):
    for text, skeleton_text in collect_sorted_rows(
        damaged_texts.select("text", skeleton("text"))
    ):
        assert to_type_structure(parse_strict_json(skeleton_text)) == to_type_structure(
            parse_strict_json(text)
        ), text


def test_skeleton_strips_values_from_large_json(spark):
    large_json = json.dumps(
        {"a": 'é"x' * 50_000, "b": [None, {"c": []}] * 20_000, "d": 12}
    )
    expected = json.dumps({"a": "", "b": [None, {"c": []}] * 20_000, "d": 0}).replace(
        "0", "0 "
    )
    assert_maps(spark, skeleton, {large_json: expected})


def test_fold_text(spark):
    cases = {
        " RÍO \t Alto ": "rio alto",
        "Río": "rio",
        "Ñu": "nu",
        "Ø x": "ø x",
        "́": "",
        None: None,
    }
    assert_maps(spark, fold_text, cases)


def test_page_number(spark):
    cases = {
        "x?per_page=9&page=2": 2,
        "x?page=03&page=4#page=5": 3,
        "x?page&page=4": None,
        "x#?page=1": None,
    }
    assert_maps(
        spark,
        page_number,
        cases | {"x/page=1": None, "x?Page=1": None, "a b?q=%&page=%31": 1},
    )


class SchemaMismatchError(Exception):
    pass


def coerce_to_type(value, data_type):
    """Return the expected result of decoding a JSON value as ``data_type``."""
    if value is None:
        return None
    if data_type == TEXT:
        return (
            value
            if isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )
    if data_type == INTEGER and type(value) is int:
        return value
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        return [coerce_to_type(element, data_type.elementType) for element in value]
    if isinstance(data_type, MapType) and isinstance(value, dict):
        return {
            key: coerce_to_type(member, data_type.valueType)
            for key, member in value.items()
        }
    if isinstance(data_type, StructType) and isinstance(value, dict):
        return {
            field.name: coerce_to_type(value.get(field.name), field.dataType)
            for field in data_type
        }
    raise SchemaMismatchError


def test_schema_mismatch_in_one_field_does_not_affect_others(spark):
    rng = random.Random(3)
    mixed_type_values = [
        None,
        5,
        True,
        "",
        "[]",
        '{"id": 1}',
        [],
        {},
        [5, None, {"id": 1}],
        [[{}]],
        {"club_name": {"id": []}},
    ]

    def random_value(data_type):
        if rng.random() < 0.08:
            return rng.choice(mixed_type_values)
        if isinstance(data_type, ArrayType):
            return [
                random_value(data_type.elementType) for _ in range(rng.randrange(3))
            ]
        if isinstance(data_type, MapType):
            return {
                key: random_value(data_type.valueType)
                for key in rng.sample(["Lun", "opened", "id"], 2)
            }
        if isinstance(data_type, StructType):
            return {field.name: random_value(field.dataType) for field in data_type}
        return rng.randrange(9)

    def get_expected_value(record: dict, name: str):
        try:
            return coerce_to_type(record[name], RAW_FIELDS[name])
        except SchemaMismatchError:
            return None

    records = [
        {name: random_value(data_type) for name, data_type in RAW_FIELDS.items()}
        for _ in range(500)
    ]
    input_df = create_df(
        spark, [(json.dumps(record),) for record in records], "line string"
    )
    decoded = decode_records(input_df, F.col("line")).select(*RAW_FIELDS).collect()
    for record, row in zip(records, decoded, strict=True):
        assert row.asDict(recursive=True) == {
            name: get_expected_value(record, name) for name in RAW_FIELDS
        }


def test_duplicate_json_keys_use_last_value(spark):
    line = """{"location_id": 1, "location_id": 2, "LOCATION_ID": 3, "promotion": {"id": 1}, "promotion": 5,
        "prices": {"black": {"value": 1}, "fit": null, "black": {"value": 2}}}"""
    row = (
        decode_records(create_df(spark, [(line,)], "line string"), F.col("line"))
        .first()
        .asDict(recursive=True)
    )
    assert (row["location_id"], row["promotion"], row["prices"]) == (
        "2",
        None,
        {"black": {"value": "2"}, "fit": None},
    )
