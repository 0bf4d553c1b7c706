"""Helpers for building small test inputs and comparing results."""

import json
import math
from datetime import date, datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from venuelake.schemas import MESSAGE_SCHEMA, SILVER_SCHEMAS, TABLE_SCHEMAS

INPUT_SCHEMAS = {
    **TABLE_SCHEMAS,
    "topic_messages": StructType(MESSAGE_SCHEMA.fields[1:]),
}


def day(day_of_month: int) -> date:
    return date(2026, 9, day_of_month)


def make_timestamp(
    day_of_month: int,
    hour: int = 12,
    minute: int = 0,
    second: int = 0,
    microsecond: int = 0,
) -> datetime:
    return datetime(2026, 9, day_of_month, hour, minute, second, microsecond)


def create_arrow_table(rows: list, schema: StructType) -> pa.Table:
    """Create an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, rows: list, schema: StructType | str) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def bronze_records(spark, *records: dict) -> DataFrame:
    """Create a bronze DataFrame, defaulting to sequential record IDs and an ingest date of 2026-09-01."""
    rows = [
        {"record_id": record_id, "ingest_date": day(1), **record}
        for record_id, record in enumerate(records)
    ]
    return create_df(spark, rows, TABLE_SCHEMAS["bronze_records"])


def create_silver_datasets(spark, **rows_by_dataset: list) -> dict[str, DataFrame]:
    return {
        dataset: create_df(spark, rows_by_dataset.get(dataset, []), schema)
        for dataset, schema in SILVER_SCHEMAS.items()
    }


def make_message(
    offset: int, produced_at: datetime, value: dict | bytes | None
) -> tuple:
    return (
        offset,
        produced_at,
        json.dumps(value).encode() if isinstance(value, dict) else value,
    )


def write_tables(data_dir: Path, **rows_by_table: list) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(rows_by_table.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def append_file(source_dir: Path, table: str, rows: list) -> None:
    """Add one Parquet file to a streaming source directory."""
    source_dir.mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table(rows, INPUT_SCHEMAS[table]),
        source_dir / f"{len(list(source_dir.iterdir())):05d}.parquet",
    )


def read_parquet_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted in ascending order with nulls first."""
    return to_sorted_tuples((result.select(*columns) if columns else result).toArrow())


def sort_rows(rows) -> list[tuple]:
    def sort_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (
            (0, 0)
            if value is None
            else (1, str(value) if isinstance(value, (dict, list)) else value)
        )

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-9) or (
                math.isnan(a) and math.isnan(b)
            )
        return a == b

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(
    result: DataFrame | pa.Table, statement: str, data_dir: str
) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(statement, data_dir)
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(to_sorted_tuples(actual), to_sorted_tuples(expected))


def final_plan(result: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_rows_scanned(result: DataFrame) -> int:
    """Count the rows read by the Parquet scans of an already collected DataFrame."""

    def sum_scan_rows(node) -> int:
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(index))
            for index in range(node.children().size())
        )

    return sum_scan_rows(result._jdf.queryExecution().executedPlan().executedPlan())


def haversine_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
    lat_term = math.sin((lat_a - lat_b) / 2) ** 2
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(lat_term + lon_term)))


class SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing ``except Exception`` handlers."""


def fail_on_call(
    monkeypatch,
    target,
    name: str,
    call_numbers: set[int],
    error_type: type[BaseException] = SimulatedCrash,
) -> None:
    """Patch a function to raise instead of running on the given 1-based call numbers."""
    original, calls = getattr(target, name), []

    def wrapper(*args, **kwargs):
        calls.append(None)
        if len(calls) in call_numbers:
            raise error_type("stopped by the test")
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)


def collect_stage_metrics(spark, action) -> list:
    """Run ``action`` and return per-stage metrics for its Spark jobs. Streaming jobs are not included."""
    context = spark.sparkContext
    job_group = uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    status_store = context._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def count_rows_shuffled(spark, action) -> int:
    """Count the shuffle records written by the Spark jobs of ``action``."""
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def count_rows_read(spark, action) -> int:
    """Count the rows read from files by the Spark jobs of ``action``. A cached batch counts as one row."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def disable_auto_broadcast(spark):
    """Return a new session with automatic broadcast joins disabled, to mimic plans for large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
