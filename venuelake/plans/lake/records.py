"""Incrementally load Bronze files into the records table used by the history, trend and profile jobs."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelake.functions.nested import constant_map
from venuelake.operators.decoding import decode_records
from venuelake.operators.joins import skew_aware_join, union_all
from venuelake.schemas import DATE, DAY_COLUMN, INTEGER, RAW_FIELDS, TEXT, struct_of
from venuelake.sources import bronze
from venuelake.sources.releases import Release
from venuelake.sources.tables import create_small_dataframe

# Number of low bits in a record ID for the per-day line counter, which spans loads. High bits hold the date ordinal.
LINE_BITS = 40

_LINEAGE_FIELDS = {
    "load_number": INTEGER,
    "file_name": TEXT,
    "line_number": INTEGER,
    "line_hash": INTEGER,
}
SCHEMAS = {
    "records": struct_of(
        record_id=INTEGER, ingest_date=DATE, **RAW_FIELDS, **_LINEAGE_FIELDS
    ),
    "bad_lines": struct_of(ingest_date=DATE, line_text=TEXT, **_LINEAGE_FIELDS),
    "files": struct_of(file_name=TEXT, file_bytes=INTEGER),
}


def load_records(spark: SparkSession, bronze_root: str, output_root: str) -> Release:
    """Append new Bronze lines to ``records``, or ``bad_lines`` if malformed, in the release under ``output_root``.

    Record IDs are stable and increase by date, load, file name and line number. Date partitions whose size is
    unchanged are skipped, and only new files are read from the others. Data and load state are committed atomically,
    so an interrupted load has no visible effect. If a previously loaded file is missing, e.g. after compaction, its
    partition is read in full and new lines are identified by content hash.
    """
    release = Release.current(spark, output_root).declare(**SCHEMAS)
    sizes = {
        day: bronze.get_day_size_bytes(spark, bronze_root, day)
        for day in bronze.list_bronze_days(spark, bronze_root)
    }
    states = {
        day: release.notes.get("days", {}).get(
            str(day), {"bytes": 0, "lines": 0, "loads": []}
        )
        for day in sizes
    }
    changed_days = [day for day in sizes if sizes[day] != states[day]["bytes"]]
    load_id = release.number + 1
    if not changed_days:
        return release

    # Collecting is safe: Spark holds these partitions' file listings on the driver anyway in order to read them.
    paths = {
        file[:3]: file.path
        for file in bronze.list_day_files(spark, bronze_root, changed_days).collect()
    }
    manifest = release.read_days("files", DAY_COLUMN, changed_days).select(
        DAY_COLUMN, *SCHEMAS["files"].names
    )
    loaded_files = set(map(tuple, manifest.collect()))
    rewritten_days = {day for day, *_ in loaded_files - paths.keys()}
    paths_to_read = [
        path
        for file, path in paths.items()
        if file not in loaded_files or file[0] in rewritten_days
    ]
    lines, line_counts = bronze.add_line_numbers(
        bronze.read_files(spark, paths_to_read)
    )
    lines = _with_ids(
        lines, {day: states[day]["lines"] for day in changed_days}, load_id
    )
    if rewritten_days:
        lines = _drop_loaded_lines(lines, release, rewritten_days)

    tables = {
        "records": decode_records(lines, F.col("line_text")).filter("is_record"),
        "bad_lines": decode_records(lines, F.col("line_text"), fields=()).filter(
            "NOT is_record"
        ),
    }
    draft = release.replace_part(
        {name: df.select(SCHEMAS[name].names) for name, df in tables.items()},
        str(load_id),
    )
    draft = draft.replace_days(
        {
            "files": create_small_dataframe(
                spark, list(paths), manifest.schema
            ).coalesce(1)
        },
        DAY_COLUMN,
        changed_days,
    )
    updated_states = dict(release.notes.get("days", {}))
    for day in changed_days:
        lines_read = states[day]["lines"] + line_counts.get(day, 0)
        load_ids = [*states[day]["loads"], str(load_id)]
        updated_states[str(day)] = {
            "bytes": sizes[day],
            "lines": lines_read,
            "loads": load_ids,
        }
    return draft.publish(days=updated_states)


def read_loaded(release: Release, table: str, days: Iterable[date]) -> DataFrame:
    """Read ``records`` or ``bad_lines`` for the given loaded days, skipping file listing for unrelated loads."""
    days = list(days)
    load_ids = {
        load_id for day in days for load_id in release.notes["days"][str(day)]["loads"]
    }
    return release.read(table, sorted(load_ids)).filter(F.col(DAY_COLUMN).isin(days))


def _with_ids(
    lines: DataFrame, line_offsets: Mapping[date, int], load_id: int
) -> DataFrame:
    base_ids = constant_map(
        {
            str(day): (day.toordinal() << LINE_BITS) + offset
            for day, offset in line_offsets.items()
        }
    )
    return lines.withColumns(
        {
            "record_id": base_ids[F.col(DAY_COLUMN).cast("string")] + F.col("day_line"),
            "load_number": F.lit(load_id).cast("bigint"),
            "line_hash": F.xxhash64("line_text"),
        }
    )


def _drop_loaded_lines(
    lines: DataFrame, release: Release, rewritten_days: set[date]
) -> DataFrame:
    """Drop already loaded lines from rewritten partitions. If a line has N more copies than before, keep the last N."""
    join_keys = [DAY_COLUMN, "line_hash"]
    is_rewritten = F.col(DAY_COLUMN).isin(list(rewritten_days))
    loaded_dfs = (
        read_loaded(release, table, rewritten_days).selectExpr(*join_keys, "-1 AS n")
        for table in ("records", "bad_lines")
    )
    count_deltas = union_all(
        [lines.filter(is_rewritten).selectExpr(*join_keys, "1 AS n"), *loaded_dfs]
    )
    new_counts = (
        count_deltas.groupBy(*join_keys)
        .agg(F.sum("n").alias("surplus"))
        .filter("surplus > 0")
    )
    row_num = F.row_number().over(
        Window.partitionBy(*join_keys).orderBy(F.desc("record_id"))
    )
    new_lines = (
        skew_aware_join(lines, new_counts, join_keys)
        .withColumn("from_last", row_num)
        .filter("from_last <= surplus")
    )
    return lines.filter(~is_rewritten).unionByName(new_lines.select(lines.columns))
