"""Bronze storage: JSON Lines files at any depth under ``year=/month=/day=`` partitions.

A lines DataFrame has ``ingest_date``, ``line_text`` and ``line_place``: a struct that contains the line's
``file_path`` and sorts in arrival order.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from venuelake.functions.aggregates import total
from venuelake.functions.dates import (
    DATE_PARTITION_GLOB,
    day_folder,
    file_partition_date,
    folder_day,
)
from venuelake.functions.json_text import replace_line_breaks
from venuelake.schemas import DAY_COLUMN
from venuelake.sources.files import Folder, generate_unique_name
from venuelake.sources.landing import COMPACTION_DIR, land_batch, list_landed_days
from venuelake.sources.workspace import cached, materialize_with_count

COMPACTED_FILE_BYTES = 128 << 20

COMPACTION_REPORT = f"""{DAY_COLUMN} date, files_before bigint, files_after bigint,
    line_count bigint, distinct_lines bigint, text_bytes bigint"""

MAX_BROADCAST_SPLITS = 200_000

BYTE_ORDER_MARK = "\ufeff"


def list_bronze_days(spark: SparkSession, root: str) -> list[date]:
    """Return the Bronze partition dates in ascending order."""
    compaction_paths = Folder(spark, root).glob(
        f"{COMPACTION_DIR}/{DATE_PARTITION_GLOB}"
    )
    return sorted({*list_landed_days(spark, root), *map(folder_day, compaction_paths)})


def get_day_size_bytes(spark: SparkSession, root: str, day: date) -> int:
    """Return the total size of a day's files in bytes."""
    folder = Folder(spark, root)
    return sum(map(folder.size, _list_current_folders(folder, day)))


def list_day_files(spark: SparkSession, root: str, days: Iterable[date]) -> DataFrame:
    """List file metadata for ``days``: ``ingest_date``, partition-relative ``file_name``, ``file_bytes`` and ``path``."""
    files = spark.read.format("binaryFile").load(
        _list_day_paths(spark, root, days), recursiveFileLookup=True
    )
    name = _relative_file_name(F.col("_metadata.file_path"))
    path = _decode_path(F.col("_metadata.file_path"))
    return files.select(file_partition_date(), name, "length", path).toDF(
        DAY_COLUMN, "file_name", "file_bytes", "path"
    )


def read_lines(spark: SparkSession, root: str, days: Iterable[date]) -> DataFrame:
    """Read the lines of ``days`` without listing other partitions. ``line_place`` sorts by file path, then position."""
    return read_files(spark, _list_day_paths(spark, root, days))


def read_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read lines from files or directories under date partitions."""
    position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("row"),
    )
    raw_lines = spark.read.text(paths, recursiveFileLookup=True)
    return raw_lines.select(
        file_partition_date().alias(DAY_COLUMN),
        position.alias("line_place"),
        F.col("value").alias("line_text"),
    )


def add_line_numbers(lines: DataFrame) -> tuple[DataFrame, dict[date, int]]:
    """Add ``file_name`` and 1-based ``line_number`` (per file) and ``day_line`` (per day). Also return daily counts.

    An initial scan counts the lines in each file split, which supports files of any size and avoids sorting the text.
    """
    split_keys = ["file_path", "file_block_start"]
    flattened = lines.select(DAY_COLUMN, "line_text", "line_place.*")
    splits = flattened.groupBy(DAY_COLUMN, *split_keys).agg(
        F.count("*").alias("size"), F.max("row").alias("last_row")
    )
    splits, split_count = materialize_with_count(
        splits.withColumn("file_name", _relative_file_name(F.col("file_path")))
    )
    day_window = Window.partitionBy(DAY_COLUMN).orderBy("file_name", "file_block_start")
    file_window = Window.partitionBy(DAY_COLUMN, "file_name").orderBy(
        "file_block_start"
    )
    windows = {"line_number": file_window, "day_line": day_window}
    offsets = (
        (F.sum("size").over(window) - F.col("last_row")).alias(name)
        for name, window in windows.items()
    )
    offsets = splits.select(*split_keys, "file_name", *offsets)
    with_offsets = flattened.join(
        F.broadcast(offsets) if split_count <= MAX_BROADCAST_SPLITS else offsets,
        split_keys,
    )
    line_numbers = ((F.col(name) + F.col("row")).alias(name) for name in windows)
    return with_offsets.select(
        DAY_COLUMN, "file_name", *line_numbers, "line_text"
    ), dict(splits.groupBy(DAY_COLUMN).sum("size").collect())


def append_lines(
    lines: DataFrame, order_by: Iterable[str], root: str, batch: str
) -> None:
    """Append ``line_text`` to its ``ingest_date`` partition so that ``line_place`` follows ``order_by``.

    The sort also produces a few large files per day and spreads a large day over many tasks. A line that starts with a
    byte order mark is prefixed with a space; otherwise it would be read differently if it were first in a file.
    """
    line = replace_line_breaks("line_text")
    line = F.when(
        F.col("line_text").startswith(BYTE_ORDER_MARK), F.concat(F.lit(" "), line)
    ).otherwise(line)
    land_batch(
        lines.orderBy(DAY_COLUMN, *order_by).select(DAY_COLUMN, line.alias("value")),
        DAY_COLUMN,
        root,
        batch,
        "text",
    )


def restore_files(table: DataFrame, root: str, batch: str) -> None:
    """Restore Bronze files from a table export, writing one file per ``ingest_date`` and ``file_name``.

    Spark picks the output file names, so each file's directory encodes its name for ``extract_original_file_name``.
    """
    file_window = Window.partitionBy(DAY_COLUMN, "file").orderBy("line_id")
    line = _as_written(
        replace_line_breaks("line_text"),
        starts_file=F.row_number().over(file_window) == 1,
    )
    encoded = table.withColumn(
        "file", F.concat(F.lit("x"), F.hex("file_name"))
    ).withColumn("value", line)
    sorted_lines = encoded.sortWithinPartitions(DAY_COLUMN, "file", "line_id").select(
        DAY_COLUMN, "file", "value"
    )
    land_batch(sorted_lines, DAY_COLUMN, root, batch, "text", then_by=["file"])


def extract_original_file_name(file_name: Column) -> Column:
    """Decode the original name of a file written by ``restore_files``."""
    return F.unhex(F.regexp_extract(file_name, "/file=x([0-9A-F]*)/", 1)).cast("string")


def compact_day(
    spark: SparkSession,
    root: str,
    day: date,
    file_bytes: int = COMPACTED_FILE_BYTES,
    report: Callable[[tuple], None] | None = None,
) -> int:
    """Compact a date partition in place unless it is already compact. Return the file count before compaction.

    ``report`` is called with the day's ``COMPACTION_REPORT`` row, computed in the pass that validates the new files.
    Do not compact a partition while a topic drain is writing to it.
    """
    folder = Folder(spark, root)
    _complete_pending_swaps(folder, day)
    file_count = F.count_distinct("line_place.file_path").alias("files")
    # Count distinct hashes to avoid shuffling the full line text.
    report_aggregates = (
        [file_count, F.count_distinct(F.sha2("line_text", 256)).alias("distinct_lines")]
        if report
        else []
    )
    with cached(read_lines(spark, root, [day])) as lines:
        files_before, *expected_stats = lines.agg(
            file_count, *_integrity_aggregates()
        ).first()
        if files_before > max(1, math.ceil(folder.size(day_folder(day)) / file_bytes)):
            stats = write_compacted(
                lines, root, day, expected_stats, file_bytes, report_aggregates
            )
        elif report:
            stats = lines.agg(*_integrity_aggregates(), *report_aggregates).first()
    if report:
        report(
            (
                day,
                files_before,
                stats.files,
                stats.line_count,
                stats.distinct_lines,
                stats.text_bytes,
            )
        )
    return files_before


def write_compacted(
    lines: DataFrame,
    root: str,
    day: date,
    expected_stats: Sequence,
    file_bytes: int = COMPACTED_FILE_BYTES,
    aggregates: Sequence[Column] = (),
) -> Row:
    """Replace a date partition with ``lines``, written in order to a few large files.

    The copy is staged and validated against ``expected_stats``: line count, byte count and checksum. A single rename
    then archives the old partition under ``_compaction``. From then on ``read_lines`` returns the copy, even if the
    job stops before the copy is moved into the partition. Returns the copy's integrity stats and ``aggregates``.
    """
    folder = Folder(lines.sparkSession, root)
    partition_dir = day_folder(day)
    _complete_pending_swaps(folder, day)
    stored_bytes = folder.size(partition_dir)
    _, text_bytes, _ = expected_stats

    run_dir = generate_unique_name(f"{COMPACTION_DIR}/{partition_dir}/run")
    repartitioned = lines.repartitionByRange(
        max(1, math.ceil(text_bytes / file_bytes)), "line_place"
    )
    sorted_lines = repartitioned.sortWithinPartitions("line_place").select(
        _as_written(F.col("line_text"))
    )
    sorted_lines.write.text(folder.path(f"{run_dir}/new"))
    actual_stats = (
        read_files(lines.sparkSession, [folder.path(f"{run_dir}/new")])
        .agg(*_integrity_aggregates(), *aggregates)
        .first()
    )
    if (
        actual_stats[: len(expected_stats)] != tuple(expected_stats)
        or folder.size(partition_dir) != stored_bytes
    ):
        raise RuntimeError(
            f"{partition_dir} differs from its compacted copy and stays as it is: {expected_stats}, {actual_stats}"
        )
    if folder.exists(partition_dir):
        folder.move(partition_dir, f"{run_dir}/old")
    _promote_compacted_files(folder, run_dir, day)
    return actual_stats


def _as_written(line: Column, starts_file: Column | None = None) -> Column:
    """Double a leading byte order mark on a file's first line, since readers strip one at the start of a file."""
    is_first_in_task = F.monotonically_increasing_id() % 2**33 == 0
    needs_extra_bom = (
        is_first_in_task if starts_file is None else starts_file
    ) & line.startswith(BYTE_ORDER_MARK)
    return F.when(needs_extra_bom, F.concat(F.lit(BYTE_ORDER_MARK), line)).otherwise(
        line
    )


def _integrity_aggregates() -> list[Column]:
    """Return the aggregates that compaction must preserve: line count, byte count and checksum."""
    return [
        F.count("*").alias("line_count"),
        total(F.octet_length("line_text")).alias("text_bytes"),
        F.sum(F.xxhash64("line_text").cast("decimal(28)")).alias("checksum"),
    ]


def _decode_path(path: Column) -> Column:
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _relative_file_name(path: Column) -> Column:
    return _decode_path(
        F.regexp_extract(path, r".*/year=\d+/month=\d+/day=\d+/(.*)", 1)
    )


def _list_day_paths(spark: SparkSession, root: str, days: Iterable[date]) -> list[str]:
    folder = Folder(spark, root)
    # Retry an empty listing once: a concurrent compaction can archive the partition during one listing, but not both.
    paths_per_day = (
        _list_current_folders(folder, day) or _list_current_folders(folder, day)
        for day in days
    )
    return [folder.path(path) for paths in paths_per_day for path in paths]


def _list_current_folders(folder: Folder, day: date) -> list[str]:
    staged_dirs = [f"{run_dir}/new" for run_dir in _list_pending_swaps(folder, day)]
    return (
        [*staged_dirs, day_folder(day)]
        if folder.exists(day_folder(day))
        else staged_dirs
    )


def _list_pending_swaps(folder: Folder, day: date) -> list[str]:
    """List compaction runs that archived the day's old files but have not yet promoted the new ones."""
    run_dirs = [
        path.removesuffix("/new")
        for path in folder.glob(f"{COMPACTION_DIR}/{day_folder(day)}/*/new")
    ]
    return [run_dir for run_dir in run_dirs if folder.exists(f"{run_dir}/old")]


def _complete_pending_swaps(folder: Folder, day: date) -> None:
    for run_dir in _list_pending_swaps(folder, day):
        _promote_compacted_files(folder, run_dir, day)


def _promote_compacted_files(folder: Folder, run_dir: str, day: date) -> None:
    # This batch name sorts before any batch that lands later.
    folder.move(f"{run_dir}/new", f"{day_folder(day)}/batch=0-compacted")
