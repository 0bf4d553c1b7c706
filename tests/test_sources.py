"""Tests of publishing, upserts, landing and compaction, including recovery from crashes at critical points."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    SimulatedCrash,
    make_timestamp,
    day,
    fail_on_call,
    create_df,
    collect_sorted_rows,
    count_rows_read,
    count_rows_scanned,
    read_parquet_rows,
    write_tables,
)
from venuelake.catalogue import QUERIES
from venuelake.concurrency import parallel_map
from venuelake.functions.dates import day_folder
from venuelake.schemas import MESSAGE_SCHEMA, TABLE_SCHEMAS
from venuelake.sources import bronze
from venuelake.sources.files import Folder
from venuelake.sources.landing import land_batch, read_landed
from venuelake.sources.releases import Release
from venuelake.sources.topic import KafkaTopic, from_kafka
from venuelake.sources.upserts import KeyedTables
from venuelake.sources.workspace import (
    delete_checkpoints,
    materialize,
    scratch_folder,
    get_shared_root,
    new_work_path,
)


def create_numbers_df(spark, *values):
    return create_df(spark, [(value,) for value in values], "n int")


def test_draft_release_is_not_visible_until_published(spark, tmp_path):
    first_release = (
        Release.current(spark, tmp_path)
        .replace({"a": create_numbers_df(spark, 1), "b": create_numbers_df(spark, 2)})
        .publish(step=1)
    )
    draft = first_release.replace(
        {"a": create_numbers_df(spark, 3), "b": create_numbers_df(spark)}
    )
    assert collect_sorted_rows(draft.read("a")) == [(3,)]
    assert collect_sorted_rows(Release.current(spark, tmp_path).read("a")) == [(1,)]

    draft.publish()
    current = Release.current(spark, tmp_path)
    assert (
        collect_sorted_rows(current.read("a")),
        collect_sorted_rows(current.read("b")),
        current.notes,
    ) == ([(3,)], [], {"step": 1})
    assert collect_sorted_rows(first_release.read("b")) == [(2,)]
    assert current.unused_folders() == [
        first_release.path("a", "base"),
        first_release.path("b", "base"),
    ]


def test_second_writer_fails_on_publish_conflict(spark, tmp_path):
    first_draft, second_draft = (
        Release.current(spark, tmp_path).replace({"a": create_numbers_df(spark, n)})
        for n in (1, 2)
    )
    first_draft.publish()
    with pytest.raises(FileExistsError):
        second_draft.publish()
    assert collect_sorted_rows(Release.current(spark, tmp_path).read("a")) == [(1,)]


def test_concurrent_writes_to_different_partitions_are_all_preserved(spark, tmp_path):
    def write_partition(day_number: int) -> None:
        tables = {
            "t": create_df(spark, [(day_number, day(day_number))], "n int, d date")
        }
        Release(spark, str(tmp_path)).replace_days(
            tables, "d", [day(day_number)]
        ).publish_parts()

    parallel_map(spark, write_partition, range(1, 7))
    assert collect_sorted_rows(
        Release.current(spark, tmp_path).read_days("t", "d")
    ) == [(n, day(n)) for n in range(1, 7)]


def test_replace_days_overwrites_or_clears_only_target_partitions(spark, tmp_path):
    def overwrite_partitions(rows, days):
        tables = {"t": create_df(spark, rows, "n int, d date")}
        return (
            Release.current(spark, tmp_path).replace_days(tables, "d", days).publish()
        )

    overwrite_partitions(
        [(1, day(1)), (2, day(2)), (3, day(3))], [day(1), day(2), day(3)]
    )
    overwrite_partitions([(20, day(2))], [day(2), day(3)])
    release = overwrite_partitions([(40, day(4))], [day(4)])
    assert collect_sorted_rows(release.read_days("t", "d")) == [
        (1, day(1)),
        (20, day(2)),
        (40, day(4)),
    ]
    assert collect_sorted_rows(release.read_days("t", "d", [day(2), day(9)])) == [
        (20, day(2))
    ]
    assert Path(release.path("t", "2026-09-03")).match(
        f"{tmp_path}/t/run=*/year=2026/month=09/day=03"
    )


def test_upserts_replace_and_delete_by_key_across_compactions(spark, tmp_path):
    keyed_tables, release, expected = (
        KeyedTables(["n"], max_parts=3),
        Release.current(spark, tmp_path),
        {},
    )
    for change in (
        {1: "ab", 2: "c"},
        {1: "d", 3: "e"},
        {2: ""},
        {3: "fg"},
        {2: "h", 1: ""},
        {},
        {1: "i"},
    ):
        updates_df = create_df(
            spark,
            [(key, text) for key, texts in change.items() for text in texts],
            "n int, text string",
        )
        release = keyed_tables.upsert(
            release, create_numbers_df(spark, *change), {"t": updates_df}
        ).publish()
        expected |= change
        assert collect_sorted_rows(keyed_tables.read(release, "t")) == sorted(
            (key, text) for key in expected for text in expected[key]
        )
        assert len(release.parts["t"]) <= 3


def test_small_lookups_and_upserts_avoid_full_table_scan_and_rewrite(spark, tmp_path):
    keyed_tables = KeyedTables(["n"], max_parts=3, ordered=True)
    base_df = spark.range(400_000).selectExpr("int(id) n", "0 step")
    release = first_release = keyed_tables.upsert(
        Release.current(spark, tmp_path), base_df, {"t": base_df.repartition(4)}
    )
    result_df = keyed_tables.look_up(release, "t", create_numbers_df(spark, 7, 333_333))
    assert (
        sorted(map(tuple, result_df.collect())) == [(7, 0), (333_333, 0)]
        and count_rows_scanned(result_df) < 100_000
    )
    for step in range(1, 6):
        updates_df = create_numbers_df(spark, step, step + 1).withColumn(
            "step", F.lit(step)
        )
        release = keyed_tables.upsert(release, updates_df, {"t": updates_df})
    assert release.path("t", "base") == first_release.path("t", "base")
    assert collect_sorted_rows(
        keyed_tables.look_up(release, "t", create_numbers_df(spark, 0, 1, 3, 6))
    ) == [(0, 0), (1, 1), (3, 3), (6, 5)]


def test_land_batch_is_idempotent_after_crash_between_partitions(
    spark, tmp_path, monkeypatch
):
    batch_df = create_df(spark, [(1, day(1)), (2, day(2))], "n int, d date")
    fail_on_call(monkeypatch, Folder, "move", {2})
    with pytest.raises(SimulatedCrash):
        land_batch(batch_df, "d", tmp_path, "first")
    for _ in range(2):
        land_batch(batch_df, "d", tmp_path, "first")
    assert collect_sorted_rows(
        read_landed(spark, tmp_path, batch_df.select("n").schema)
    ) == [(1,), (2,)]


LINES = ["{}", "", "broken {", "{}", " ñ ", '{"a": 1}']


@pytest.fixture
def bronze_root(tmp_path) -> str:
    """Return a bronze root with two daily partitions, each holding LINES split across three small files."""
    for day_number in (1, 2):
        partition_dir = tmp_path / "bronze" / day_folder(day(day_number))
        partition_dir.mkdir(parents=True)
        for offset in range(0, len(LINES), 2):
            (partition_dir / f"{offset}.jsonl").write_text(
                "".join(f"{line}\n" for line in LINES[offset : offset + 2]), "utf-8"
            )
    return f"{tmp_path}/bronze"


def read_bronze_lines(spark, root: str, day_number: int) -> list[str]:
    return [
        row.line_text
        for row in bronze.read_lines(spark, root, [day(day_number)])
        .orderBy("line_place")
        .collect()
    ]


def test_read_lines_reads_only_requested_partitions(spark, bronze_root):
    files = bronze.read_lines(spark, bronze_root, [day(2)]).inputFiles()
    assert len(files) == 3 and all(
        "/year=2026/month=09/day=02/" in path for path in files
    )
    assert read_bronze_lines(spark, bronze_root, 9) == []


@pytest.mark.parametrize("stop_at_move", [1, 2])
def test_compaction_recovers_from_crash_at_either_rename(
    spark, bronze_root, monkeypatch, stop_at_move
):
    original_lines = read_bronze_lines(spark, bronze_root, 1)
    fail_on_call(monkeypatch, Folder, "move", {stop_at_move})
    with pytest.raises(SimulatedCrash):
        bronze.compact_day(spark, bronze_root, day(1))
    assert read_bronze_lines(spark, bronze_root, 1) == original_lines
    assert bronze.list_bronze_days(spark, bronze_root) == [day(1), day(2)]

    late_df = create_df(
        spark, [(0, day(1), "", "late\nline")], TABLE_SCHEMAS["bronze_lines"]
    )
    bronze.append_lines(late_df, ["line_id"], bronze_root, "later")
    bronze.compact_day(spark, bronze_root, day(1))
    assert read_bronze_lines(spark, bronze_root, 1) == [*original_lines, "late line"]
    assert [
        len(bronze.read_lines(spark, bronze_root, [day(n)]).inputFiles())
        for n in (1, 2)
    ] == [1, 3]


def test_compaction_splits_large_partition_and_preserves_line_order(spark, bronze_root):
    original_lines = read_bronze_lines(spark, bronze_root, 1)
    assert bronze.compact_day(spark, bronze_root, day(1), file_bytes=16) == 3
    assert len(bronze.read_lines(spark, bronze_root, [day(1)]).inputFiles()) == 2
    assert read_bronze_lines(spark, bronze_root, 1) == original_lines


def test_batch_replay_after_compaction_is_idempotent(spark, bronze_root):
    batch_df = create_df(
        spark, [(0, day(1), "", "once")], TABLE_SCHEMAS["bronze_lines"]
    )
    bronze.append_lines(batch_df, ["line_id"], bronze_root, "uncommitted")
    bronze.compact_day(spark, bronze_root, day(1))
    bronze.append_lines(batch_df, ["line_id"], bronze_root, "uncommitted")
    assert read_bronze_lines(spark, bronze_root, 1) == [*LINES, "once"]


def test_compaction_preserves_byte_order_mark_on_any_line(spark, tmp_path):
    texts = ["\ufeff{}", "\ufeff{}", "{}"]
    lines_df = create_df(
        spark,
        [(i, day(1), "ab"[i > 0], text) for i, text in enumerate(texts)],
        TABLE_SCHEMAS["bronze_lines"],
    )
    bronze.restore_files(lines_df, tmp_path / "restored", "all")
    assert bronze.compact_day(spark, tmp_path / "restored", day(1)) == 2
    assert read_bronze_lines(spark, tmp_path / "restored", 1) == texts
    bronze.append_lines(lines_df, ["line_id"], tmp_path / "appended", "all")
    assert read_bronze_lines(spark, tmp_path / "appended", 1) == [
        " \ufeff{}",
        " \ufeff{}",
        "{}",
    ]


def test_compaction_detects_corruption_of_duplicate_lines(
    spark, bronze_root, monkeypatch
):
    monkeypatch.setattr(
        bronze, "_as_written", lambda line: F.replace(line, F.lit("{}"), F.lit("[]"))
    )
    with pytest.raises(RuntimeError, match="differs"):
        bronze.compact_day(spark, bronze_root, day(1))


def test_compaction_leaves_partition_unchanged_when_verification_fails(
    spark, bronze_root, monkeypatch
):
    monkeypatch.setattr(bronze, "_as_written", F.trim)
    with pytest.raises(RuntimeError, match="differs"):
        bronze.compact_day(spark, bronze_root, day(1))
    assert read_bronze_lines(spark, bronze_root, 1) == LINES


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_compact_bronze_preserves_every_line(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    lines = read_parquet_rows(data_dir, "bronze_lines")
    expected = []
    for ingest_date in sorted({line["ingest_date"] for line in lines}):
        partition_lines = [line for line in lines if line["ingest_date"] == ingest_date]
        text_counts = Counter(line["line_text"] for line in partition_lines)
        total_bytes = sum(len(text.encode()) for text in text_counts.elements())
        expected.append(
            (
                ingest_date,
                len({line["file_name"] for line in partition_lines}),
                1,
                len(partition_lines),
                len(text_counts),
                total_bytes,
            )
        )
    assert collect_sorted_rows(QUERIES["compact_bronze"](spark, data_dir)) == expected


def test_compact_bronze_reads_source_table_old_files_and_new_files_once_each(
    spark, tmp_path
):
    lines = [
        (line_id, day(1), str(line_id % 3), str(line_id)) for line_id in range(1000)
    ]
    data_dir = write_tables(tmp_path, bronze_lines=lines)
    assert count_rows_read(
        spark, lambda: QUERIES["compact_bronze"](spark, data_dir).collect()
    ) < 3.1 * len(lines)


def test_compact_bronze_counts_null_empty_and_duplicate_lines_even_if_already_compacted(
    spark, tmp_path
):
    fragmented_rows = [
        (0, day(1), "a", None),
        (1, day(1), "a", ""),
        (2, day(1), "b", "ñ"),
        (2, day(1), "b", "ñ"),
    ]
    compacted_rows = [
        (3, day(2), "a", "{}"),
        (4, day(2), "a", "{}"),
        (5, day(2), "a", ""),
    ]
    report_df = QUERIES["compact_bronze"](
        spark, write_tables(tmp_path, bronze_lines=fragmented_rows + compacted_rows)
    )
    assert collect_sorted_rows(report_df) == [
        (day(1), 2, 1, 4, 2, 4),
        (day(2), 1, 1, 3, 2, 4),
    ]


def test_large_partition_stats_are_consistent_whether_compacted_or_skipped(
    spark, bronze_root
):
    reports = []
    for _ in range(2):
        bronze.compact_day(
            spark, bronze_root, day(1), file_bytes=16, report=reports.append
        )
    assert reports == [(day(1), files_before, 2, 6, 5, 24) for files_before in (3, 2)]


def test_from_kafka_converts_rows_to_message_schema(spark):
    kafka_df = spark.sql(
        "SELECT 2 AS partition, 7L AS offset, timestamp'2026-09-05T23:30:00Z' AS timestamp"
    )
    messages_df = from_kafka(kafka_df.withColumn("value", F.lit(b"{}")))
    assert messages_df.schema.simpleString() == MESSAGE_SCHEMA.simpleString()
    assert collect_sorted_rows(messages_df) == [
        (2, 7, make_timestamp(5, 23, 30), b"{}")
    ]


def test_kafka_options_limit_batch_size_and_default_to_earliest_offsets():
    broker_options = {"kafka.bootstrap.servers": "broker.invalid:9092"}
    limits = {"maxOffsetsPerTrigger": "50", "minPartitions": "16"}
    topic = KafkaTopic("raw", broker_options, messages_per_batch=50)
    assert (
        topic.reader_options(cores=16)
        == {"subscribe": "raw", "startingOffsets": "earliest"} | limits | broker_options
    )
    assert (
        topic.writer_options() == {"topic": "raw", "kafka.acks": "all"} | broker_options
    )
    assert (
        KafkaTopic("raw", {"startingOffsets": "latest"}).reader_options(1)[
            "startingOffsets"
        ]
        == "latest"
    )


def test_temporary_files_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_work_path(spark, "x").startswith(checkpoint_dir)
    with scratch_folder(spark) as scratch_dir:
        create_numbers_df(spark, 1).write.parquet(scratch_dir)
    assert Path(checkpoint_dir).exists() and not Path(scratch_dir).exists()


def test_materialize_checkpoints_to_shared_dir_without_caching_on_executors(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.glob("*/rdd-*/part-*"))
    materialized_df = materialize(create_numbers_df(spark, 1, 2))
    assert set(checkpoint_dir.glob("*/rdd-*/part-*")) > files_before
    assert not materialized_df.is_cached and collect_sorted_rows(materialized_df) == [
        (1,),
        (2,),
    ]
    delete_checkpoints(materialized_df)
    assert set(checkpoint_dir.glob("*/rdd-*/part-*")) <= files_before


def test_get_shared_root_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
