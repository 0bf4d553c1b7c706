"""Streaming jobs match the batch result regardless of input order, batch boundaries and restarts."""

import json
import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    append_file,
    assert_matches_sql,
    make_timestamp,
    day,
    fail_on_call,
    create_df,
    make_message,
    collect_sorted_rows,
    count_rows_read,
    read_parquet_rows,
)
from venuelake.operators.checks import CheckFailed
from venuelake.plans.lake.silver import clubs_with_child_counts
from venuelake.schemas import DAY_COLUMN, MESSAGE_SCHEMA, TABLE_SCHEMAS
from venuelake.sources.bronze import read_lines
from venuelake.sources.landing import read_landed
from venuelake.sources.releases import Release
from venuelake.sources.tables import read_table, stream_parquet
from venuelake.sources.topic import FolderTopic
from venuelake.streaming import (
    alerts,
    batches,
    clubs,
    drain,
    lineage,
    ordered,
    replays,
    silver,
    sql,
    traffic,
)


def run_drain(stream, root, _):
    drain.drain_to_bronze(stream, f"{root}/out", f"{root}/bad", f"{root}/progress")
    return drain.build_drain_report(stream.sparkSession, f"{root}/out", f"{root}/bad")


def run_latest_clubs(stream, root, _):
    return clubs.track_clubs(stream, f"{root}/out", f"{root}/progress")


def run_cities(stream, root, _):
    return clubs.track_cities(stream, f"{root}/out", f"{root}/progress")


def run_replays(stream, root, _):
    deduplicated_df = replays.deduplicate_messages(
        stream, f"{root}/out", f"{root}/bad", f"{root}/progress"
    )
    return deduplicated_df.select("location_id", "scraped_at")


def run_silver(stream, root, _):
    silver.topic_to_silver(stream, f"{root}/out", f"{root}/bad", f"{root}/progress")
    tables = silver.read_live_silver(stream.sparkSession, f"{root}/out")
    return clubs_with_child_counts(tables, ["scraped_at", "city_state"])


def run_periods(stream, root, _):
    return traffic.track_ingest_windows(stream, f"{root}/out", f"{root}/progress")


def run_sessions(stream, root, _):
    return traffic.track_sessions(stream, f"{root}/out", f"{root}/progress")


def run_alerts(stream, root, data_dir):
    published_df = read_table(stream.sparkSession, data_dir, "silver_clubs")
    alerts_df = alerts.write_price_alerts(
        stream, published_df, f"{root}/out", f"{root}/progress"
    )
    return alerts_df.select(
        "msg_offset",
        "location_id",
        "tier",
        "published_price",
        "new_price",
        "price_ratio",
    )


JOBS = {
    run_drain: (drain, sql.DRAIN_TOPIC_TO_BRONZE),
    run_latest_clubs: (clubs, sql.STREAM_LATEST_CLUBS),
    run_cities: (clubs, sql.STREAM_CITY_KPIS),
    run_replays: (
        replays,
        f"SELECT location_id, scraped_at FROM ({sql.STREAM_DROP_REPLAYS})",
    ),
    run_silver: (silver, sql.STREAM_TOPIC_TO_SILVER),
    run_periods: (traffic, sql.STREAM_INGEST_WINDOWS),
    run_sessions: (traffic, sql.STREAM_DRAIN_SESSIONS),
    run_alerts: (alerts, sql.STREAM_PRICE_ALERTS),
}


def fail_before_second_commit(monkeypatch, module) -> None:
    """Fail once after the second batch is fully processed but before it commits, so that Spark replays it."""
    processed_batches = []

    def for_each_batch(stream, checkpoint, process_batch, *mode):
        def process_then_fail(batch_df, batch_name):
            process_batch(batch_df, batch_name)
            processed_batches.append(batch_name)
            if len(processed_batches) == 2:
                raise OSError("stopped by the test")

        batches.for_each_batch(stream, checkpoint, process_then_fail, *mode)

    monkeypatch.setattr(module, "for_each_batch", for_each_batch)


@pytest.mark.parametrize("job", JOBS)
def test_shuffled_stream_matches_batch_result_after_restart(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    module, expected_sql = JOBS[job]
    table = "bronze_records" if module is clubs else "topic_messages"
    source_dir = tmp_path / "source"
    rows = read_parquet_rows(awkward_dir, table)
    random.Random(8).shuffle(rows)

    def run_job():
        if module is clubs:
            return job(
                stream_parquet(spark, source_dir, TABLE_SCHEMAS[table], 1),
                tmp_path,
                awkward_dir,
            )
        return job(
            FolderTopic(str(source_dir), bytes_per_batch=1).stream(spark),
            tmp_path,
            awkward_dir,
        )

    append_file(source_dir, table, rows[0::3])
    append_file(source_dir, table, rows[1::3])
    fail_before_second_commit(monkeypatch, module)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_job()
    append_file(source_dir, table, rows[2::3])
    assert_matches_sql(run_job(), expected_sql, awkward_dir)
    assert_matches_sql(run_job(), expected_sql, awkward_dir)


def test_drain_preserves_content_order_and_original_bytes(spark, tmp_path):
    record = {"location_id": 1, "unknown": [1.50, "ñ"], "prices": []}
    # The Latin-1 payload is synthetic test data.
    payloads = {
        9: b'{"n": 9}',
        2: json.dumps(record, indent=2).encode(),
        5: b'{"n": "\xe9"}',
        7: None,
    }
    append_file(
        tmp_path / "topic",
        "topic_messages",
        [
            make_message(offset, make_timestamp(5, 23), v)
            for offset, v in payloads.items()
        ],
    )
    run_drain(FolderTopic(f"{tmp_path}/topic").stream(spark), tmp_path, None)
    bronze_lines = (
        read_lines(spark, f"{tmp_path}/out", [day(6)]).orderBy("line_place").collect()
    )
    assert [json.loads(line.line_text) for line in bronze_lines] == [record, {"n": 9}]
    quarantined_df = read_landed(spark, f"{tmp_path}/bad", MESSAGE_SCHEMA)
    assert collect_sorted_rows(quarantined_df, "msg_offset", "msg_value") == [
        (5, payloads[5]),
        (7, None),
    ]


def test_drain_ingests_late_file_with_old_modification_time(spark, tmp_path):
    topic_dir = tmp_path / "topic"
    append_file(topic_dir, "topic_messages", [make_message(1, make_timestamp(5), {})])
    run_drain(FolderTopic(str(topic_dir)).stream(spark), tmp_path, None)
    append_file(topic_dir, "topic_messages", [make_message(2, make_timestamp(5), {})])
    late_file = max(topic_dir.iterdir())
    one_year_ago = late_file.stat().st_mtime - 365 * 24 * 3600
    os.utime(late_file, (one_year_ago, one_year_ago))
    assert collect_sorted_rows(
        run_drain(FolderTopic(str(topic_dir)).stream(spark), tmp_path, None), "landed"
    ) == [(2,)]


def test_ingest_windows_count_club_after_publish_failure(spark, tmp_path, monkeypatch):
    append_file(
        tmp_path / "topic",
        "topic_messages",
        [make_message(1, make_timestamp(1, 0, 4), {"location_id": 7})],
    )
    stream = FolderTopic(f"{tmp_path}/topic").stream(spark)
    fail_on_call(monkeypatch, Release, "publish", {1}, OSError)
    with pytest.raises(StreamingQueryException):
        run_periods(stream, tmp_path, None)
    assert collect_sorted_rows(
        run_periods(stream, tmp_path, None), "window_start", "messages", "clubs"
    ) == [(make_timestamp(1, 0), 1, 1)]


def test_session_can_span_multiple_days(spark):
    messages_29s_apart = [
        (
            0,
            n,
            make_timestamp(1, 20)
            + n * (make_timestamp(1, 0, 0, 29) - make_timestamp(1, 0)),
            b"x",
        )
        for n in range(7000)
    ]
    last_ts = messages_29s_apart[-1][2]
    next_session_ts = last_ts + (make_timestamp(1, 0, 0, 30) - make_timestamp(1, 0))
    sessions_df = traffic.sessionize_slots(
        traffic.aggregate_traffic_slots(
            create_df(
                spark,
                [*messages_29s_apart, (0, -1, next_session_ts, None)],
                MESSAGE_SCHEMA,
            )
        )
    )
    assert collect_sorted_rows(sessions_df) == [
        (make_timestamp(1, 20), last_ts, 7000, 7000, 0, 6999),
        (next_session_ts, next_session_ts, 1, 0, -1, -1),
    ]


def test_deduplicates_extreme_timestamps_across_restart(spark, tmp_path):
    timestamps = ["0001-01-01T00:00:00+01:00", "9999-12-31T23:59:59-05:00"]
    for start_offset in (0, 10):
        messages = [
            make_message(
                start_offset + n,
                make_timestamp(5),
                {"location_id": 1, "scraped_at": timestamps[n % 2]},
            )
            for n in range(4)
        ]
        append_file(tmp_path / "topic", "topic_messages", messages)
        deduplicated_df = run_replays(
            FolderTopic(f"{tmp_path}/topic").stream(spark), tmp_path, None
        )
        assert collect_sorted_rows(deduplicated_df.selectExpr("year(scraped_at)")) == [
            (0,),
            (10_000,),
        ]


@pytest.mark.parametrize(
    ("job", "columns", "last"),
    [(run_replays, "location_id", 9), (run_periods, "clubs", 4)],
)
def test_late_batch_does_not_read_existing_output(spark, tmp_path, job, columns, last):
    def publish_and_run(*club_ids: int):
        messages = [
            make_message(
                club_id + len(club_ids) * 10, make_timestamp(5), make_payload(club_id)
            )
            for club_id in club_ids
        ]
        append_file(tmp_path / "topic", "topic_messages", messages)
        return job(FolderTopic(f"{tmp_path}/topic").stream(spark), tmp_path, None)

    def make_payload(club_id: int) -> dict:
        return {"location_id": club_id, "scraped_at": "2026-09-05"}

    publish_and_run(1, 2, 3)
    original_files = {
        path: path.read_bytes() for path in (tmp_path / "out").rglob("*.parquet")
    }
    for path, content in original_files.items():
        # Corrupt the files for the duration of the batch, so that any attempt to read them fails.
        path.write_bytes(bytes(len(content)))
    result_df = publish_and_run(1, 9)
    for path, content in original_files.items():
        path.write_bytes(content)
    assert (
        original_files
        and collect_sorted_rows(result_df, columns)[-1] == (last,)
        and len(set(collect_sorted_rows(result_df))) == result_df.count()
    )


def test_city_kpis_retract_extreme_price_when_club_changes_city(spark, tmp_path):
    def make_record(record_id: int, club_id: str, city: str, price: str) -> dict:
        return {
            "record_id": record_id,
            "location_id": club_id,
            "city_state": city,
            "prices": {"black": {"value": price}},
        }

    def ingest_and_collect_kpis(*records: dict) -> list[tuple]:
        append_file(tmp_path / "source", "bronze_records", list(records))
        stream = stream_parquet(
            spark, tmp_path / "source", TABLE_SCHEMAS["bronze_records"], 1
        )
        return collect_sorted_rows(
            run_cities(stream, tmp_path, None), "city_state", "clubs", "avg_price_black"
        )

    ingest_and_collect_kpis(
        make_record(1, "1", "a", "0.1"),
        make_record(2, "2", "a", "1e300"),
        make_record(3, "3", "b", "0"),
    )
    assert ingest_and_collect_kpis(
        make_record(4, "2", "c", "-7"), make_record(5, "3", "c", "x")
    ) == [("a", 1, 0.1), ("c", 2, -7.0)]


def create_interleaved_topic(topic_dir) -> FolderTopic:
    """Create a two-file topic with interleaved offsets: seven records of one club and timestamp, two invalid ones."""
    payloads = {
        offset: {"location_id": 7, "plan_names": [str(offset), "all"]}
        for offset in range(7)
    } | {7: None, 8: {}}
    for offsets in ((6, 3, 1, 8), (0, 5, 2, 4, 7)):
        append_file(
            topic_dir,
            "topic_messages",
            [
                make_message(offset, make_timestamp(5), payloads[offset])
                for offset in offsets
            ],
        )
    return FolderTopic(str(topic_dir))


def test_lineage_batches_by_offset_after_restart_with_new_batch_size(
    spark, tmp_path, monkeypatch
):
    topic = create_interleaved_topic(tmp_path / "topic")
    fail_on_call(monkeypatch, lineage, "append_by_day", {2}, OSError)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        lineage.build_message_lineage(spark, topic, tmp_path, messages_per_batch=4)
    append_file(
        tmp_path / "topic",
        "topic_messages",
        [make_message(n, make_timestamp(6), {"location_id": n}) for n in (20, 21)],
    )
    lineage_df = lineage.build_message_lineage(
        spark, topic, tmp_path, messages_per_batch=1
    )

    committed_df = ordered.read_committed_batches(spark, f"{tmp_path}/checkpoint")
    batch_metadata = collect_sorted_rows(
        committed_df, "batch_number", "first_offset", "last_offset", "messages"
    )
    assert batch_metadata == [
        (1, 0, 3, 4),
        (2, 4, 7, 4),
        (3, 8, 8, 1),
        (4, 20, 20, 1),
        (5, 21, 21, 1),
    ]
    assert collect_sorted_rows(
        lineage_df, "msg_offset", "outcome", "kept_offset", "silver_rows"
    )[5:10] == [
        (5, "superseded", 6, 0),
        (6, "kept", 6, 3),
        (7, "bad_message", None, 0),
        (8, "bad_id", None, 0),
        (20, "kept", 20, 1),
    ]
    [(file_name, line_number)] = collect_sorted_rows(
        lineage_df.filter("msg_offset = 6"), "file_name", "line_number"
    )
    line = (
        (tmp_path / "bronze/year=2026/month=09/day=05" / file_name)
        .read_text()
        .splitlines()[line_number - 1]
    )
    assert json.loads(line)["plan_names"] == ["6", "all"]


def test_lineage_is_not_published_when_bronze_reconciliation_fails(spark, tmp_path):
    partition_dir = tmp_path / "bronze/year=2026/month=09/day=05"
    partition_dir.mkdir(parents=True)
    (partition_dir / "stray.jsonl").write_text('{"location_id": 1}')
    with pytest.raises(CheckFailed, match="reconciliation"):
        lineage.build_message_lineage(
            spark, create_interleaved_topic(tmp_path / "topic"), tmp_path
        )
    assert Release.current(spark, tmp_path / "lineage").number == 0


def test_lineage_and_reconciliation_share_single_silver_scan(spark, tmp_path):
    plans = [str(number) for number in range(5000)]
    append_file(
        tmp_path / "topic",
        "topic_messages",
        [make_message(0, make_timestamp(5), {"location_id": 1, "plan_names": plans})],
    )
    rows_read = count_rows_read(
        spark,
        lambda: lineage.build_message_lineage(
            spark, FolderTopic(f"{tmp_path}/topic"), tmp_path
        ),
    )
    assert len(plans) < rows_read < 1.1 * len(plans)


def test_lineage_handles_nulls_replays_and_empty_day_after_landing_failure(
    spark, tmp_path, monkeypatch
):
    # These messages, including the malformed one, are synthetic test data.
    club = {"location_id": 7, "plan_names": ["a", None]}
    dated_payloads = [
        (6, club),
        (4, club),
        (5, None),
        (6, {"location_id": None}),
        (5, b"cut {"),
        (6, club),
        (4, {}),
    ]
    append_file(
        tmp_path / "topic",
        "topic_messages",
        [
            make_message(n, make_timestamp(d), payload)
            for n, (d, payload) in enumerate(dated_payloads)
        ],
    )
    topic = FolderTopic(f"{tmp_path}/topic")
    fail_on_call(monkeypatch, lineage, "land_messages", {2}, OSError)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        lineage.build_message_lineage(spark, topic, tmp_path, messages_per_batch=4)
    lineage_df = lineage.build_message_lineage(
        spark, topic, tmp_path, messages_per_batch=4
    )

    assert collect_sorted_rows(
        lineage_df, "msg_offset", "outcome", "kept_offset", "line_number", "silver_rows"
    ) == [
        (0, "superseded", 5, 1, 0),
        (1, "kept", 1, 1, 3),
        (2, "bad_message", None, None, 0),
        (3, "bad_id", None, 2, 0),
        (4, "bad_message", None, None, 0),
        (5, "kept", 5, 1, 3),
        (6, "bad_id", None, 1, 0),
    ]
    reconciliation_df = Release.current(spark, tmp_path / "lineage").read_days(
        "reconciliation", DAY_COLUMN
    )
    measures = [
        "landed_messages",
        "matched_lines",
        "quarantined_messages",
        "quarantined_lines",
        "clubs",
        "silver_rows",
    ]
    assert collect_sorted_rows(
        reconciliation_df.groupBy(DAY_COLUMN).pivot("measure", measures).sum("stored")
    ) == [
        (day(4), 2, 2, 0, 1, 1, 3),
        (day(5), 0, 0, 2, 0, 0, 0),
        (day(6), 3, 3, 0, 1, 1, 3),
    ]
