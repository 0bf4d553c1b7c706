"""Highly compressible text is partitioned by its uncompressed size. Pages and messages are synthetic test data."""

import json

import pytest
from pyspark.sql import functions as F

from tests.support import (
    append_file,
    make_timestamp,
    make_message,
    collect_sorted_rows,
    write_tables,
)
from venuelake.plans.lake.pages import messages_and_report
from venuelake.sources import tables
from venuelake.sources.topic import FolderTopic
from venuelake.streaming.ordered import for_each_ordered_batch

MAX_TASK_BYTES = 200_000
CLUBS = [{"id": club_id, "name": "x" * 10_000} for club_id in range(100)]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(tables, "TEXT_BYTES_PER_TASK", MAX_TASK_BYTES)


def largest_partition_bytes(messages_df) -> int:
    return max(
        size
        for _, size in collect_sorted_rows(
            messages_df.groupBy(F.spark_partition_id()).agg(
                F.sum(F.length("msg_value"))
            )
        )
    )


def test_page_parsing_limits_partition_size_for_single_small_file(spark, tmp_path):
    pages = [
        (n, 1, "url", make_timestamp(1), json.dumps({"locations": [club]}))
        for n, club in enumerate(CLUBS)
    ]
    pages_df = tables.read_table(
        spark, write_tables(tmp_path, api_pages=pages), "api_pages"
    )
    with messages_and_report(pages_df) as (messages_df, _):
        assert collect_sorted_rows(messages_df, "msg_partition", "msg_offset") == [
            (n, 0) for n in range(len(CLUBS))
        ]
        assert largest_partition_bytes(messages_df) <= MAX_TASK_BYTES


def test_drain_limits_partition_size_for_single_small_file(spark, tmp_path):
    batches = []
    append_file(
        tmp_path / "topic",
        "topic_messages",
        [make_message(n, make_timestamp(1), club) for n, club in enumerate(CLUBS)],
    )

    def record_batch(messages_df, *_) -> None:
        batches.append(
            (
                collect_sorted_rows(messages_df, "msg_offset"),
                largest_partition_bytes(messages_df) <= MAX_TASK_BYTES,
            )
        )

    for_each_ordered_batch(
        spark,
        FolderTopic(str(tmp_path / "topic")),
        str(tmp_path / "checkpoint"),
        60,
        record_batch,
    )
    assert batches == [
        ([(n,) for n in offsets], True) for offsets in (range(60), range(60, 100))
    ]
