"""End-to-end tests that run CLI commands in the order an operator would."""

import json

from tests.support import (
    append_file,
    make_timestamp,
    day,
    make_message,
    collect_sorted_rows,
    write_tables,
)
from venuelake.catalogue import QUERIES
from venuelake.cli import main
from venuelake.sources.files import generate_unique_name
from venuelake.sources.releases import Release
from venuelake.streaming.silver import read_live_silver


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, description in entries if description != "None"] == list(
        QUERIES
    )


def test_query_writes_its_result(spark, awkward_dir, tmp_path):
    assert (
        main(
            f"query city_distribution --data {awkward_dir} --output {tmp_path}/out".split(),
            spark,
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out")
    ) == collect_sorted_rows(QUERIES["city_distribution"](spark, awkward_dir))


def test_pipeline_stages_run_as_separate_commands(spark, tmp_path):
    for offset in (1, 2):
        record = {"location_id": 7, "plan_names": [f"plan {offset}"]}
        append_file(
            tmp_path / "topic",
            "topic_messages",
            [make_message(offset, make_timestamp(5), record)],
        )
    schema = generate_unique_name("test")
    for command in (
        "drain --topic ~/topic --batch-size 1 --bronze ~/bronze --quarantine ~/bad --checkpoint ~/progress",
        "compact --bronze ~/bronze",
        "silver --bronze ~/bronze --silver ~/silver --dates 2026-09-05",
        "validate --silver ~/silver --date 2026-09-05 --reports ~/validation --strict",
        f"load --silver ~/silver --date 2026-09-05 --schema {schema} --warehouse ~/warehouse",
        f"gold --schema {schema} --reports ~/tests",
        "dashboard --silver ~/silver --date 2026-09-05 --reports ~/dashboard",
    ):
        assert main(command.replace("~", str(tmp_path)).split(), spark) == 0
    assert collect_sorted_rows(spark.table(f"{schema}.bridge_club_plan")) == [
        (7, "plan 2")
    ]
    assert collect_sorted_rows(
        Release.current(spark, tmp_path / "dashboard").read("plan_distribution")
    ) == [("plan 2", 1, 1.0, 0, 1)]


def test_published_pages_are_streamed_to_live_silver_tables(spark, tmp_path):
    payload = json.dumps(
        {"locations": [{"id": 7, "name": "first"}, {"id": "07", "name": "second"}]}
    )
    append_file(
        tmp_path / "pages", "api_pages", [(1, 1, "u", make_timestamp(5), payload)]
    )
    for command in (
        "publish --pages ~/pages --topic ~/topic --quarantine ~/bad_pages",
        "live-silver --topic ~/topic --silver ~/silver --quarantine ~/bad --checkpoint ~/progress",
    ):
        assert main(command.replace("~", str(tmp_path)).split(), spark) == 0
    assert collect_sorted_rows(
        read_live_silver(spark, tmp_path / "silver")["clubs"],
        "location_id",
        "club_name",
    ) == [(7, "second")]


def test_history_populates_all_incremental_tables(spark, tmp_path):
    record = {
        "record_id": 1,
        "ingest_date": day(5),
        "location_id": "7",
        "scraped_at": "2026-09-05T10:00:00Z",
    }
    data_dir = write_tables(tmp_path, bronze_records=[record])
    assert (
        main(f"history --data {data_dir} --history {tmp_path}/history".split(), spark)
        == 0
    )
    for name in ("clubs", "versions", "bridges", "scrape_dates", "summaries"):
        assert Release.current(spark, tmp_path / "history" / name).number > 0


def test_daily_fails_when_a_date_is_not_published(spark, tmp_path, capsys):
    payload = json.dumps({"locations": [{"id": 1, "plan_names": [None]}]})
    append_file(
        tmp_path / "pages", "api_pages", [(1, 1, "u", make_timestamp(5), payload)]
    )
    command = f"daily --pages {tmp_path}/pages --lake {tmp_path}/lake --schema {generate_unique_name('test')}"
    assert main(command.split(), spark) == 1
    assert "'failed_tests': 2" in capsys.readouterr().err


def test_history_and_reports_update_incrementally_after_daily_run(
    spark, tmp_path, capsys
):
    schema = generate_unique_name("test")
    for day_of_month in (5, 6):
        payload = json.dumps({"locations": [{"id": 7, "name": f"day {day_of_month}"}]})
        append_file(
            tmp_path / "pages",
            "api_pages",
            [(day_of_month, 1, "u", make_timestamp(day_of_month), payload)],
        )
        previous_files = {
            path: path.read_bytes()
            for path in tmp_path.glob("lake/bronze_records/records/*/*.parquet")
        }
        for path in previous_files:
            # Temporarily corrupt the file so that any attempt to reread it fails.
            path.write_bytes(b"ruined")
        for command in (
            f"daily --pages ~/pages --lake ~/lake --schema {schema}",
            "records --bronze ~/lake/bronze --data ~/lake",
            "history --data ~/lake --history ~/history",
        ):
            assert main(command.replace("~", str(tmp_path)).split(), spark) == 0
        assert capsys.readouterr().out.endswith(f"Merged: 2026-09-0{day_of_month}\n")
    for path, content in previous_files.items():
        path.write_bytes(content)
    open_versions_df = Release.current(spark, tmp_path / "history/versions").read(
        "open"
    )
    assert previous_files and collect_sorted_rows(
        open_versions_df, "version_number", "club_name"
    ) == [(2, "day 6")]
    assert collect_sorted_rows(
        QUERIES["kpi_trend"](spark, f"{tmp_path}/lake"), "total_clubs"
    ) == [(1,), (1,)]
