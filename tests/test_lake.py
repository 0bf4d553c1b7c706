"""Tests for the daily pipeline: API page ingestion, Silver, warehouse loads, Gold and orchestration."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    SimulatedCrash,
    make_timestamp,
    bronze_records,
    day,
    fail_on_call,
    final_plan,
    create_df,
    collect_sorted_rows,
    count_rows_read,
    create_silver_datasets,
    write_tables,
)
from venuelake.operators.checks import CheckFailed
from venuelake.plans.lake import (
    cleaning,
    daily,
    gold,
    pages,
    quarantine,
    run_log,
    silver,
    silver_job,
    warehouse,
)
from venuelake.plans.lake.records import load_records
from venuelake.plans.quality import datasets, discovery, lines
from venuelake.schemas import RAW_FIELDS, SILVER_SCHEMAS, TABLE_SCHEMAS
from venuelake.sources.bronze import append_lines, compact_day
from venuelake.sources.catalog import (
    WarehouseConnector,
    ensure_schema,
    create_temp_schema,
)
from venuelake.sources.files import generate_unique_name
from venuelake.sources.releases import Release
from venuelake.sources.tables import read_silver, read_table, silver_paths
from venuelake.sources.topic import FolderTopic, decode_messages


def append_to_bronze(spark, root, batch_id: str, *entries) -> None:
    """Append (date, record or raw text) pairs to Bronze."""
    rows = [
        (i, d, "", value if isinstance(value, str) else json.dumps(value))
        for i, (d, value) in enumerate(entries)
    ]
    append_lines(
        create_df(spark, rows, TABLE_SCHEMAS["bronze_lines"]),
        ["line_id"],
        root,
        batch_id,
    )


def create_pages_df(spark, *entries):
    """Create a DataFrame of API pages from (timestamp, locations) pairs."""
    rows = [
        (i, 1, "u", timestamp, json.dumps({"locations": locations}))
        for i, (timestamp, locations) in enumerate(entries)
    ]
    return create_df(spark, rows, TABLE_SCHEMAS["api_pages"])


def test_page_records_round_trip_through_topic(spark, awkward_dir, tmp_path):
    pages_df = read_table(spark, awkward_dir, "api_pages")
    topic = FolderTopic(f"{tmp_path}/topic")
    pages.publish_pages(pages_df, topic, f"{tmp_path}/unreadable")
    expected = collect_sorted_rows(
        pages.extract_page_records(pages_df), "fetch_id", "list_index", *RAW_FIELDS
    )
    assert (
        expected
        and collect_sorted_rows(
            decode_messages(topic.read(spark)),
            "msg_partition",
            "msg_offset",
            *RAW_FIELDS,
        )
        == expected
    )

    values = [
        value.decode()
        for (value,) in collect_sorted_rows(topic.read(spark), "msg_value")
    ]
    assert all(list(json.loads(value)) == list(RAW_FIELDS) for value in values)
    assert any("Río" in value for value in values) and not any(
        "\\u00" in value for value in values
    )
    assert json.loads(values[0])["scraped_at"].endswith(":00:00+00:00")
    reasons = {
        reason
        for (reason,) in collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/unreadable"), "reason"
        )
    }
    assert reasons == {"no_payload", "not_a_json_object", "no_locations_list"}


def test_normalizes_record_into_six_silver_datasets(spark):
    def make_schedule_entry(weekday, time):
        return {"table": {"weekday": weekday, "time": time}}

    record = {
        "location_id": " 01",
        "club_name": " \tA ",
        "latitude": "4,6",
        "opened": "yes",
        "franchise": "si",
        "prices": {"black_sin_permanencia": {"value": "9.5"}},
        "plan_names": ["x", "x", "X", None, None],
        "facilities": [
            {"id": 1, "name": "z"},
            None,
            {"id": 1, "name": "a"},
            {"name": "b"},
        ],
        "features": [],
        "schedules": {
            "SÁB": [make_schedule_entry(None, "h"), make_schedule_entry("b", "h")],
            "Sáb": [make_schedule_entry("a", "h")],
            "Fes": [None],
            "Lun": [None],
        },
        "scraped_at": "2026-09-01T12:00:00Z",
    }
    record_without_timestamp = {"location_id": "1", "plan_names": ["lost"]}
    bronze_df = bronze_records(
        spark, {**record, "club_name": "tied"}, record, record_without_timestamp
    )
    silver_dfs = silver.build_datasets(
        cleaning.get_latest_records(bronze_df, silver.RECORD_COLUMNS)
    )
    club_columns = (
        "location_id",
        "club_name",
        "latitude",
        "opened",
        "franchise",
        "price_black",
        "price_black_no_commitment",
    )
    assert collect_sorted_rows(silver_dfs["clubs"], *club_columns) == [
        (1, "\tA", None, True, None, None, 9.5)
    ]
    assert collect_sorted_rows(
        silver_dfs["facilities"], "facility_id", "facility_name"
    ) == [(None, None), (1, "z")]
    assert (
        collect_sorted_rows(silver_dfs["features"])
        == collect_sorted_rows(silver_dfs["activities"])
        == []
    )
    assert collect_sorted_rows(silver_dfs["club_plans"]) == [
        (1, None),
        (1, "X"),
        (1, "x"),
    ]
    assert collect_sorted_rows(silver_dfs["schedules"]) == [
        (1, "Monday", None, None),
        (1, "Saturday", "a", "h"),
    ]
    assert all(
        silver_dfs[name].schema.simpleString() == schema.simpleString()
        for name, schema in SILVER_SCHEMAS.items()
    )


def test_child_datasets_need_one_scan_and_one_shuffle(spark, awkward_dir):
    latest_df = cleaning.get_daily_records(
        read_table(spark, awkward_dir, "bronze_records"), silver.RECORD_COLUMNS
    )
    for child_df in (
        silver.schedules(latest_df),
        silver.extract_all_services(latest_df),
        silver.club_plans(latest_df),
    ):
        plan = final_plan(child_df)
        assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
        assert "club_name" not in plan and "Python" not in plan


def test_silver_job_profiles_quarantines_and_overwrites_one_partition(spark, tmp_path):
    bronze_root = f"{tmp_path}/bronze"
    silver_root = f"{tmp_path}/silver"
    day1_lines = [
        {"location_id": 1, "plan_names": ["a"]},
        *[{"location_id": "x"}] * 2,
        "[",
        {"location_id": 2},
    ]
    day2_record = {"location_id": 5, "plan_names": ["b"]}
    append_to_bronze(
        spark,
        bronze_root,
        "1",
        *((day(1), line) for line in day1_lines),
        (day(2), day2_record),
    )
    silver_job.build_silver(spark, bronze_root, silver_root, [day(1), day(2)])
    append_to_bronze(
        spark,
        bronze_root,
        "2",
        (day(1), {"location_id": "01", "club_name": "later"}),
        (day(2), {"location_id": 6}),
    )
    release = silver_job.build_silver(spark, bronze_root, silver_root, [day(1)])

    silver_dfs = silver_job.read_days(release)
    assert collect_sorted_rows(silver_dfs["clubs"], "location_id", "club_name") == [
        (1, "later"),
        (2, None),
        (5, None),
    ]
    assert collect_sorted_rows(silver_dfs["club_plans"]) == [(5, "b", day(2))]
    invalid_id_row = ("unusable_location_id", '{"location_id": "x"}')
    assert collect_sorted_rows(release.read("quarantine"), "reason", "line_text") == [
        ("not_a_json_object", "["),
        invalid_id_row,
        invalid_id_row,
    ]
    profile_df = release.read("profile", ["2026-09-01"]).filter(
        "field_name = 'club_name'"
    )
    assert collect_sorted_rows(
        profile_df, "lines", "rejected_lines", "distinct_ids", "nulls"
    ) == [(6, 3, 2, 1)]
    bronze_df, bad_lines_df = silver_job.read_bronze(spark, bronze_root, day(1))
    assert (
        bronze_df.columns[1:],
        bronze_df.count(),
        collect_sorted_rows(bad_lines_df, "line_text"),
    ) == (list(RAW_FIELDS), 5, [("[",)])


def test_silver_with_duplicate_keys_is_not_published(spark, tmp_path, monkeypatch):
    append_to_bronze(
        spark,
        tmp_path / "bronze",
        "1",
        (day(1), {"location_id": 1, "plan_names": ["a"]}),
    )
    original_club_plans = silver.club_plans
    monkeypatch.setattr(
        silver,
        "club_plans",
        lambda *args: original_club_plans(*args).union(original_club_plans(*args)),
    )
    with pytest.raises(CheckFailed, match="club_plans"):
        silver_job.build_silver(
            spark, tmp_path / "bronze", tmp_path / "silver", [day(1)]
        )
    assert Release.current(spark, tmp_path / "silver").number == 0


def test_views_reflect_loads_from_plain_partition_directories(spark, tmp_path):
    schema = create_temp_schema(spark)
    root = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        warehouse.load_day(spark, day(1), root, schema)
    with pytest.raises(LookupError, match="CLUBS"):
        gold.create_staging_views(spark, schema)

    for day_number, plan_rows in (
        (1, [(1, "a"), (1, "a"), (None, "b")]),
        (2, [(2, "c")]),
    ):
        paths = silver_job.day_paths(spark, root, day(day_number))
        for name, df in create_silver_datasets(spark, club_plans=plan_rows).items():
            df.write.parquet(paths[name])
        Path(paths["club_plans"], "notes.txt").write_text("not Parquet")
    report_df = warehouse.load_day(spark, day(1), root, schema).filter(
        "source_rows > 0"
    )
    assert collect_sorted_rows(report_df) == [
        ("CLUB_PLANS", "LOCATION_ID,PLAN_NAME", 3, 3, 1)
    ]
    gold.create_staging_views(spark, schema)
    gold.create_gold_views(spark, schema)
    assert collect_sorted_rows(spark.table(f"{schema}.dim_plan")) == [("a",), ("b",)]
    warehouse.load_day(spark, day(2), root, schema)
    assert collect_sorted_rows(spark.table(f"{schema}.bridge_club_plan")) == [(2, "c")]

    spark.range(1).toDF("Location_Id").write.mode("overwrite").saveAsTable(
        f"{schema}.club_plans"
    )
    with pytest.raises(LookupError, match="plan_name"):
        gold.create_staging_views(spark, schema)


def test_reload_through_connector_overwrites_table(spark, awkward_dir, tmp_path):
    paths = {"club_plans": silver_paths(awkward_dir)["club_plans"]}
    connector = WarehouseConnector("orc", table_option="path")
    for _ in range(2):
        warehouse.load_datasets(spark, paths, f"{tmp_path}/SILVER", connector)
    loaded_df = spark.read.orc(f"{tmp_path}/SILVER.CLUB_PLANS")
    assert loaded_df.columns == ["LOCATION_ID", "PLAN_NAME"]
    assert collect_sorted_rows(loaded_df) == collect_sorted_rows(
        read_table(spark, awkward_dir, "silver_club_plans")
    )


def test_row_loss_or_write_error_fails_load_and_preserves_existing_rows(
    spark, awkward_dir, monkeypatch
):
    paths = {"clubs": silver_paths(awkward_dir)["clubs"]}
    schema = create_temp_schema(spark)
    original_replace_table = warehouse.replace_table
    [(loaded_count,)] = collect_sorted_rows(
        warehouse.load_datasets(spark, paths, schema), "loaded_rows"
    )
    monkeypatch.setattr(
        warehouse,
        "replace_table",
        lambda df, *args: original_replace_table(df.distinct(), *args),
    )
    with pytest.raises(CheckFailed, match="CLUBS"):
        warehouse.load_datasets(spark, paths, schema)
    with pytest.raises(Exception, match="stopped by the test"):
        original_replace_table(
            spark.range(1).filter("assert_true(id > 0, 'stopped by the test') IS NULL"),
            schema,
            "CLUBS",
            1,
        )
    assert spark.table(f"{schema}.clubs").count() == loaded_count


def test_load_reads_each_row_once_to_copy_and_once_to_validate(spark, tmp_path):
    plan_rows = [(location_id, "a") for location_id in range(100)]
    paths = silver_paths(write_tables(tmp_path, silver_club_plans=plan_rows))
    schema = create_temp_schema(spark)
    assert count_rows_read(
        spark, lambda: warehouse.load_datasets(spark, paths, schema)
    ) == 2 * len(plan_rows)


def test_load_reports_counts_for_null_ids_duplicates_and_empty_datasets(
    spark, tmp_path_factory
):
    schema = create_temp_schema(spark)
    for plan_rows, expected_counts in (
        ([(1, "a"), (1, "a"), (None, "b"), (2, None), (None, None)], (5, 5, 2)),
        ([], (0, 0, 0)),
    ):
        paths = silver_paths(
            write_tables(tmp_path_factory.mktemp("silver"), silver_club_plans=plan_rows)
        )
        report_df = warehouse.load_datasets(
            spark, {"club_plans": paths["club_plans"]}, schema
        )
        assert collect_sorted_rows(report_df) == [
            ("CLUB_PLANS", "LOCATION_ID,PLAN_NAME", *expected_counts)
        ]
        assert spark.table(f"{schema}.club_plans").count() == len(plan_rows)


def test_load_fails_if_table_location_is_stale(
    spark, awkward_dir, tmp_path, monkeypatch
):
    paths = {"clubs": silver_paths(awkward_dir)["clubs"]}
    schema = generate_unique_name("test")
    original_sql = spark.sql
    ensure_schema(spark, schema, tmp_path / "ware house")
    for _ in range(2):
        warehouse.load_datasets(spark, paths, schema)
    monkeypatch.setattr(
        spark,
        "sql",
        lambda query, *args: (
            None if "SET LOCATION" in query else original_sql(query, *args)
        ),
    )
    with pytest.raises(CheckFailed, match="files that were counted"):
        warehouse.load_datasets(spark, paths, schema)


def test_gold_quality_gate_raises_after_writing_all_check_results(spark, tmp_path):
    gold_dfs = gold.build_gold_relations(
        create_silver_datasets(spark, club_plans=[(1, "a")])
    )
    with pytest.raises(CheckFailed, match="bridge_club_plan"):
        gold.check_gold(gold_dfs, tmp_path, gate=True)
    report_df = Release.current(spark, tmp_path).read("test_report")
    assert collect_sorted_rows(report_df.groupBy("test_name").count()) == [
        ("not_null", 16),
        ("relationships", 9),
        ("unique", 5),
    ]
    with pytest.raises(CheckFailed):
        gold.publish_gold(gold_dfs, Release.current(spark, tmp_path / "gold"))
    assert Release.current(spark, tmp_path / "gold").number == 0


def test_valid_rows_pass_revalidation(spark, awkward_dir, tmp_path):
    classified_dfs = quarantine.classify_rows(
        read_silver(spark, awkward_dir), f"{tmp_path}/first"
    )
    valid_dfs = {
        name: df.filter("outcome = 'kept'").select(*SILVER_SCHEMAS[name].names)
        for name, df in classified_dfs.items()
    }
    release = quarantine.publish_valid_rows(spark, valid_dfs, tmp_path / "gold")
    assert collect_sorted_rows(release.read("outcomes")) == sorted(
        (name, "kept", df.count()) for name, df in valid_dfs.items()
    )
    assert set(gold.RELATIONS) < set(release.parts)


def test_strict_validation_writes_reports_before_raising(spark, tmp_path):
    silver_dfs = create_silver_datasets(spark, club_plans=[(1, None), (1, None)])
    with pytest.raises(CheckFailed, match="club_plans"):
        datasets.validate(spark, silver_dfs, tmp_path, strict=True)
    assert collect_sorted_rows(
        Release.current(spark, tmp_path).read("duplicated_keys"),
        "location_id",
        "row_count",
    ) == [(1, 2)]

    silver_dfs["clubs"] = (
        silver_dfs["clubs"]
        .drop("distance")
        .withColumns({"latitude": F.lit(""), "extra": F.lit(1)})
    )
    silver_dfs["features"] = silver_dfs["features"].drop("feature_id")
    with pytest.raises(CheckFailed, match="schema"):
        datasets.validate(spark, silver_dfs, tmp_path, strict=True)
    assert collect_sorted_rows(
        Release.current(spark, tmp_path).read("schema_report")
    ) == [
        ("clubs", "distance", "string", None),
        ("clubs", "extra", None, "int"),
        ("clubs", "latitude", "double", "string"),
        ("features", "feature_id", "bigint", None),
    ]


def test_line_reports_handle_duplicate_json_keys(spark):
    json_lines = [
        '{"location_id": 1, "prices": {}, "prices": 2, "location_id": 7}',
        '{"location_id": "7"}',
        '{"a": NaN}',
    ]
    lines_df = create_df(
        spark,
        [(i, day(1), "", text) for i, text in enumerate(json_lines)],
        TABLE_SCHEMAS["bronze_lines"],
    )
    line_stats = lines.compute_line_stats(lines_df)
    assert collect_sorted_rows(lines.find_duplicate_ids(line_stats)) == [
        (day(1), "7", 2)
    ]
    populated_fields_df = lines.count_field_nulls(line_stats).filter("nulls < 2")
    assert collect_sorted_rows(populated_fields_df, "field_name", "nulls") == [
        ("location_id", 0),
        ("prices", 1),
    ]
    assert collect_sorted_rows(
        lines.check_schema(line_stats).filter("field_name = 'prices'"),
        "present",
        "wrong_shape",
    ) == [(1, 1)]
    actual = collect_sorted_rows(
        discovery.discover_json_paths(lines_df), "json_path", "json_kind", "occurrences"
    )
    assert actual == [
        ("location_id", "number", 1),
        ("location_id", "string", 1),
        ("prices", "number", 1),
    ]


def read_published_clubs(spark, lake_root) -> list[tuple]:
    return collect_sorted_rows(
        Release.current(spark, f"{lake_root}/gold").read("dim_club"),
        "location_id",
        "club_name",
    )


def test_daily_run_retries_once_then_continues_to_next_date(
    spark, tmp_path, monkeypatch
):
    pages_df = create_pages_df(
        spark,
        (
            make_timestamp(1),
            [{"id": 1, "name": "a"}, {"id": 1, "name": "b"}, {"id": "x"}],
        ),
        (make_timestamp(2), [{"id": 2}]),
        (make_timestamp(2, 23), [{"id": 3, "plan_names": [None]}]),
    )
    fail_on_call(monkeypatch, daily, "load_day", {1, 3, 4}, OSError)
    summary_df = daily.run_days(pages_df, tmp_path, generate_unique_name("test"))
    assert collect_sorted_rows(summary_df) == [
        (day(1), 1, 3, 1, 0, 0, 0, True, day(1)),
        (day(2), 1, 1, 0, 0, 0, 0, False, day(1)),
        (day(3), 1, 1, 1, 0, 0, 2, False, day(1)),
    ]
    assert read_published_clubs(spark, tmp_path) == [(1, "b")]
    log_df = run_log.read_run_log(spark, tmp_path).filter(F.col("run_date") == day(2))
    log_df = log_df.filter(F.col("stage") != run_log.BEGIN)
    assert collect_sorted_rows(log_df.groupBy("outcome", "error").count()) == [
        ("failed", "OSError: stopped by the test", 2),
        ("skipped", None, 4),
        ("succeeded", None, 3),
    ]


def test_backfill_continues_past_failed_date_and_rerun_preserves_newer_gold(
    spark, tmp_path, monkeypatch
):
    pages_df = create_pages_df(
        spark, (make_timestamp(1), [{"id": 1}]), (make_timestamp(2), [{"id": 2}])
    )
    schema = generate_unique_name("test")

    def fail_on_first_date(*args):
        if day(1) in args[-1]:
            raise OSError("stopped by the test")
        return silver_job.build_silver(*args)

    monkeypatch.setattr(daily, "build_silver", fail_on_first_date)
    assert collect_sorted_rows(
        daily.run_days(pages_df, tmp_path, schema), "clubs", "serving_date"
    ) == [(0, None), (1, day(2))]
    monkeypatch.undo()
    assert collect_sorted_rows(
        daily.run_days(pages_df, tmp_path, schema), "records", "clubs"
    ) == [(1, 1), (1, 1)]
    assert read_published_clubs(spark, tmp_path) == [(2, None)]


def test_recrawl_is_ingested_once_and_replaces_gold_only_if_checks_pass(
    spark, tmp_path
):
    crawls = [
        (make_timestamp(1), [{"id": 1, "name": "a"}]),
        (make_timestamp(1), None),
        (make_timestamp(1, 13), [{"id": 1, "name": "b"}, {"id": 2}]),
    ]
    crawls.append((make_timestamp(1, 14), [{"id": 3, "plan_names": [None]}]))
    schema = generate_unique_name("test")
    summary_columns = ("pages", "records", "clubs", "published", "serving_date")
    for page_count, expected_summary, expected_clubs in (
        (2, (2, 1, 1, True, day(1)), [(1, "a")]),
        (3, (3, 3, 2, True, day(1)), [(1, "b"), (2, None)]),
        (4, (4, 4, 3, False, day(1)), [(1, "b"), (2, None)]),
    ):
        assert collect_sorted_rows(
            daily.run_days(
                create_pages_df(spark, *crawls[:page_count]), tmp_path, schema, [day(1)]
            ),
            *summary_columns,
        ) == [expected_summary]
        assert (
            collect_sorted_rows(
                spark.table(f"{schema}.published_dim_club"), "location_id", "club_name"
            )
            == expected_clubs
        )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine/pages"), "fetch_id"
    ) == [(1,)]


def test_empty_first_date_succeeds_without_publishing(spark, tmp_path):
    summary_df = daily.run_days(
        create_pages_df(spark, (make_timestamp(1), None)),
        tmp_path,
        generate_unique_name("test"),
    )
    assert collect_sorted_rows(summary_df) == [(day(1), 1, 0, 0, 0, 0, 0, False, None)]
    assert collect_sorted_rows(
        run_log.read_run_log(spark, tmp_path).select("outcome", "error").distinct()
    ) == [("succeeded", None)]


def test_daily_run_resumes_after_crashes_without_duplicates(
    spark, tmp_path, monkeypatch
):
    pages_df = create_pages_df(spark, (make_timestamp(1), [{"id": 1}, {"id": 2}]))
    schema = generate_unique_name("test")
    original_record = run_log.DayLog.record
    crashed_stages = set()

    def crash_once_before_logging(log, stage, *args):
        if (
            stage in ("publish_records", "drain_topic", "publish_gold")
            and stage not in crashed_stages
        ):
            crashed_stages.add(stage)
            raise SimulatedCrash
        original_record(log, stage, *args)

    monkeypatch.setattr(run_log.DayLog, "record", crash_once_before_logging)
    for _ in range(3):
        with pytest.raises(SimulatedCrash):
            daily.run_days(pages_df, tmp_path, schema)
    for _ in range(2):
        assert collect_sorted_rows(daily.run_days(pages_df, tmp_path, schema)) == [
            (day(1), 1, 2, 2, 0, 0, 0, True, day(1))
        ]
    assert read_published_clubs(spark, tmp_path) == [(1, None), (2, None)]
    assert Release.current(spark, tmp_path / "gold").number == 1


def test_tie_breaking_is_independent_of_batch_size(spark, tmp_path):
    pages_df = create_pages_df(
        spark,
        *(
            (
                make_timestamp(1),
                [{"id": 1, "name": f"{page}{suffix}"} for suffix in "ab"],
            )
            for page in range(4)
        ),
    )
    summary_df = daily.run_days(
        pages_df.repartition(4),
        tmp_path,
        generate_unique_name("test"),
        messages_per_batch=3,
    )
    assert collect_sorted_rows(summary_df) == [(day(1), 4, 8, 1, 0, 0, 0, True, day(1))]
    assert (
        read_published_clubs(spark, tmp_path) == [(1, "3b")]
        and len(list(tmp_path.glob("bronze/*/*/*/batch=*"))) == 3
    )


def test_published_views_stay_on_same_date_after_crash(spark, tmp_path, monkeypatch):
    pages_df = create_pages_df(
        spark,
        *((make_timestamp(n), [{"id": n, "plan_names": [str(n)]}]) for n in (1, 2)),
    )
    schema = generate_unique_name("test")

    def read_published_club_plans() -> list[tuple]:
        view_names = ("dim_club", "bridge_club_plan", "dim_plan")
        clubs_df, bridge_df, plans_df = (
            spark.table(f"{schema}.published_{name}") for name in view_names
        )
        return collect_sorted_rows(
            clubs_df.join(bridge_df, "location_id").join(plans_df, "plan_name"),
            "location_id",
            "plan_name",
        )

    fail_on_call(monkeypatch, gold, "serve", {2})
    with pytest.raises(SimulatedCrash):
        daily.run_days(pages_df, tmp_path, schema)
    assert read_published_club_plans() == [(1, "1")]
    daily.run_days(pages_df, tmp_path, schema)
    assert read_published_club_plans() == [(2, "2")]


def test_record_ids_are_stable_across_crashes_late_files_and_compaction(
    spark, tmp_path, monkeypatch
):
    def write_bronze_file(day_number: int, file_name: str, *entries: str) -> Path:
        path = tmp_path / "bronze" / f"year=2026/month=09/day=0{day_number}" / file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            "".join(
                f'{{"location_id": {text}}}\n' if text.isdigit() else f"{text}\n"
                for text in entries
            )
        )
        return path

    def load_and_collect() -> list[tuple]:
        records_df = load_records(
            session, f"{tmp_path}/bronze", f"{tmp_path}/records"
        ).read("records")
        return collect_sorted_rows(
            records_df,
            "record_id",
            "location_id",
            "load_number",
            "line_number",
            "file_name",
        )

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "32")
    write_bronze_file(1, "b é+.jsonl", "1", "", "cut {", "2", "1")
    day2_path = write_bronze_file(2, "a.jsonl", "9")
    first_load = load_and_collect()
    file_names = ["b é+.jsonl"] * 3 + ["a.jsonl"]
    assert [row[1:] for row in first_load] == list(
        zip("1219", [1] * 4, (1, 4, 5, 1), file_names)
    )

    write_bronze_file(1, "a.jsonl", "3")
    day2_path.write_text(day2_path.read_text().replace("9", "8"))
    fail_on_call(monkeypatch, Release, "publish", {1})
    with pytest.raises(SimulatedCrash):
        load_and_collect()
    second_load = load_and_collect()
    assert (
        second_load[:3] + second_load[4:] == first_load
        and second_load[3][1:] == ("3", 2, 1, "a.jsonl")
        and load_and_collect() == second_load
    )

    write_bronze_file(1, "c.jsonl", "1", "4")
    compact_day(spark, f"{tmp_path}/bronze", day(1))
    third_load = load_and_collect()
    assert third_load[:4] + third_load[6:] == second_load and [
        row[1:3] for row in third_load[4:6]
    ] == [("1", 3), ("4", 3)]
    bad_lines_df = Release.current(spark, tmp_path / "records").read("bad_lines")
    assert collect_sorted_rows(
        bad_lines_df, "file_name", "line_number", "line_text"
    ) == [(file_names[0], 2, ""), (file_names[0], 3, "cut {")]


def test_reports_lines_exceeding_max_nesting_depth(spark):
    json_lines = [
        f'{{"location_id": 1, "a": {"[" * depth}{"]" * depth}}}'
        for depth in (997, 998, 100_000)
    ]
    lines_df = create_df(
        spark,
        [(i, day(1), "", text) for i, text in enumerate(json_lines)],
        TABLE_SCHEMAS["bronze_lines"],
    )
    assert collect_sorted_rows(lines.rejected_lines(lines_df), "line_id", "reason") == [
        (n, "nested_too_deeply") for n in (1, 2)
    ]
    assert collect_sorted_rows(
        discovery.discover_json_paths(lines_df).filter("json_kind != 'array'"),
        "json_kind",
        "records",
    ) == [
        ("nested_too_deeply", 1),
        ("number", 2),
    ]
