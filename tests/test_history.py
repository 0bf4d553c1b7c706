"""Tests that incremental loads match a full rebuild and sketches stay within their error bounds."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    SimulatedCrash,
    to_sorted_tuples,
    assert_matches_sql,
    bronze_records,
    day,
    fail_on_call,
    collect_sorted_rows,
    count_rows_shuffled,
    run_sql,
    read_parquet_rows,
    disable_auto_broadcast,
)
from venuelake.catalogue import QUERIES
from venuelake.operators.days import list_days
from venuelake.plans.history import (
    bridges,
    merging,
    restatement,
    sketches,
    sql,
    versions,
)
from venuelake.plans.history.clubs import upsert_clubs
from venuelake.plans.lake.sql import DAILY, TYPED, tiers
from venuelake.schemas import SILVER_SCHEMAS
from venuelake.sources.releases import Release
from venuelake.sources.tables import read_silver, read_table

DATA_DIR_FIXTURES = ["sample_dir", "awkward_dir", "empty_dir"]


@pytest.fixture
def records(spark, awkward_dir):
    return read_table(spark, awkward_dir, "bronze_records")


def test_incremental_history_load_matches_full_rebuild(records, awkward_dir, tmp_path):
    for ingest_date in list_days(records, "ingest_date"):
        versions.load_history(
            records.filter(F.col("ingest_date") == ingest_date), tmp_path
        )
    assert_matches_sql(
        versions.load_history(records, tmp_path), sql.CLUB_HISTORY, awkward_dir
    )
    backfill_df = records.withColumn("ingest_date", F.lit(day(4)))
    rebuilt_df = versions.load_history(records.union(backfill_df), tmp_path / "rebuilt")
    assert collect_sorted_rows(
        versions.load_history(backfill_df, tmp_path)
    ) == collect_sorted_rows(rebuilt_df)


@pytest.mark.parametrize("name", ["UPSERT_CLUBS", "CLUB_HISTORY", "RESTATE_LATE_DAYS"])
def test_reloading_partially_loaded_days_matches_full_rebuild(
    spark, records, awkward_dir, tmp_path, name
):
    snapshot_df = read_table(spark, awkward_dir, "silver_clubs")
    reference_sql = getattr(sql, name)
    load = {
        "UPSERT_CLUBS": lambda df: upsert_clubs(snapshot_df, df, tmp_path),
        "CLUB_HISTORY": lambda df: versions.load_history(df, tmp_path),
        "RESTATE_LATE_DAYS": lambda df: restatement.restatement_summary(
            restatement.restate_days(df, tmp_path)
        ),
    }[name]
    ingest_dates = list_days(records, "ingest_date")
    load(
        records.filter(
            ~F.col("ingest_date").isin(ingest_dates[1], ingest_dates[-1])
            | (F.col("record_id") % 2 == 0)
        )
    )
    assert_matches_sql(
        load(records).select(run_sql(reference_sql, awkward_dir).column_names),
        reference_sql,
        awkward_dir,
    )
    final_release = Release.current(spark, tmp_path)
    load(records)
    assert Release.current(spark, tmp_path) == final_release


def test_upsert_handles_out_of_order_days_and_resumes_after_crash(
    spark, records, awkward_dir, tmp_path, monkeypatch
):
    snapshot_df = read_table(spark, awkward_dir, "silver_clubs")
    fail_on_call(monkeypatch, Release, "publish", {3})
    with pytest.raises(SimulatedCrash):
        upsert_clubs(
            snapshot_df, records.filter(F.col("ingest_date") >= day(5)), tmp_path
        )
    release_after_crash = Release.current(spark, tmp_path)
    assert (
        list(release_after_crash.notes["days"]) == ["2026-09-05"]
        and release_after_crash.read("clubs").count() > 0
    )

    monkeypatch.setattr(merging, "DAYS_PER_PASS", 3)
    upsert_clubs(snapshot_df, records, tmp_path)
    final_release = Release.current(spark, tmp_path)
    clubs_df = upsert_clubs(snapshot_df, records, tmp_path)
    assert Release.current(spark, tmp_path) == final_release
    assert clubs_df.columns[:23] == SILVER_SCHEMAS["clubs"].names
    reference_columns = run_sql(sql.UPSERT_CLUBS, awkward_dir).column_names
    assert_matches_sql(
        clubs_df.select(*reference_columns), sql.UPSERT_CLUBS, awkward_dir
    )
    invalid_records_sql = (
        f"WITH {TYPED} SELECT record_id FROM typed WHERE location_id IS NULL"
    )
    assert_matches_sql(
        final_release.read("quarantine").select("record_id"),
        invalid_records_sql,
        awkward_dir,
    )


def test_incremental_and_repeated_bridge_syncs_match_single_sync(
    spark, records, awkward_dir, tmp_path
):
    initial_release = release = bridges.open_bridges(
        read_silver(spark, awkward_dir), tmp_path
    )
    for batch_df in (
        records.filter("record_id > 450"),
        records.filter("record_id <= 450"),
        records,
    ):
        release = bridges.sync_bridges(release, batch_df)
    assert bridges.open_bridges(read_silver(spark, awkward_dir), tmp_path) == release
    assert_matches_sql(
        bridges.diff_bridges(initial_release, release),
        sql.SYNC_CLUB_SERVICES,
        awkward_dir,
    )


def test_late_records_rewrite_only_affected_partitions(spark, tmp_path):
    def make_record(location_id: str, ingest_day: int, timestamp_suffix: str) -> dict:
        return {
            "location_id": location_id,
            "ingest_date": day(ingest_day),
            "scraped_at": f"2026-09-{timestamp_suffix}",
        }

    on_time_records = [
        make_record("1", 1, "01T10:00"),
        make_record("2", 1, "01T10:00"),
        make_record("1", 2, "01T23:30"),
    ]
    late_records = [
        make_record("1", 3, "01T10:00"),
        make_record("2", 3, "01T11:00"),
        make_record("3", 3, "01T09:00"),
        make_record("4", 3, "?"),
    ]
    restatement.restate_days(bronze_records(spark, *on_time_records), tmp_path)
    initial_partitions = Release.current(spark, tmp_path).parts["clubs"]
    for _ in range(2):
        restated_df = restatement.restate_days(
            bronze_records(spark, *on_time_records, *late_records), tmp_path
        )
        assert collect_sorted_rows(restatement.restatement_summary(restated_df)) == [
            (day(1), 3, 1, 1, day(3)),
            (day(2), 1, 0, 0, day(2)),
        ]
    final_release = Release.current(spark, tmp_path)
    assert [
        key
        for key in initial_partitions
        if initial_partitions[key] != final_release.parts["clubs"][key]
    ] == ["2026-09-01"]
    assert collect_sorted_rows(
        final_release.read("quarantine"), "location_id", "reason"
    ) == [("4", "unusable_scraped_at")]


def test_small_late_batch_shuffles_only_rows_of_affected_clubs(spark, tmp_path):
    session = disable_auto_broadcast(spark)
    on_time_records = [
        {"location_id": str(location_id), "scraped_at": "2026-09-01T10:00"}
        for location_id in range(2000)
    ]
    late_record = {
        "location_id": "7",
        "ingest_date": day(2),
        "scraped_at": "2026-09-01T11:00",
    }
    restatement.restate_days(bronze_records(session, *on_time_records), tmp_path)
    bronze_df = bronze_records(session, *on_time_records, late_record)
    assert (
        count_rows_shuffled(
            session, lambda: restatement.restate_days(bronze_df, tmp_path)
        )
        < 100
    )
    restated_df = restatement.restate_days(bronze_df, tmp_path)
    assert collect_sorted_rows(restatement.restatement_summary(restated_df)) == [
        (day(1), 2000, 0, 1, day(2))
    ]


def test_restatement_matches_sql_above_broadcast_threshold(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(restatement, "MAX_BROADCAST_KEYS", 0)
    assert_matches_sql(
        QUERIES["restate_late_days"](spark, awkward_dir),
        sql.RESTATE_LATE_DAYS,
        awkward_dir,
    )


def test_restatement_quarantines_out_of_range_sentinel_timestamps(spark, tmp_path):
    timestamps = [
        "0001-01-01T00:00:00Z",
        "9999-12-31T23:59:59-05:00",
        "1970-01-01T00:00:00Z",
    ]
    bronze_df = bronze_records(
        spark,
        *({"location_id": "1", "scraped_at": timestamp} for timestamp in timestamps),
    )
    assert collect_sorted_rows(
        restatement.restate_days(bronze_df, tmp_path), "scrape_date"
    ) == [(date(1970, 1, 1),)]
    assert (
        collect_sorted_rows(
            Release.current(spark, tmp_path).read("quarantine"), "reason"
        )
        == [("unusable_scrape_date",)] * 2
    )


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_distinct_club_estimates_are_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    source_rows = run_sql(
        f"WITH {TYPED} SELECT ingest_date, location_id FROM typed", data_dir
    ).to_pylist()
    actual = collect_sorted_rows(QUERIES["approx_distinct_clubs"](spark, data_dir))
    assert {row[0]: row[1] for row in actual} == Counter(
        row["ingest_date"] for row in source_rows
    )
    for ingest_date, _, *estimates in actual:
        for estimate, window_days in zip(estimates, (1, 7, 9999)):
            exact_count = len(
                {
                    r["location_id"]
                    for r in source_rows
                    if 0 <= (ingest_date - r["ingest_date"]).days < window_days
                }
                - {None}
            )
            assert abs(estimate - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )


def test_stored_sketches_estimate_distinct_clubs_without_source_records(
    spark, tmp_path
):
    for day_number, start_id in ((1, 0), (2, 0), (2, 100_000), (8, 0)):
        clubs_df = spark.range(start_id, start_id + 200_000).select(
            F.col("id").cast("string").alias("location_id"),
            F.lit(day(day_number)).alias("ingest_date"),
        )
        summaries_df = sketches.store_club_summaries(clubs_df, tmp_path)
    estimates = collect_sorted_rows(
        sketches.estimate_distinct_clubs(summaries_df), "ingest_date", "clubs_week"
    )
    assert dict(estimates) == pytest.approx(
        {day(1): 200_000, day(2): 300_000, day(8): 300_000}, rel=0.02
    )


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_price_quantiles_are_within_rank_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    reference_sql = f"""WITH {DAILY}
        SELECT ingest_date, tier, list(price) FROM {tiers("daily")} WHERE price NOT NULL GROUP BY ALL"""
    prices_by_group = {
        (ingest_date, tier): prices
        for ingest_date, tier, prices in to_sorted_tuples(
            run_sql(reference_sql, data_dir)
        )
    }
    actual = collect_sorted_rows(QUERIES["approx_price_quantiles"](spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(prices) for key, prices in prices_by_group.items()
    }
    for ingest_date, tier, count, *estimates in actual:
        prices = prices_by_group[ingest_date, tier]
        for estimate, quantile in zip(estimates, (0.1, 0.5, 0.9, 0.99)):
            assert estimate in prices
            assert (
                sum(price < estimate for price in prices)
                <= (quantile + 0.01) * count + 1
            )
            assert (
                sum(price <= estimate for price in prices)
                >= (quantile - 0.01) * count - 1
            )


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_heavy_hitters_are_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = read_parquet_rows(data_dir, "bronze_records")
    exact_counts = Counter(
        (field, row[field])
        for row in rows
        for field in sketches.HEAVY_HITTER_FIELDS
        if row[field] is not None
    )
    approx_counts = {
        (field, value): count
        for field, value, count in collect_sorted_rows(
            QUERIES["approx_hot_values"](spark, data_dir)
        )
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(rows)
    } <= set(approx_counts)
    assert all(
        exact_counts[key] >= 0.005 * len(rows) >= abs(exact_counts[key] - count)
        for key, count in approx_counts.items()
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    location_id_col = (
        F.when(id_col % 100 == 0, "hot")
        .when(id_col % 250 == 1, "warm")
        .otherwise(id_col.cast("string"))
    )
    high_cardinality_df = spark.range(300_000).select(
        location_id_col.alias("location_id"),
        F.lit(None).cast("string").alias("city_state"),
    )
    assert collect_sorted_rows(sketches.find_heavy_hitters(high_cardinality_df)) == [
        ("location_id", "hot", pytest.approx(3000, abs=300))
    ]
