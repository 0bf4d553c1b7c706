"""Tests of physical plan properties that go unnoticed on small inputs but matter at scale."""

import re

import pytest
from pyspark.sql.types import StructType

from tests.support import final_plan
from venuelake.catalogue import QUERIES
from venuelake.plans.lake import pages, silver_job
from venuelake.sources.tables import read_table


@pytest.fixture(scope="module")
def session(spark):
    """Return a session that prints untruncated plans and disables auto broadcast to mimic large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def columns_read(plan: str) -> list[set[str]]:
    return [
        set(StructType.fromDDL(schema).names)
        for schema in re.findall(r"ReadSchema: (\S+)", plan)
    ]


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        ("daily_club_plans", {"plan_names"}, 1),
        ("price_changes", {"prices"}, 2),
        ("promotion_runs", {"promotion"}, 2),
        ("kpi_trend", {"city_state", "sales_available"}, 4),
    ],
)
def test_bronze_reports_scan_once_with_column_pruning(
    session, awkward_dir, name, columns, shuffles
):
    plan = final_plan(QUERIES[name](session, awkward_dir))
    assert columns_read(plan) == [
        {"record_id", "ingest_date", "location_id", "scraped_at"} | columns
    ]
    assert plan.count("Exchange") == shuffles
    assert "row_number(), 1, Partial" in plan


@pytest.mark.parametrize(
    ("name", "scans"), [("price_by_city", 1), ("plan_distribution", 3)]
)
def test_pricing_reports_reuse_scans(session, awkward_dir, name, scans):
    """The first pass over the prices is materialized before the report's own plan runs."""
    assert final_plan(QUERIES[name](session, awkward_dir)).count("FileScan") <= scans


@pytest.mark.parametrize(
    "name", ["service_changes", "null_profile", "dashboard_services", "gold_bridges"]
)
def test_description_columns_are_pruned_when_only_ids_are_needed(
    session, awkward_dir, name
):
    assert "description" not in final_plan(QUERIES[name](session, awkward_dir))


def test_filters_are_pushed_down_to_scan(session, awkward_dir):
    pushed_filters = re.findall(
        r"PushedFilters: \[(.*?)]",
        final_plan(QUERIES["cheapest_clubs_by_city"](session, awkward_dir)),
    )
    assert pushed_filters and all(
        "EqualTo(sales_available,true)" in filters for filters in pushed_filters
    )


@pytest.mark.parametrize(
    "name",
    ["club_detail", "club_service_listing", "failing_test_keys", "promotion_summary"],
)
def test_tables_that_scale_with_club_count_have_no_broadcast_hint(
    session, awkward_dir, name
):
    assert "Broadcast" not in final_plan(QUERIES[name](session, awkward_dir))


def test_filter_on_decoded_field_does_not_reparse_line(session, awkward_dir):
    assert (
        final_plan(QUERIES["rejected_bronze_lines"](session, awkward_dir)).count(
            '{"parts":'
        )
        == 1
    )


def test_schema_discovery_runs_python_udf_once_after_aggregation(session, awkward_dir):
    _, udf_child_plan = final_plan(
        QUERIES["schema_discovery"](session, awkward_dir)
    ).split("ArrowEvalPython")
    assert "HashAggregate" in udf_child_plan


def test_pages_are_scanned_and_parsed_once_for_messages_and_report(
    session, awkward_dir
):
    with pages.messages_and_report(
        read_table(session, awkward_dir, "api_pages")
    ) as outputs:
        for plan in map(final_plan, outputs):
            downstream_plan, _, cached_plan = plan.partition("InMemoryRelation")
            assert (
                "payload" not in downstream_plan
                and cached_plan.count("FileScan") == 1
                and "Exchange" not in plan
            )


def test_silver_backfill_scans_and_shuffles_bronze_once(
    session, awkward_dir, monkeypatch
):
    plans, original_store = [], silver_job.store

    def capture_plan_and_store(staged_df, *args):
        plans.append(final_plan(staged_df))
        return original_store(staged_df, *args)

    monkeypatch.setattr(silver_job, "store", capture_plan_and_store)
    QUERIES["bronze_to_silver"](session, awkward_dir)
    assert [(plan.count("FileScan"), plan.count("Exchange")) for plan in plans] == [
        (1, 1)
    ]
