"""Tests for dashboard metrics on a dataset small enough to verify by hand."""

import pytest

from tests.support import (
    assert_same_rows,
    make_timestamp,
    collect_sorted_rows,
    create_silver_datasets,
)
from venuelake.plans.dashboard import hours, network, pricing, services


@pytest.fixture(scope="module")
def silver(spark):
    """Create silver datasets where club 1 has two rows, one row has a null ID and club 9 has only orphaned child rows."""
    return create_silver_datasets(
        spark,
        clubs=[
            {
                "location_id": 1,
                "club_name": "old",
                "city_state": "A",
                "price_black": 30.0,
            },
            {
                "location_id": 1,
                "club_name": "new",
                "city_state": "A",
                "price_black": 20.0,
                "scraped_at": make_timestamp(1),
            },
            {
                "location_id": 2,
                "city_state": "B",
                "price_black": 40.0,
                "price_fit": 0.0,
                "sales_available": True,
            },
            {"location_id": None, "city_state": None},
        ],
        activities=[
            (1, 7, "Yoga"),
            (1, 7, "Yoga"),
            (2, 7, "yoga"),
            (1, 8, "Box"),
            (9, 5, "Spin"),
            (2, None, "?"),
        ],
        facilities=[(2, 7, "Pool")],
        club_plans=[(1, "Total"), (2, "Total"), (2, "Light"), (9, None)],
        schedules=[
            (1, "Sunday", None, "22:00 - 02:00"),
            (1, "Monday", None, "01:00 - 03:00"),
            (9, "Monday"),
        ],
    )


def test_overview(silver):
    assert collect_sorted_rows(network.overview(silver)) == [(4, 2, 3, 1, 0)]


def test_geography(silver):
    assert collect_sorted_rows(network.geography(silver["clubs"])) == [
        (4, 2, 3 / 2, 2 / 4, 1 / 4)
    ]
    assert collect_sorted_rows(network.city_distribution(silver["clubs"])) == [
        ("A", 2, 0, 2 / 4, 1),
        ("B", 1, 1, 1 / 4, 2),
    ]


def test_plans_and_pricing(silver):
    assert collect_sorted_rows(pricing.plans_and_pricing(silver)) == [(3, 0, 3, 1, 1)]
    assert collect_sorted_rows(pricing.plan_distribution(silver)) == [
        ("Light", 1, 1 / 2, 1, 0),
        ("Total", 2, 1, 2, 1),
    ]
    assert collect_sorted_rows(pricing.price_by_plan(silver)) == [
        ("Light", "black", 1, 40, 40, 40),
        ("Total", "black", 2, 20, 30, 40),
    ]


def test_service_averages_count_clubs_without_services(silver):
    assert collect_sorted_rows(network.service_averages(silver)) == [
        (5 / 4, 1 / 4, 0, 6 / 4, 2 / 4)
    ]


def test_denormalize_services_deduplicates_rows_and_name_variants(silver):
    assert collect_sorted_rows(
        services.denormalize_services(silver),
        "location_id",
        "club_name",
        "service_kind",
        "service_name",
    ) == [
        (1, "new", "activity", "Box"),
        (1, "new", "activity", "Yoga"),
        (2, None, "activity", "Yoga"),
        (2, None, "facility", "Pool"),
    ]


def test_totals_count_club_with_multiple_plans_once(silver):
    totals_df = network.filter_totals(silver).filter("NOT by_city AND NOT by_franchise")
    assert collect_sorted_rows(totals_df, "plan_name", "clubs", "clubs_on_sale") == [
        (None, 2, 1),
        ("Light", 1, 1),
        ("Total", 2, 1),
    ]


def test_opening_hours_wrap_from_sunday_to_monday_and_merge_overlaps(silver):
    assert collect_sorted_rows(hours.weekly_open_minutes(silver["schedules"])) == [
        (1, 300, 120, 0),
        (9, 0, 0, 1),
    ]
    open_hours = [
        ("Sunday", 22),
        ("Sunday", 23),
        ("Monday", 0),
        ("Monday", 1),
        ("Monday", 2),
    ]
    assert_same_rows(
        collect_sorted_rows(hours.open_clubs_by_hour(silver)),
        [("A", *hour, 1, 1.0) for hour in open_hours],
    )
    assert collect_sorted_rows(hours.coverage_by_day(silver)) == [
        ("Monday", 1, 1 / 2),
        ("Sunday", 1, 1 / 2),
    ]
