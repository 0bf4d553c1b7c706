"""Test reports on small inputs against hand-calculated results."""

import math

import pytest

from tests.support import (
    assert_same_rows,
    bronze_records,
    day,
    create_df,
    collect_sorted_rows,
)
from venuelake.plans.dashboard.pricing import promotion_summary
from venuelake.plans.history import changes, trends
from venuelake.plans.quality import clubs, records
from venuelake.schemas import SILVER_SCHEMAS


def make_club_record(
    club_id: str,
    ingest_day: int,
    price_black: str,
    promotion_id: str | None,
    activity_ids: list[int],
    scraped_at_suffix: str,
) -> dict:
    return {
        "location_id": club_id,
        "ingest_date": day(ingest_day),
        "prices": {"black": {"value": price_black}},
        "promotion": promotion_id and {"id": promotion_id},
        "activities": [{"id": activity_id} for activity_id in activity_ids],
        "scraped_at": f"2026-09-{scraped_at_suffix}",
    }


@pytest.fixture(scope="module")
def week(spark):
    """Bronze records for days 1, 2, 4 and 5. Club 1 has every day, club 2 lacks day 2, and club 3 ends on day 2."""
    return bronze_records(
        spark,
        make_club_record("1", 1, "100", "7", [1, 2], "01T10:00"),
        make_club_record("2", 1, "50", "7", [], "01T10:00"),
        make_club_record("3", 1, "10", None, [], "01T10:00"),
        make_club_record("01", 2, "999", None, [], "02T09:00"),
        make_club_record("1", 2, "200", "7", [2, 3], "02T10:00"),
        make_club_record("3", 2, "80", None, [], "02T10:00"),
        make_club_record("1", 4, "4,6", None, [3, 2, 2], "04T10:00"),
        make_club_record("2", 4, "50.00", "7", [], "04T10:00"),
        make_club_record("x", 4, "", None, [], "soon"),
        make_club_record("1", 5, "100", "7", [], "05T10:00"),
        make_club_record("2", 5, "25", "8", [], "01T11:00+01:00"),
    )


def test_network_churn(week):
    expected = [
        (day(1), 3, 3, 0, 0, 0),
        (day(2), 2, 0, 0, 1, 0),
        (day(4), 2, 0, 1, 1, 1),
        (day(5), 2, 0, 0, 0, 0),
    ]
    assert collect_sorted_rows(trends.network_churn(week)) == expected


def test_price_index(week):
    actual = collect_sorted_rows(
        trends.price_index(week).filter("tier = 'black'").drop("tier")
    )
    expected = [
        (day(1), 0, 1.0, 100.0),
        (day(2), 2, 4.0, 400.0),
        (day(4), 0, 1.0, 400.0),
        (day(5), 1, 0.5, 200.0),
    ]
    assert_same_rows(actual, expected)


def test_price_changes(week):
    assert collect_sorted_rows(changes.price_changes(week)) == [
        (1, "black", day(2), day(1), 100, 200, 2),
        (1, "black", day(5), day(2), 200, 100, 0.5),
        (2, "black", day(5), day(4), 50, 25, 0.5),
        (3, "black", day(2), day(1), 10, 80, 8),
    ]


def test_promotion_runs(week):
    assert collect_sorted_rows(changes.promotion_runs(week)) == [
        (1, 7, day(1), day(2), 2, False),
        (1, 7, day(5), day(5), 1, True),
        (2, 7, day(1), day(4), 2, False),
        (2, 8, day(5), day(5), 1, True),
    ]


def test_service_changes(week):
    assert collect_sorted_rows(changes.service_changes(week)) == [
        (day(2), 1, "activity", 1, "removed", day(1)),
        (day(2), 1, "activity", 3, "added", day(1)),
        (day(5), 1, "activity", 2, "removed", day(4)),
        (day(5), 1, "activity", 3, "removed", day(4)),
    ]


def test_snapshots_as_of(week):
    snapshots_df = changes.snapshots_as_of(week).filter("location_id > 1")
    expected = [(2, 1, 1, 0), (2, 2, 1, 1), (2, 4, 7, 0), (2, 5, 7, 0)]
    expected += [(3, 1, 2, 0), (3, 2, 5, 0), (3, 4, 5, 2), (3, 5, 5, 3)]
    assert (
        collect_sorted_rows(
            snapshots_df.selectExpr(
                "location_id", "day(as_of_date)", "record_id", "days_unseen"
            )
        )
        == expected
    )


def test_ingest_health(week):
    assert collect_sorted_rows(records.ingest_health(week)) == [
        (day(1), 3, None, 0, 0, 0, 0, 0),
        (day(2), 3, 0, 0, 0, 0, 0, 0),
        (day(4), 3, 0, 1, 1, 0, 0, 0),
        (day(5), 2, -1, 0, 0, 1, 1, 4),
    ]


def test_null_profile(week):
    profile_df = records.null_profile(week).filter(
        "day(ingest_date) = 2 AND field_name IN ('promotion', 'activities')"
    )
    assert collect_sorted_rows(profile_df.drop("ingest_date")) == [
        ("activities", 3, 0, 2, 0),
        ("promotion", 3, 2, 2, 1),
    ]


def test_type_failures(week):
    assert collect_sorted_rows(records.type_failures(week).filter("failures > 0")) == [
        (day(4), "location_id", 3, 1, "x"),
        (day(4), "price_black", 3, 2, ""),
        (day(4), "scraped_at", 3, 1, "2026-09-soon"),
    ]


def create_clubs_df(spark, columns: str, rows: list[tuple]):
    club_records = [
        {"location_id": club_id, **dict(zip(columns.split(), row))}
        for club_id, row in enumerate(rows)
    ]
    return create_df(spark, club_records, SILVER_SCHEMAS["clubs"])


def test_price_outliers(spark):
    prices = [("a", price) for price in (9, 10, 18, 22, 40, 41, math.nan)] + [
        ("b", price) for price in (1, 1, 1, 99)
    ]
    outliers_df = clubs.price_outliers(
        create_clubs_df(spark, "city_state price_fit", prices)
    )
    assert collect_sorted_rows(outliers_df) == [
        (0, "a", "fit", 9, 20, 0.45),
        (5, "a", "fit", 41, 20, 2.05),
    ]


def test_misplaced_clubs(spark):
    locations = [("a", 1, 5), ("a", 1, 5), ("a", 4, 5), ("a", 0, 0), ("a", None, 5)]
    locations += [("b", 1, 5), ("b", 60, 5), ("b", 91, 5)]
    actual = collect_sorted_rows(
        clubs.misplaced_clubs(
            create_clubs_df(spark, "city_state latitude longitude", locations)
        )
    )
    expected_outlier = (2, "a", "far", 6371 * math.radians(3))
    assert_same_rows(
        actual,
        [
            expected_outlier,
            (3, "a", "invalid", None),
            (4, "a", "missing", None),
            (7, "b", "invalid", None),
        ],
    )


def test_promotion_summary(spark):
    rows = [
        ("a", 90, None, None, True),
        ("a", 110, None, None, True),
        ("a", 50, 1, "z", True),
    ]
    rows += [
        ("a", 100, 1, "y", None),
        ("b", 10, 1, None, True),
        (None, 10, 2, None, False),
    ]
    columns = "city_state price_black promotion_id promotion_name sales_available"
    summary_df = promotion_summary(create_clubs_df(spark, columns, rows))
    assert collect_sorted_rows(summary_df) == [
        (1, "y", None, 3, 2, 2, 2, 0.75),
        (2, None, None, 1, 0, 0, 0, None),
    ]
