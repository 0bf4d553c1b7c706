"""Tests of the membership plan and price reports against hand-computed results."""

from tests.support import assert_same_rows, collect_sorted_rows, create_silver_datasets
from venuelake.plans.dashboard.pricing import plan_distribution, price_by_city


def test_plan_distribution_excludes_unknown_clubs_and_counts_multi_city_club_once(
    spark,
):
    club_cities = [
        (1, "A"),
        (1, "B"),
        (1, "B"),
        (2, None),
        (3, "C"),
        (4, "A"),
        (None, "D"),
    ]
    plans = [
        (1, "fit"),
        (1, "fit"),
        (1, None),
        (2, "fit"),
        (2, "black"),
        (None, "fit"),
        (None, "lost"),
        (9, "lost"),
    ]
    clubs = [{"location_id": club, "city_state": city} for club, city in club_cities]
    actual = collect_sorted_rows(
        plan_distribution(create_silver_datasets(spark, clubs=clubs, club_plans=plans))
    )
    assert actual == [
        ("black", 1, 0.25, 0, 0),
        ("fit", 2, 0.5, 2, 1),
        ("lost", 0, 0.0, 0, 0),
    ]


def test_network_price_averages_over_clubs_not_cities(spark):
    prices = [
        ("A", 10.0),
        ("A", 20.0),
        ("A", 60.0),
        ("A", float("nan")),
        (None, 70.0),
        ("B", None),
    ]
    clubs_df = create_silver_datasets(
        spark,
        clubs=[{"city_state": city, "price_fit": price} for city, price in prices],
    )["clubs"]
    expected = [
        ("A", "fit", 3, 10.0, 30.0, 20.0, 60.0, 0.75),
        (None, "fit", 1, 70.0, 70.0, 70.0, 70.0, 1.75),
    ]
    assert_same_rows(collect_sorted_rows(price_by_city(clubs_df)), expected)
