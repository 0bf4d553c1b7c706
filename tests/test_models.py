"""Tests of model outputs against brute-force references and held-out labels."""

import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    create_df,
    haversine_km,
    collect_sorted_rows,
    count_rows_shuffled,
    create_silver_datasets,
    read_parquet_rows,
    disable_auto_broadcast,
    write_tables,
)
from venuelake.catalogue import QUERIES
from venuelake.operators import clustering
from venuelake.plans.lake.snapshot import club_positions
from venuelake.plans.models import cities, prices, recommendations, segments
from venuelake.schemas import SERVICE_KINDS
from venuelake.sources.releases import Release
from venuelake.sources.tables import read_silver, read_table


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def services_by_club(data_dir: str) -> dict[int, frozenset]:
    club_ids = {
        row["location_id"] for row in read_parquet_rows(data_dir, "silver_clubs")
    } - {None}
    club_services = defaultdict(set)
    for kind, dataset in SERVICE_KINDS.items():
        for row in read_parquet_rows(data_dir, f"silver_{dataset}"):
            if row["location_id"] in club_ids and row[f"{kind}_id"] is not None:
                club_services[row["location_id"]].add((kind, row[f"{kind}_id"]))
    return {club: frozenset(services) for club, services in club_services.items()}


def test_similar_clubs(spark, data_dir):
    club_services = services_by_club(data_dir)

    def jaccard(a: int, b: int) -> float:
        return len(club_services[a] & club_services[b]) / len(
            club_services[a] | club_services[b]
        )

    best_scores = {
        a: max((jaccard(a, b) for b in club_services if b != a), default=0)
        for a in club_services
    }
    actual = collect_sorted_rows(QUERIES["approx_similar_clubs"](spark, data_dir))
    assert all(a != b and score == jaccard(a, b) for a, b, score in actual)
    assert [(a, score) for a, _, score in actual] == sorted(
        (a, score) for a, score in best_scores.items() if score >= 0.7
    )


def test_club_segments(spark, data_dir):
    club_services = services_by_club(data_dir)
    actual = collect_sorted_rows(QUERIES["club_segments"](spark, data_dir))
    assert [row[0] for row in actual] == sorted(club_services)
    assert len({(club_services[club], segment) for club, segment, *_ in actual}) == len(
        set(club_services.values())
    )
    if not actual:
        return
    services = list(frozenset().union(*club_services.values()))
    vectors = np.array(
        [[service in club_services[row[0]] for service in services] for row in actual],
        float,
    )
    labels = np.array([row[1] for row in actual])
    assert set(labels) == set(range(6))
    for vector, (_, segment, service_count, segment_size, distance) in zip(
        vectors, actual
    ):
        assert (service_count, segment_size) == (
            vector.sum(),
            (labels == segment).sum(),
        )
        assert distance == pytest.approx(
            ((vector - vectors[labels == segment].mean(axis=0)) ** 2).sum(), abs=1e-9
        )
    if len(actual) >= 400:
        assert (
            sum(row[4] for row in actual)
            <= 0.6 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
        )


def test_segments_are_independent_of_partitioning_and_use_all_six_clusters(
    spark, tmp_path
):
    silver = create_silver_datasets(
        spark,
        clubs=[(club,) for club in range(12)],
        activities=[
            (club, activity) for club in range(12) for activity in (0, 1 + club % 6)
        ],
    )
    actual = collect_sorted_rows(
        segments.club_segments(silver, tmp_path),
        "location_id",
        "segment",
        "squared_distance",
    )
    assert sorted(segment for _, segment, _ in actual[:6]) == list(range(6))
    assert all(
        segment == actual[club % 6][1] and distance == 0
        for club, segment, distance in actual
    )
    assert (
        collect_sorted_rows(Release.current(spark, tmp_path).read("profiles"), "share")
        == [(1.0,)] * 12
    )
    repartitioned = {name: df.repartition(5) for name, df in silver.items()}
    assert (
        collect_sorted_rows(
            segments.club_segments(repartitioned, tmp_path),
            "location_id",
            "segment",
            "squared_distance",
        )
        == actual
    )


def test_price_estimates(spark, data_dir):
    max_prices = {}
    for row in read_parquet_rows(data_dir, "silver_clubs"):
        price = (
            row["price_black"] if 0 < (row["price_black"] or 0) < float("inf") else 0
        )
        max_prices[row["location_id"]] = max(
            price, max_prices.get(row["location_id"], 0)
        )
    estimates_df = QUERIES["price_estimates"](spark, data_dir)
    actual = collect_sorted_rows(estimates_df)
    assert [row[:3] for row in actual] == [
        (
            club,
            ("train" if club % 5 else "test") if max_prices[club] else "unpriced",
            max_prices[club] or None,
        )
        for club in sorted(max_prices.keys() - {None})
    ]
    assert all(0 < row[3] < float("inf") for row in actual)
    if test_rows := [row for row in actual if row[1] == "test"]:
        train_median = statistics.median(row[2] for row in actual if row[1] == "train")
        model_error = statistics.median(
            abs(true_price - estimate) for _, _, true_price, estimate in test_rows
        )
        baseline_error = statistics.median(
            abs(true_price - train_median) for _, _, true_price, _ in test_rows
        )
        assert collect_sorted_rows(prices.estimate_errors(estimates_df)) == [
            pytest.approx((len(test_rows), model_error, baseline_error))
        ]
        assert len(test_rows) < 50 or model_error <= 0.7 * baseline_error


def test_held_out_prices_do_not_leak_into_training(spark, awkward_dir):
    silver = read_silver(spark, awkward_dir)
    price = F.when(F.col("location_id") % 5 == 0, 12345.0).otherwise(
        F.col("price_black")
    )
    modified_df = (
        silver["clubs"]
        .withColumns({"price_black": price, "price_fit": price})
        .repartition(3)
    )
    before_df = prices.estimate_prices(silver)
    after_df = prices.estimate_prices(silver | {"clubs": modified_df})
    assert collect_sorted_rows(
        before_df, "location_id", "estimated_price"
    ) == collect_sorted_rows(after_df, "location_id", "estimated_price")


def test_single_training_price_is_predicted_for_all_clubs(spark):
    silver = create_silver_datasets(
        spark, clubs=[{"location_id": 1, "price_black": 0.001}, {"location_id": 2}]
    )
    assert collect_sorted_rows(prices.estimate_prices(silver), "estimated_price") == [
        (0.001,),
        (0.001,),
    ]


def assert_valid_suggestions(
    rows: list[tuple], train_activities: dict[int, set]
) -> dict[int, list]:
    all_activities = set().union(*train_activities.values())
    by_club = defaultdict(list)
    for club, rank, activity, score in rows:
        assert (
            rank == len(by_club[club]) + 1
            and activity in all_activities - train_activities[club]
        )
        assert (
            0
            <= score
            <= min((previous_score for _, previous_score in by_club[club]), default=1e9)
        )
        by_club[club].append((activity, score))
    assert all(
        len(dict(by_club[club])) == min(3, len(all_activities - activities))
        for club, activities in train_activities.items()
    )
    return {club: list(dict(suggestions)) for club, suggestions in by_club.items()}


def test_recommendations(spark, data_dir):
    train_activities = defaultdict(set)
    for row in read_parquet_rows(data_dir, "silver_activities"):
        if None not in (row["location_id"], row["activity_id"]):
            train_activities[row["location_id"]].add(row["activity_id"])
    held_out = {
        c: sorted(activities)[abs(c) // 5 % len(activities)]
        for c, activities in train_activities.items()
        if c % 5 == 0 and len(activities) >= 3
    }
    for club, activity in held_out.items():
        train_activities[club].remove(activity)
    suggestions = assert_valid_suggestions(
        collect_sorted_rows(QUERIES["activity_recommendations"](spark, data_dir)),
        train_activities,
    )

    if len(held_out) >= 50:
        popularity = Counter(
            activity
            for activities in train_activities.values()
            for activity in activities
        )
        by_popularity = sorted(
            popularity, key=lambda activity: (-popularity[activity], activity)
        )
        model_hit_rate = statistics.mean(
            activity in suggestions[club] for club, activity in held_out.items()
        )
        baseline_hit_rate = statistics.mean(
            a in [p for p in by_popularity if p not in train_activities[c]][:3]
            for c, a in held_out.items()
        )
        assert model_hit_rate >= 1.3 * baseline_hit_rate
        metrics = collect_sorted_rows(
            QUERIES["recommendation_hit_rates"](spark, data_dir)
        )
        assert metrics == [
            pytest.approx((len(held_out), model_hit_rate, baseline_hit_rate))
        ]


def test_recommends_all_candidates_when_fewer_than_three_remain(spark):
    train_activities = {
        1: set(range(12)),
        2: set(range(10)),
        3: set(range(5)),
        4: {0},
        5: {11},
    }
    basket_items_df = create_df(
        spark,
        [
            (club, item)
            for club, activities in train_activities.items()
            for item in activities
        ],
        "basket long, item long",
    )
    result_df = recommendations.recommend(basket_items_df).filter("method = 'model'")
    assert assert_valid_suggestions(
        collect_sorted_rows(result_df, "basket", "place", "item", "score"),
        train_activities,
    )[3] == [5, 6, 7]


def test_infers_cities_from_coordinates(spark, data_dir):
    clubs_df = read_table(spark, data_dir, "silver_clubs")
    club_coords = {
        club: coords for club, *coords in collect_sorted_rows(club_positions(clubs_df))
    }
    predictions_df = QUERIES["city_from_position"](spark, data_dir)
    actual = collect_sorted_rows(predictions_df)
    train, test = (
        {club: city for club, row_split, city, _ in actual if row_split == split}
        for split in ("train", "test")
    )
    inferred = {club: city for club, _, _, city in actual}
    assert list(inferred) == list(club_coords) and set(inferred.values()) <= set(
        train.values()
    )
    assert all(club % 5 for club in train) and not any(club % 5 for club in test)
    assert len({(*club_coords[club], city) for club, city in inferred.items()}) == len(
        set(map(tuple, club_coords.values()))
    )

    relabelled_df = clubs_df.withColumn(
        "city_state",
        F.when(F.col("location_id") % 5 == 0, "x").otherwise(F.col("city_state")),
    )
    assert (
        dict(
            collect_sorted_rows(
                cities.infer_cities(relabelled_df), "location_id", "inferred_city"
            )
        )
        == inferred
    )
    if len(test) >= 50:
        nearest = {
            club: min(
                train,
                key=lambda other: haversine_km(club_coords[club], club_coords[other]),
            )
            for club in test
        }
        correct_count = sum(inferred[club] == city for club, city in test.items())
        assert correct_count >= 0.9 * sum(
            train[nearest[club]] == city for club, city in test.items()
        )
        metrics = collect_sorted_rows(
            QUERIES["city_inference_accuracy"](spark, data_dir)
        )
        assert metrics == [(len(test), pytest.approx(correct_count / len(test)))]


def write_club_tables(
    output_dir,
    club_activities: dict[int, set],
    club_prices: dict[int, float] | None = None,
) -> str:
    clubs = [
        {"location_id": club, "price_black": (club_prices or {}).get(club)}
        for club in club_activities
    ]
    return write_tables(
        output_dir,
        silver_clubs=clubs,
        silver_activities=[(c, a) for c in club_activities for a in club_activities[c]],
    )


def add_popular_noise(
    rng: random.Random, informative_activities: set[int], noise_count: int
) -> set[int]:
    """Add a random sample of 300 noise activities, each more common across clubs than any informative activity."""
    return {300 + activity for activity in informative_activities} | set(
        rng.sample(range(300), noise_count)
    )


def test_similar_clubs_scales_to_many_clubs_and_large_activity_sets(spark, tmp_path):
    rng = random.Random(1)
    templates = [rng.sample(range(300), 20) for _ in range(700)]
    club_activities = {
        club: {*rng.sample(rng.choice(templates), 18), rng.randrange(300)}
        for club in range(4000)
    }
    vectors = np.array(
        [
            [activity in activities for activity in range(300)]
            for activities in club_activities.values()
        ]
    )
    bitsets = np.packbits(vectors, axis=1)
    sizes = vectors.sum(axis=1)
    intersection_sizes = (
        np.bitwise_count(bitsets & bitset).sum(axis=1) for bitset in bitsets
    )
    best_scores = {
        club: np.sort(overlap / (sizes + sizes[club] - overlap))[-2]
        for club, overlap in enumerate(intersection_sizes)
    }

    large_clubs = {-1: set(range(30_000)), -2: set(range(3000, 30_000))}
    matches_df = QUERIES["approx_similar_clubs"](
        spark, write_club_tables(tmp_path, club_activities | large_clubs)
    )
    matches = {a: (b, score) for a, b, score in collect_sorted_rows(matches_df)}
    assert (matches.pop(-1), matches.pop(-2)) == ((-2, 0.9), (-1, 0.9))
    assert all(
        score
        == len(club_activities[a] & club_activities[b])
        / len(club_activities[a] | club_activities[b])
        for a, (b, score) in matches.items()
    )
    expected_clubs = [club for club, score in best_scores.items() if score >= 0.7]
    assert (
        sum(
            club in matches and matches[club][1] >= best_scores[club] - 0.1
            for club in expected_clubs
        )
        >= 0.9 * len(expected_clubs)
        > 3000
    )


def test_recommendations_learn_from_long_tail_activities(spark, tmp_path):
    rng = random.Random(2)
    informative_activities = {
        club: rng.sample(range(club % 149 * 6, club % 149 * 6 + 6), 5)
        for club in range(2000)
    }
    club_activities = {
        club: add_popular_noise(rng, activities, 4)
        for club, activities in informative_activities.items()
    }
    [(club_count, model_hit_rate, baseline_hit_rate)] = collect_sorted_rows(
        QUERIES["recommendation_hit_rates"](
            spark, write_club_tables(tmp_path, club_activities)
        )
    )
    assert club_count == 400 and model_hit_rate > 0.45 and baseline_hit_rate < 0.05


def test_price_model_learns_from_long_tail_activities(spark, tmp_path):
    rng = random.Random(3)
    effects = [rng.gauss(0, 0.1) for _ in range(1000)]
    informative_activities = {club: rng.sample(range(1000), 4) for club in range(4000)}
    club_prices = {
        club: 100
        * float(
            np.exp(sum(effects[activity] for activity in informative_activities[club]))
        )
        for club in informative_activities
    }
    club_activities = {
        club: add_popular_noise(rng, informative_activities[club], 4)
        for club in informative_activities
    }
    [(club_count, model_error, baseline_error)] = collect_sorted_rows(
        QUERIES["price_estimate_errors"](
            spark, write_club_tables(tmp_path, club_activities, club_prices)
        )
    )
    assert club_count == 800 and model_error <= 0.2 * baseline_error


def test_segmentation_learns_from_long_tail_activities(spark, tmp_path):
    rng = random.Random(4)
    informative_activities = {
        club: rng.sample(range(club % 6 * 150, club % 6 * 150 + 150), 135)
        for club in range(420)
    }
    club_activities = {
        club: add_popular_noise(rng, activities, 285)
        for club, activities in informative_activities.items()
    }
    squared_distances = collect_sorted_rows(
        QUERIES["club_segments"](spark, write_club_tables(tmp_path, club_activities)),
        "squared_distance",
    )
    vectors = np.array(
        [
            [activity in activities for activity in range(1200)]
            for activities in club_activities.values()
        ],
        float,
    )
    assert (
        np.sum(squared_distances) <= 0.6 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )


def test_clustering_shuffles_input_once_and_gives_same_result_without_broadcast(
    spark, monkeypatch
):
    rng = random.Random(5)
    session = disable_auto_broadcast(spark)
    assignments = []
    rows = [
        (basket, str(basket % 3 * 10 + item))
        for basket in range(600)
        for item in rng.sample(range(30), 20)
    ]
    basket_items_df = create_df(session, rows, "basket long, item string")
    assert count_rows_shuffled(
        session,
        lambda: assignments.extend(
            collect_sorted_rows(clustering.cluster_sets(basket_items_df, 3))
        ),
    ) < 1.5 * len(rows)
    assert len({(basket % 3, cluster) for basket, cluster in assignments}) == 3
    monkeypatch.setattr(clustering, "MAX_BROADCAST_ITEMS", 0)
    assert (
        collect_sorted_rows(clustering.cluster_sets(basket_items_df, 3)) == assignments
    )
