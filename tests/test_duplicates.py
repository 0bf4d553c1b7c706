"""Tests for fuzzy duplicate detection against injected duplicates and relistings confirmed by exact links."""

import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import bronze_records, create_df, collect_sorted_rows, write_tables
from venuelake.catalogue import QUERIES
from venuelake.plans.quality import candidates, duplicates
from venuelake.plans.quality.duplicates import find_likely_duplicates


def test_finds_injected_duplicates_in_dense_city(spark):
    rng = random.Random(9)

    def random_word() -> str:
        return "".join(
            rng.choice("bcdfglmnprstv") + rng.choice("aeiou") for _ in range(4)
        )

    def make_listing(club_id: int) -> dict:
        coordinates = {
            axis: str(rng.gauss(10, 0.005)) for axis in ("latitude", "longitude")
        }
        text_fields = {
            "club_name": f"Estación {random_word()}",
            "address_first_line": f"Calle {random_word()} # {rng.randrange(99)}",
        }
        return {
            "location_id": str(club_id),
            "city_state": "Río",
            **text_fields,
            **coordinates,
        }

    # The names and typos are synthetic.
    perturbations = [
        lambda club: {
            "club_name": club["club_name"].upper().replace("Ó", "O")[:-1] + "x"
        },
        lambda club: {
            "address_first_line": None,
            "latitude": str(float(club["latitude"]) + 0.0003),
        },
        lambda club: {"club_name": f"Nuevo {random_word()}"},
        lambda club: {
            "latitude": "0",
            "longitude": "0",
            "address_first_line": club["address_first_line"] + "b",
        },
    ]
    originals = [make_listing(club_id) for club_id in range(300)]
    near_duplicates = [
        club | perturbations[n % 4](club) | {"location_id": str(1000 + n)}
        for n, club in enumerate(originals[:100])
    ]
    exact_duplicates = [
        originals[299] | {"location_id": str(club_id)} for club_id in range(2000, 2200)
    ]
    incomplete_listings = [
        {"location_id": "5000"},
        {"location_id": "5001", "club_name": " "},
        originals[0] | {"location_id": None},
    ]
    bronze_df = bronze_records(
        spark, *originals, *near_duplicates, *exact_duplicates, *incomplete_listings
    )
    actual = set(
        collect_sorted_rows(
            find_likely_duplicates(bronze_df), "location_id", "duplicate_of"
        )
    )
    near_pairs = {(1000 + n, n) for n in range(100)}
    exact_pairs = {(club_id, 299) for club_id in range(2000, 2200)}
    assert (
        exact_pairs <= actual
        and len(near_pairs & actual) >= 97
        and len(actual - near_pairs - exact_pairs) <= 3
    )


def test_finds_duplicates_after_unrelated_listings_in_same_block(spark, monkeypatch):
    def assign_single_block(listings_df):
        return listings_df.select(
            "listing", "location_id", F.lit(0).cast("bigint").alias("block")
        )

    monkeypatch.setattr(
        "venuelake.plans.quality.duplicates._blocks", assign_single_block
    )
    names = ["Alfa", "Bravo", "Cumbre", "Cumbre", "Delta"]
    listings = [
        {"location_id": str(n), "club_name": name, "address_first_line": name}
        for n, name in enumerate(names)
    ]
    assert collect_sorted_rows(
        find_likely_duplicates(bronze_records(spark, *listings)),
        "location_id",
        "duplicate_of",
    ) == [(3, 2)]


def test_precision_and_recall_against_known_relistings(spark, sample_dir):
    identity_by_club = dict(
        collect_sorted_rows(
            QUERIES["relisted_club_identity"](spark, sample_dir),
            "location_id",
            "identity_id",
        )
    )
    actual = collect_sorted_rows(
        QUERIES["fuzzy_duplicate_clubs"](spark, sample_dir),
        "location_id",
        "duplicate_of",
    )
    relisted_ids = {
        club_id
        for club_id, identity_id in identity_by_club.items()
        if club_id != identity_id
    }
    assert sum(
        identity_by_club[a] == identity_by_club[b] for a, b in actual
    ) >= 0.9 * len(actual)
    assert len(relisted_ids & {a for a, _ in actual}) >= 0.9 * len(relisted_ids) > 0


def test_edge_case_and_empty_inputs_produce_only_valid_pairs(
    spark, awkward_dir, empty_dir
):
    actual = collect_sorted_rows(
        QUERIES["fuzzy_duplicate_clubs"](spark, awkward_dir),
        "location_id",
        "duplicate_of",
        "score",
    )
    assert all(
        higher_id > lower_id and 0.7 <= score <= 1
        for higher_id, lower_id, score in actual
    )
    assert len({pair[:2] for pair in actual}) == len(actual)
    assert collect_sorted_rows(QUERIES["fuzzy_duplicate_clubs"](spark, empty_dir)) == []


def test_manual_listings_match_crawled_clubs_and_each_other(spark, tmp_path):
    def make_listing(club_id: int | str, name: str, street: str) -> dict:
        return {"location_id": club_id, "club_name": name, "address_first_line": street}

    # The names and typos are synthetic.
    crawled = [
        make_listing("1", "Estación Norte", "Calle Luna 4"),
        *(make_listing(club_id, "Parque", "Vía 9") for club_id in "23"),
    ]
    manual = [
        make_listing(900, "ESTACION  Nortee", "calle luna 4"),
        make_listing(901, "Lago", "Camino Real 1"),
    ]
    manual += [
        make_listing(club_id, "Mirador Alto", "Plaza Sol 2") for club_id in (902, 903)
    ]
    data_dir = write_tables(tmp_path, bronze_records=crawled, manual_listings=manual)
    result_df = QUERIES["manual_listing_matches"](spark, data_dir)
    assert collect_sorted_rows(
        result_df, "location_id", "duplicate_of", "duplicate_is_manual"
    ) == [(900, 1, False), (903, 902, True)]


def test_manual_listing_pairs_and_connected_components_match_brute_force(
    spark, tmp_path
):
    rng = random.Random(4)

    def random_text(*stems: str) -> str | None:
        return rng.choice(
            [
                None,
                " ",
                *(
                    stem + rng.choice(["", "", "s", " 2", " del sur"])
                    for stem in stems * 2
                ),
            ]
        )

    def trigram_similarity(*texts: str | None) -> float:
        a, b = (
            {f" {value} "[n : n + 3] for n in range(len((value or "").strip()))}
            for value in texts
        )
        return len(a & b) / max(len(a | b), 1)

    def score_pair(a: tuple, b: tuple) -> float:
        proximity = (
            max(1 - 6371 * math.radians(abs(a[2] - b[2])) / 0.3, 0)
            if a[2] and b[2]
            else 0
        )
        return (
            sum(
                sorted(
                    [
                        trigram_similarity(a[0], b[0]),
                        trigram_similarity(a[1], b[1]),
                        proximity,
                    ]
                )[1:]
            )
            / 2
        )

    def make_listing(club_id: int) -> dict:
        name, street, latitude = clubs[club_id]
        text_fields = {
            "club_name": name,
            "address_first_line": street,
            "city_state": f"town {club_id}",
        }
        coordinates = {"latitude": latitude and str(latitude), "longitude": "10"}
        return {
            "location_id": club_id if club_id >= 900 else str(club_id),
            **text_fields,
            **coordinates,
        }

    # The names, addresses and typos are synthetic. Every listing has a different city.
    names = ("parque central", "mirador alto", "lago")
    streets = ("calle luna 4", "camino real 18", "via 9")
    latitudes = [None, 10.0, 50.0] * 10 + [rng.gauss(10, 0.002) for _ in range(60)]
    clubs = {
        club_id: (random_text(*names), random_text(*streets), rng.choice(latitudes))
        for club_id in [*range(10, 70), *range(910, 970)]
    }
    # Listings 900 and 901 are connected only through the match between the two crawled clubs.
    clubs |= {1: ("cumbre", "plaza sol", 20.0), 2: ("cumbre", "ronda 77", 20.0)}
    clubs |= {900: ("cumbre", "plaza sol", None), 901: ("cumbre", "ronda 77", 30.0)}
    edges = [
        (b, a)
        for a, b in combinations(sorted(clubs), 2)
        if score_pair(clubs[a], clubs[b]) >= 0.7
    ]
    component_by_club = {club_id: club_id for club_id in clubs}
    for edge in edges:
        low, high = sorted(map(component_by_club.get, edge))
        component_by_club = {
            club_id: low if component_id == high else component_id
            for club_id, component_id in component_by_club.items()
        }

    crawled, manual = (
        [make_listing(club_id) for club_id in clubs if (club_id >= 900) == is_manual]
        for is_manual in (False, True)
    )
    data_dir = write_tables(tmp_path, bronze_records=crawled, manual_listings=manual)
    actual = collect_sorted_rows(
        QUERIES["manual_listing_matches"](spark, data_dir),
        "location_id",
        "duplicate_of",
        "component_id",
    )
    assert actual[:2] == [(900, 1, 1), (901, 2, 1)]
    assert actual == sorted(
        (higher_id, lower_id, component_by_club[higher_id])
        for higher_id, lower_id in edges
        if higher_id >= 900
    )


def test_listings_that_share_only_a_name_are_not_compared(spark, tmp_path, monkeypatch):
    rng = random.Random(6)
    comparison_counts = []
    original_with_score = duplicates._with_score

    def count_and_score(pairs_df):
        comparison_counts.append(pairs_df.filter("form != other").count())
        return original_with_score(pairs_df)

    # The club chain and its addresses are synthetic.
    chain_listings = [
        {"club_name": "Club Sol", "address_first_line": rng.randbytes(10).hex()}
        for _ in range(300)
    ]
    crawled = [
        listing | {"location_id": str(club_id)}
        for club_id, listing in enumerate(chain_listings)
    ]
    manual = [chain_listings[7] | {"location_id": 900, "club_name": "Club Soll"}]
    monkeypatch.setattr(duplicates, "_with_score", count_and_score)
    data_dir = write_tables(tmp_path, bronze_records=crawled, manual_listings=manual)
    assert collect_sorted_rows(
        QUERIES["manual_listing_matches"](spark, data_dir),
        "location_id",
        "duplicate_of",
    ) == [(900, 7)]
    assert 0 < sum(comparison_counts) < len(chain_listings)


@pytest.mark.parametrize("crowded_cell", [0, 1000])
def test_candidates_include_every_pair_meeting_similarity_threshold(
    spark, monkeypatch, crowded_cell
):
    rng = random.Random(8)

    def random_ngrams() -> list[str] | None:
        return rng.choice(
            [None, *(rng.sample("abcdefghijkl", rng.randrange(11)) for _ in range(9))]
        )

    def sum_top_two_similarities(a: tuple, b: tuple) -> float:
        ngram_sets = [(set(a[field] or ()), set(b[field] or ())) for field in (1, 2)]
        proximity = max(1 - math.dist(a[3], b[3]) / 0.3, 0) if a[3] and b[3] else 0
        return sum(
            sorted(
                [*(len(x & y) / max(len(x | y), 1) for x, y in ngram_sets), proximity]
            )[1:]
        )

    points = [
        rng.choice([None, *[tuple(rng.gauss(0.4, 0.08) for _ in "xyz")] * 4])
        for _ in range(450)
    ]
    rows = [
        (row_id, random_ngrams(), random_ngrams(), point)
        for row_id, point in enumerate(points)
    ]
    schema = "form long, name array<string>, address array<string>, point struct<x: double, y: double, z: double>"
    monkeypatch.setattr(candidates, "CROWDED_CELL", crowded_cell)
    monkeypatch.setattr(candidates, "RANKED_TRIGRAMS", 10)
    actual = set(
        collect_sorted_rows(
            candidates.find_candidate_pairs(
                create_df(spark, rows, schema), 1.4 - 1e-6, 0.3
            )
        )
    )
    expected = {
        (b[0], a[0])
        for a, b in combinations(rows, 2)
        if sum_top_two_similarities(a, b) >= 1.4
    }
    assert len(expected) > 500 and expected <= actual
