"""Tests of the generic operators against brute-force references, with low size limits to exercise every code path."""

import random
import statistics
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    final_plan,
    create_df,
    haversine_km,
    collect_sorted_rows,
)
from venuelake.functions.geo import chord_to_arc_km, arc_to_chord_km, to_cartesian
from venuelake.operators.chains import add_chain_depth
from venuelake.operators.checks import CheckFailed, DataTest, require_passed, run_tests
from venuelake.operators.components import with_component
from venuelake.operators.itemsets import find_frequent_itemsets, count_pairs
from venuelake.operators.joins import skew_aware_join
from venuelake.operators.medians import median_per_key
from venuelake.operators.proximity import (
    find_nearest_site,
    sum_weight_within_radius,
    with_spatial_component,
)
from venuelake.operators.ranking import latest_per_key, number_rows
from venuelake.operators.similarity import find_most_similar


@pytest.fixture
def spread_out(spark):
    """Return a session that treats small inputs like large ones: many tasks, small Arrow batches, no auto broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    return session


def collect_components(node_labels) -> set[frozenset]:
    components = {}
    for node, label in node_labels:
        components.setdefault(label, set()).add(node)
    return set(map(frozenset, components.values()))


def reference_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_aware_join_splits_skewed_partition(spread_out, how):
    spread_out.conf.set("spark.sql.shuffle.partitions", "32")
    spread_out.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    spread_out.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    skewed_df = spread_out.range(0, 30_000, numPartitions=8).select(
        join_key, F.md5(F.col("id").cast("string"))
    )
    counts_df = skewed_df.groupBy("key").count().filter("count > 0")
    assert "skew=true" not in final_plan(skewed_df.join(counts_df, "key", how))
    assert "skew=true" in final_plan(
        skew_aware_join(skewed_df, counts_df, ["key"], how)
    )


def test_latest_per_key_applies_group_limit_before_shuffle(spark):
    versions_df = create_df(
        spark,
        [(1, None, 9), (1, 5, 1), (1, 5, 2), (None, None, 3)],
        "key int, time int, id int",
    )
    latest_df = latest_per_key(versions_df, ["key"], ["time", "id"])
    assert collect_sorted_rows(latest_df) == [(None, None, 3), (1, 5, 2)]
    assert "row_number(), 1, Partial" in final_plan(latest_df)


@pytest.mark.parametrize("accuracy", [10, 100, 10_000])
def test_medians_are_exact_regardless_of_sketch_accuracy(spread_out, accuracy):
    rng = random.Random(accuracy)
    groups = {
        size: [rng.lognormvariate(0, 3) - 1 for _ in range(size)]
        for size in (*range(1, 60), 999, 20_000)
    }
    groups |= {
        None: [1.0] * 50 + [3.0] * 50,
        -1: [rng.choice([0.0, 2.0]) for _ in range(301)],
    }
    values_df = create_df(
        spread_out,
        [(key, value) for key, group in groups.items() for value in group],
        "key int, v double",
    )
    expected = [
        (key, statistics.median(group), len(group)) for key, group in groups.items()
    ]
    assert_same_rows(
        collect_sorted_rows(median_per_key(values_df, ["key"], "v", accuracy)), expected
    )


def test_number_rows(spread_out):
    values = random.Random(1).sample(range(-5000, 5000), 700)
    numbered_df = number_rows(
        create_df(spread_out, [(value,) for value in values], "v int"),
        [F.desc("v")],
        "n",
    )
    assert collect_sorted_rows(numbered_df, "n", "v") == list(
        enumerate(sorted(values, reverse=True))
    )


def test_connected_components_of_path_star_and_random_graphs(spread_out):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(600)] + [
        (-(2**63), node) for node in range(1000, 1400)
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ] + [(5, 4), (9000, 9000)]
    nodes = {node for edge in edges for node in edge} | {2**63 - 1}
    nodes_df = create_df(spread_out, list(zip(nodes)), "id long")
    edges_df = create_df(spread_out, edges, "a long, b long")
    for edges_per_task in (100, 10_000):
        assert collect_components(
            collect_sorted_rows(
                with_component(nodes_df, "id", edges_df, edges_per_task)
            )
        ) == reference_components(nodes, edges)


def test_add_chain_depth_handles_long_chains_and_cycles(spread_out):
    rng = random.Random(4)
    path = [1, *rng.sample(range(2, 200), 70)]
    chains = {
        0: dict(zip(path, path[1:] + [path[20]])) | {500: 1},
        1: {1: 1},
        2: {2: 1},
        3: {1: None, 2: 1},
    }
    chains |= {
        chain: {node: rng.randrange(1, 14) for node in range(1, 12)}
        for chain in range(4, 30)
    }
    expected = []
    for chain, links in chains.items():
        depths, node = {}, 1
        while node in links and node not in depths:
            depths[node], node = len(depths), links[node]
        expected += [
            (chain, node, link, depths.get(node)) for node, link in links.items()
        ]
    nodes_df = create_df(
        spread_out, [row[:3] for row in expected], "chain long, node long, link long"
    )
    assert_same_rows(
        collect_sorted_rows(
            add_chain_depth(nodes_df, "chain", "node", "link", start=1)
        ),
        expected,
    )


@pytest.fixture(scope="module")
def positions() -> list[tuple[float, float]]:
    """Return coordinates for dense clusters about 1 km apart, a town, both poles, the antimeridian and outliers."""
    rng = random.Random(5)

    def sample_cluster(
        latitude: float, longitude: float, stddev_degrees: float, count: int
    ):
        samples = [
            (rng.gauss(latitude, stddev_degrees), rng.gauss(longitude, stddev_degrees))
            for _ in range(count)
        ]
        return [(lat, (lon + 180) % 360 - 180) for lat, lon in samples]

    clustered = (
        sample_cluster(40, 3, 0.0001, 120)
        + sample_cluster(40.0092, 3, 0.0001, 40)
        + sample_cluster(40, 3, 0.03, 120)
    )
    polar = [
        (sign * rng.uniform(89.98, 90), rng.uniform(-180, 180))
        for sign in (1, -1)
        for _ in range(15)
    ]
    isolated = [(rng.uniform(-80, 80), rng.uniform(-180, 180)) for _ in range(20)]
    return (
        clustered
        + sample_cluster(-5, 180, 0.01, 30)
        + sample_cluster(7, 7, 1e-9, 4)
        + polar
        + isolated
    )


def create_sites_df(spark, positions):
    coords_df = create_df(
        spark,
        [(site, *coords) for site, coords in enumerate(positions)],
        "site long, y double, x double",
    )
    return coords_df.select(
        "site",
        to_cartesian(F.col("y"), F.col("x")).alias("point"),
        (1 + F.col("site") % 3).alias("weight"),
    )


def test_find_nearest_site(spread_out, positions):
    actual = collect_sorted_rows(
        find_nearest_site(create_sites_df(spread_out, positions)).select(
            "site", "other", chord_to_arc_km(F.col("chord"))
        )
    )
    assert [site for site, _, _ in actual] == list(range(len(positions)))
    for site, neighbour, distance in actual:
        min_distance = min(
            haversine_km(positions[site], coords)
            for i, coords in enumerate(positions)
            if i != site
        )
        assert neighbour != site
        assert distance == pytest.approx(min_distance, abs=1e-6)
        assert distance == pytest.approx(
            haversine_km(positions[site], positions[neighbour]), abs=1e-8
        )


def test_find_nearest_site_handles_single_site_and_antipodal_pair(spark):
    assert collect_sorted_rows(
        find_nearest_site(create_sites_df(spark, [(1.0, 1.0)]))
    ) == [(0, None, None)]
    assert collect_sorted_rows(
        find_nearest_site(create_sites_df(spark, [(0.0, 90.0), (0.0, -90.0)])),
        "site",
        "other",
    ) == [(0, 1), (1, 0)]


def test_sum_weight_within_radius(spread_out, positions):
    expected = [
        (
            site,
            sum(
                1 + other % 3
                for other, coords in enumerate(positions)
                if haversine_km(origin, coords) <= 1
            ),
        )
        for site, origin in enumerate(positions)
    ]
    assert (
        collect_sorted_rows(
            sum_weight_within_radius(
                create_sites_df(spread_out, positions), arc_to_chord_km(1), leaf=400
            )
        )
        == expected
    )


@pytest.mark.parametrize("leaf", [4, 16_384])
def test_spatial_components(spark, positions, leaf):
    sites = range(len(positions))
    edges = [
        (a, b)
        for a, b in combinations(sites, 2)
        if haversine_km(positions[a], positions[b]) <= 1
    ]
    result_df = with_spatial_component(
        create_sites_df(spark, positions), arc_to_chord_km(1), leaf
    )
    assert collect_components(
        collect_sorted_rows(result_df, "site", "component")
    ) == reference_components(sites, edges)


@pytest.fixture(scope="module")
def baskets() -> dict[int, set[str]]:
    """Return 400 random baskets, 200 identical baskets and one very large basket."""
    rng = random.Random(6)
    basket_items = {
        b: {f"i{i}" for i in range(25) if rng.random() < 2 / (i + 3)}
        | {f"rare{b % 150}"}
        for b in range(400)
    }
    basket_items |= {b: {"i0", "i2", "i3", "i5", "i7", "i11"} for b in range(400, 600)}
    return basket_items | {-1: {f"rare{i}" for i in range(140, 200)} | {"i0"}}


def create_basket_items_df(spark, baskets):
    return create_df(
        spark,
        [(b, item) for b, items in baskets.items() for item in items],
        "basket long, item string",
    )


def test_count_pairs(spread_out, baskets):
    expected = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    result_df = count_pairs(
        create_basket_items_df(spread_out, baskets), len(baskets), tile_items=8
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        [(*pair, count) for pair, count in expected.items()],
    )


def test_find_frequent_itemsets(spread_out, baskets, monkeypatch):
    monkeypatch.setattr("venuelake.operators.itemsets.BASKETS_PER_GROUP", 100)
    common_items = [
        sorted(item for item in items if item[0] == "i") for items in baskets.values()
    ]
    support_counts = Counter(
        ",".join(itemset)
        for items in common_items
        for size in (2, 3, 4)
        for itemset in combinations(items, size)
    )
    result_df = find_frequent_itemsets(
        create_basket_items_df(spread_out, baskets),
        len(baskets),
        min_baskets=12,
        max_size=4,
    )
    expected = {items: count for items, count in support_counts.items() if count >= 12}
    assert (
        dict(
            collect_sorted_rows(result_df.select(F.array_join("items", ","), "baskets"))
        )
        == expected
    )


def test_find_most_similar_across_many_blocks(spark, spread_out, baskets):
    baskets = baskets | {
        -2 - b: baskets[b] | {f"i{24 - b % 20}", f"own{b}"} for b in range(150)
    }

    def jaccard(a: int, b: int) -> float:
        return len(baskets[a] & baskets[b]) / len(baskets[a] | baskets[b])

    best_scores = {a: max(jaccard(a, b) for b in baskets if b != a) for a in baskets}
    actual = collect_sorted_rows(
        find_most_similar(
            create_basket_items_df(spread_out, baskets), 0.6, block_sets=32
        )
    )
    assert all(a != b and score == jaccard(a, b) >= 0.6 for a, b, score in actual)
    assert len({a for a, _, _ in actual}) == len(actual)
    expected_baskets = [a for a in range(400) if best_scores[a] >= 0.6]
    assert len(expected_baskets) > 100
    assert sum(
        a < 400 and score >= best_scores[a] - 0.1 for a, _, score in actual
    ) >= 0.9 * len(expected_baskets)
    assert {a for a, _, score in actual if score == 1} == {
        a for a in baskets if best_scores[a] == 1
    }
    assert (
        collect_sorted_rows(
            find_most_similar(
                create_basket_items_df(spark, baskets).repartition(7),
                0.6,
                block_sets=32,
            )
        )
        == actual
    )


def test_data_tests_count_constraint_violations(spark):
    tables = {
        "region": create_df(spark, [("n",), ("n",), (None,), (None,)], "name string"),
        "town": create_df(
            spark, [(1, "n"), (2, "s"), (2, "s"), (None, None)], "id int, region string"
        ),
        "shop": create_df(spark, [(1,), (3,), (3,), (None,), (2**40,)], "town long"),
    }
    expected = {
        DataTest("unique", "region", "name"): 1,
        DataTest("not_null", "region", "name"): 2,
        DataTest("relationships", "town", "region", ("region", "name")): 2,
        DataTest("unique", "town", "region"): 1,
        DataTest("relationships", "shop", "town", ("town", "id")): 3,
        DataTest("relationships", "town", "id", ("town", "id")): 0,
        DataTest("not_null", "shop", "town"): 1,
    }
    report_df = run_tests(tables, list(expected))
    assert_same_rows(
        collect_sorted_rows(report_df),
        [(test.kind, *test.subject, n, n == 0) for test, n in expected.items()],
    )
    require_passed(report_df.filter("passed"), "The test")
    with pytest.raises(CheckFailed, match="shop"):
        require_passed(report_df, "The test")
    with pytest.raises(ValueError):
        DataTest("relationships", "shop", "town")
