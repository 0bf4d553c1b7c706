"""Tests comparing pivot index search with brute-force search."""

from operator import mul

import numpy as np
from pyspark.sql import functions as F

from tests.support import create_df, collect_sorted_rows
from venuelake.llm.vector_search import PivotIndex, quantize

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    expected = []
    for query_id in sorted(query_ids):
        scores = (
            (-sum(map(mul, vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return expected


def test_search_is_exact_on_clustered_duplicate_and_zero_vectors_and_prunes_shards(
    spark,
):
    rng = np.random.default_rng(1)
    matrix = rng.integers(-40, 40, (12, 8))[rng.integers(12, size=1500)] + rng.integers(
        -3, 4, (1500, 8)
    )
    matrix[::3], matrix[10], matrix[20] = matrix[0], 0, -matrix[21]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = create_df(spark, list(vectors.items()), VECTORS_SCHEMA).repartition(3)
    index = PivotIndex.build(vectors_df, pivots=12, shard_rows=60)
    queries_df = vectors_df.filter("vec_id % 10 = 0")

    result_df = index.search(queries_df, 7)
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        vectors, list(range(0, 1500, 10)), 7
    )
    assert index.shards.agg(F.max(F.octet_length("vec_ids") / 8)).first()[0] < 90
    thresholds_df = result_df.filter("rank = 7").select(
        "query_id", F.col("score").alias("floor")
    )
    probes_df = index._visits(
        queries_df.withColumnRenamed("vec_id", "query_id").join(
            thresholds_df, "query_id"
        ),
        slice(None),
    )
    assert (
        probes_df.agg(F.sum(F.octet_length("query_ids") / 8)).first()[0]
        < 150 * index.shards.count() / 3
    )


def test_search_handles_large_values_ragged_vectors_and_fewer_than_k_candidates(spark):
    vectors = {
        1: [2**30 + 1, 1],
        2: [2**30 + 1, 2],
        3: [2**30 + 1, 3, 5],
        4: [],
        5: [-7],
    }
    vectors_df = create_df(spark, list(vectors.items()), VECTORS_SCHEMA)
    result_df = PivotIndex.build(vectors_df, pivots=2).search(
        vectors_df.union(vectors_df), 20
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        vectors, list(vectors), 20
    )


def test_invalid_vectors_are_excluded(spark):
    embeddings = [
        [0.5, -0.01],
        None,
        [None, 1.0],
        [float("nan")],
        [float("-inf")],
        [1e30],
    ]
    rows = [
        (vec_id, embedding, "extra") for vec_id, embedding in enumerate(embeddings)
    ] + [(None, [1.0], "extra")]
    vectors_df = quantize(
        create_df(spark, rows, "vec_id long, embedding array<float>, vector string")
    )
    assert collect_sorted_rows(vectors_df) == [(0, [32, -1])]
    assert collect_sorted_rows(PivotIndex.build(vectors_df).search(vectors_df, 3)) == []
    assert (
        collect_sorted_rows(PivotIndex.build(vectors_df.limit(0)).search(vectors_df, 3))
        == []
    )
