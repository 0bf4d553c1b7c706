"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelake.operators.joins import skew_aware_join
from venuelake.sources.workspace import (
    delete_checkpoints,
    materialize,
    materialize_with_count,
)

EDGES_PER_TASK = 1_000_000


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add ``component``, the id of the representative node of the connected component that contains ``node_col``.

    ``edges`` has the bigint columns ``a`` and ``b``. Each iteration finds the components within every edge partition and
    merges each node into the reachable node with the lowest random priority. This shrinks even a long chain by a constant
    factor, so few iterations run over ever fewer edges, and a high-degree node's edges are never gathered in one task.
    """
    mappings = []
    edges, n_edges = _deduplicate_edges(edges)
    while n_edges:
        partitioned = edges.repartition(math.ceil(n_edges / edges_per_task))
        local_leaders = partitioned.mapInArrow(
            _make_local_leader_finder(len(mappings)),
            "node long, leader long, priority long",
        )
        leaders = materialize(
            local_leaders.groupBy("node").agg(
                F.min_by("leader", "priority").alias("leader")
            )
        )
        mappings.append(leaders)
        prev_edges, (edges, n_edges) = edges, _deduplicate_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", leaders), "b", leaders)
        )
        delete_checkpoints(prev_edges)

    df = df.withColumn("component", F.col(node_col))
    if not mappings:
        return df
    # Compose the mappings starting from the last (smallest) one to keep the total work linear in the number of nodes.
    composed = mappings.pop()
    while mappings:
        earlier, later = mappings.pop(), composed
        composed = materialize(_relabel_nodes(earlier, "leader", later))
        delete_checkpoints(earlier, later)
    return _relabel_nodes(df, "component", composed)


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops and duplicate undirected edges, and return the remaining edges and their count."""
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return materialize_with_count(
        edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()
    )


def _relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    joined = skew_aware_join(df, leaders.toDF(column, "_leader"), [column], "left")
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def _make_local_leader_finder(
    seed: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a function that maps each node to the lowest-priority node reachable within one edge partition."""

    def compute_priorities(nodes: np.ndarray) -> np.ndarray:
        """Hash node ids bijectively, so that no two nodes share a priority."""
        mixed = (nodes.view(np.uint64) + np.uint64(seed)) * np.uint64(
            0x9E3779B97F4A7C15
        )
        return (
            (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        ).view(np.int64)

    def find_roots(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
        """Run union-find on 0-based nodes: link each edge's higher root to its lower one, compress paths, and repeat."""
        root = np.arange(n_nodes)
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        return root

    def find_local_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partition := list(batches):
            endpoints = np.concatenate(
                [batch[column].to_numpy() for column in "ab" for batch in partition]
            )
            priority, first_idx, node_idx = np.unique(
                compute_priorities(endpoints), return_index=True, return_inverse=True
            )
            nodes = endpoints[first_idx]
            root = find_roots(*np.split(node_idx, 2), len(nodes))
            yield pa.record_batch(
                {"node": nodes, "leader": nodes[root], "priority": priority[root]}
            )

    return find_local_leaders
