"""k-means clustering of sets over any number of items. Centroids are stored as a table with one row per item."""

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelake.sources.workspace import (
    cached,
    delete_checkpoints,
    materialize,
    materialize_with_metrics,
)

# k-means can converge to a poor local optimum, so run this many initializations in parallel and keep the best.
STARTS = 8
MAX_PASSES = 30

# Convergence tolerance: stop when no run has reduced its total squared distance by this fraction.
SETTLED = 0.002

MEMBERS_PER_TASK = 1_000_000

# Above this many items, the centroid table is shuffled instead of broadcast.
MAX_BROADCAST_ITEMS = 100_000


def cluster_sets(members: DataFrame, k: int) -> DataFrame:
    """Assign each ``basket`` a 0-based ``cluster``. ``members`` has one row per distinct basket and string ``item``.

    Identical baskets share a cluster, and no cluster is empty given at least ``k`` distinct baskets. Each iteration
    takes two joins and two aggregations. The input is partitioned by basket once, so iterations only move the centroids.
    Only integers are summed, so the result does not depend on partitioning or row order.
    """
    n_partitions = max(
        members.sparkSession.sparkContext.defaultParallelism,
        members.count() // MEMBERS_PER_TASK + 1,
    )
    # Add a null sentinel item to every basket; its counts give the cluster sizes.
    items = F.explode(F.array("item", F.lit(None))).alias("item")
    with cached(
        members.repartition(n_partitions, "basket").select("basket", items).distinct()
    ) as partitioned:
        # Spark only knows the partitioning of a cached table once it is materialized.
        partitioned.count()
        fingerprint = F.concat_ws(
            ":", *(F.bit_xor(F.xxhash64("item", F.lit(seed))) for seed in (1, 2))
        )
        baskets = materialize(
            partitioned.dropna().groupBy("basket").agg(fingerprint.alias("fingerprint"))
        )
        assignments = materialize(
            _select_best_initialization(partitioned, baskets, k).join(baskets, "basket")
        )
    return _fill_empty_clusters(assignments, k).select("basket", "cluster")


def _select_best_initialization(
    members: DataFrame, baskets: DataFrame, k: int
) -> DataFrame:
    """Run k-means from every initialization and return each ``basket`` and its ``cluster`` in the lowest-cost run."""
    initial_clusters = [
        F.pmod(F.hash("fingerprint", F.lit(run)), F.lit(k)) for run in range(STARTS)
    ]
    assignments, counts, costs = (
        baskets.select("basket", F.array(*initial_clusters).alias("clusters")),
        None,
        [float("inf")] * STARTS,
    )
    can_broadcast = members.select("item").distinct().count() <= MAX_BROADCAST_ITEMS
    for _ in range(MAX_PASSES):
        prev_counts, prev_costs = counts, costs
        counts, sizes, norms, costs = _compute_centroids(members, assignments, k)
        assignments = _nearest(
            members,
            counts.hint("broadcast" if can_broadcast else "merge"),
            sizes,
            norms,
            k,
        )
        if prev_counts is not None:
            delete_checkpoints(prev_counts)
        if all(
            cost >= (1 - SETTLED) * prev_cost
            for cost, prev_cost in zip(costs, prev_costs)
        ):
            break
    return assignments.select(
        "basket", F.get("clusters", costs.index(min(costs))).alias("cluster")
    )


def _compute_centroids(
    members: DataFrame, assignments: DataFrame, k: int
) -> tuple[DataFrame, list, list, list]:
    """Return the item ``counts``, size and squared centroid norm of every cluster in every run, and each run's cost."""
    slots = range(STARTS * k)
    count_exprs = ", ".join(
        f"count_if(clusters[{slot // k}] = {slot % k})" for slot in slots
    )
    joined = members.join(assignments.hint("shuffle_hash"), "basket")
    item_counts = joined.groupBy("item").agg(F.expr(f"array({count_exprs}) AS counts"))
    sizes = "max(if(item IS NULL, counts, NULL))"
    square_sums = ", ".join(
        f"sum(if(item IS NULL, 0, counts[{slot}]::decimal(18) * counts[{slot}]))"
        for slot in slots
    )
    n_members = f"sum(if(item IS NULL, 0, {' + '.join(f'counts[{slot}]' for slot in range(k))}))"
    counts, (sizes, square_sums, n_members) = materialize_with_metrics(
        item_counts, *map(F.expr, (sizes, f"array({square_sums})", n_members))
    )
    sizes = sizes or [0] * len(slots)
    norms = [
        int(square_sum) / size**2 if size else 0.0
        for square_sum, size in zip(square_sums, sizes)
    ]
    costs = [
        max((n_members or 0) - sum(size * norm for size, norm in run), 0)
        for run in batched(zip(sizes, norms), k)
    ]
    return counts, sizes, norms, costs


def _nearest(
    members: DataFrame, counts: DataFrame, sizes: list[int], norms: list[float], k: int
) -> DataFrame:
    """Assign each basket to its nearest centroid in every run.

    For a binary vector v and a centroid m, |v - m|^2 = |v| - 2 v.m + |m|^2, and |v| is the same for all centroids.
    """
    sums = F.expr(
        f"array({', '.join(f'sum(counts[{slot}])' for slot in range(STARTS * k))})"
    )
    overlaps = (
        members.dropna()
        .join(counts, "item")
        .groupBy("basket")
        .agg(sums.alias("overlaps"))
    )
    size, norm = (
        F.expr(f"array({', '.join(f'{value!r}D' for value in values)})")
        for values in (sizes, norms)
    )
    distances = F.transform(
        "overlaps",
        lambda overlap, slot: norm[slot] - 2 * F.try_divide(overlap, size[slot]),
    )
    distances_by_run = (F.slice("distances", run * k + 1, k) for run in range(STARTS))
    clusters = F.array(
        *(
            F.array_position(dists, F.array_min(dists)).cast("int") - 1
            for dists in distances_by_run
        )
    )
    return overlaps.withColumn("distances", distances).select(
        "basket", clusters.alias("clusters")
    )


def _fill_empty_clusters(assignments: DataFrame, k: int) -> DataFrame:
    """Move one distinct item set to each empty cluster from a cluster with several. This never increases the cost."""
    min_fingerprints = dict(
        assignments.groupBy("cluster").agg(F.min("fingerprint")).take(k)
    )
    empty_clusters = [
        cluster for cluster in range(k) if cluster not in min_fingerprints
    ]
    if not empty_clusters:
        return assignments
    candidates = (
        assignments.filter(~F.col("fingerprint").isin(list(min_fingerprints.values())))
        .select("fingerprint")
        .distinct()
    )
    cluster = F.col("cluster")
    for target, candidate in zip(
        empty_clusters, candidates.orderBy("fingerprint").take(len(empty_clusters))
    ):
        cluster = F.when(
            F.col("fingerprint") == candidate.fingerprint, target
        ).otherwise(cluster)
    return assignments.withColumn("cluster", cluster)
