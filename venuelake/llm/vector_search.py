"""Exact top-k inner product search over a pivot-distance index (Jagadish, Ooi, Tan, Yu and Zhang 2005).

The inner product is not a metric, so each vector is augmented with one coordinate that places it on a sphere whose
radius is the maximum norm (Bachrach et al. 2014), and each query is scaled onto the equator of that sphere. This reduces
the problem to nearest-neighbour search. Vectors are partitioned into annuli by their nearest pivot and their distance
from it. By the triangle inequality, the gap between a query's pivot distance and an annulus's range is a lower bound on
its distance to any vector in that annulus. A query probes the annuli in order of this bound and stops once the bound
exceeds the distance to its k-th best result.

Vectors hold integers, so scores are exact. Pruning efficiency depends on how clustered the vectors are.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelake.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    find_run_offsets,
)
from venuelake.llm.tasks import Batches, map_batches, ship_library
from venuelake.operators.joins import skew_aware_join
from venuelake.operators.ranking import top_per_key
from venuelake.sources.tables import create_small_dataframe
from venuelake.sources.workspace import materialize, store, new_work_path

SAMPLE_ROWS = 16_384
MIN_PIVOTS, MAX_PIVOTS = 12, 512
RINGS_PER_PIVOT = 4
SHARD_ROWS, SHARD_COMPONENTS = 4096, 1 << 18
QUERY_BLOCK = 512
# Each query's search radius is updated after its first 2 annuli and again after its first 16.
SEARCH_ROUND_BOUNDS = (0, 2, 16, None)

# Well above the floating-point error of distances on the unit sphere.
_TOLERANCE = 1e-6
_HITS_SCHEMA = "query_id long, vec_id long, score long"


def quantize(
    embeddings: DataFrame, scale: int = 64, column: str = "embedding"
) -> DataFrame:
    """Quantize each component to ``floor(scale * x)`` and return ``vec_id`` and ``vector``.

    Drops rows with a null id or vector, a null or non-finite component, or a norm so large that a score
    could overflow 64 bits. Other columns are ignored.
    """
    scaled = F.transform(column, lambda x: x.cast("double") * scale)
    valid_df = embeddings.filter(
        F.isnotnull("vec_id") & (_squared_norm_column(scaled) < 2.0**62)
    )
    return valid_df.select(
        F.col("vec_id").cast("long"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


@dataclass(frozen=True)
class PivotIndex:
    """A vector index: persisted ``shards`` of up to about ``SHARD_ROWS`` vectors each, plus small routing tables."""

    space: "_Space"
    annuli: pa.Table
    shards: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, pivots: int | None = None, shard_rows: int = SHARD_ROWS
    ) -> "PivotIndex":
        """Build an index over all ``vec_id`` and ``vector`` rows. Shorter vectors are zero-padded.

        The pivots (by default one per ``shard_rows`` rows) and the radii of their annuli are fitted on a sample of
        ``SAMPLE_ROWS`` rows. They only affect performance. A large annulus, such as one holding many duplicates of
        a vector, is split into multiple shards.
        """
        spark = vectors.sparkSession
        vectors = vectors.select("vec_id", "vector")
        ship_library(spark)
        max_exprs = F.max(F.size("vector")), F.max(_squared_norm_column("vector"))
        n_rows, width, max_squared_norm = vectors.agg(F.count("*"), *max_exprs).first()
        sample = (
            vectors.orderBy(F.xxhash64("vec_id"))
            .limit(SAMPLE_ROWS)
            .toArrow()["vector"]
            .combine_chunks()
        )
        n_pivots = min(pivots or max(n_rows // shard_rows + 1, MIN_PIVOTS), MAX_PIVOTS)
        space = _Space.fit(
            _to_matrix(sample, width or 1), max_squared_norm or 1.0, n_pivots
        )
        shard_rows = min(shard_rows, SHARD_COMPONENTS // space.width + 1)

        def assign_annuli(batches: Batches) -> Batches:
            for batch in _blocks(batches):
                annulus, distance = space.key(_to_matrix(batch["vector"], space.width))
                yield batch.append_column("annulus", pa.array(annulus)).append_column(
                    "distance", pa.array(distance)
                )

        def pack_shard(shard: pa.Table) -> pa.Table:
            ids = shard["vec_id"].to_numpy()
            matrix = _to_matrix(shard["vector"].combine_chunks(), space.width)
            packed = {"vec_ids": [ids.tobytes()], "vectors": [matrix.tobytes()]}
            return pa.table(
                {"annulus": shard["annulus"][:1], "shard": shard["shard"][:1], **packed}
            )

        keyed = materialize(
            map_batches(
                vectors,
                assign_annuli,
                "vec_id long, vector array<long>, annulus long, distance double",
            )
        )
        distance_range = F.min("distance").alias("inner"), F.max("distance").alias(
            "outer"
        )
        # Safe to collect: at most MAX_PIVOTS * RINGS_PER_PIVOT rows.
        annuli = (
            keyed.groupBy("annulus")
            .agg(*distance_range, F.ceil(F.count("*") / shard_rows).alias("shards"))
            .toArrow()
        )
        with_shard_counts = keyed.join(
            F.broadcast(spark.createDataFrame(annuli)), "annulus"
        )
        shard = F.pmod(F.xxhash64("vec_id"), F.col("shards")).alias("shard")
        by_shard = with_shard_counts.select(
            "annulus", shard, "vec_id", "vector"
        ).groupBy("annulus", "shard")
        shards = by_shard.applyInArrow(
            pack_shard, "annulus long, shard long, vec_ids binary, vectors binary"
        )
        return cls(
            space,
            annuli.sort_by("annulus"),
            store(shards, new_work_path(spark, "pivot_index")),
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return up to ``k`` top-scoring hits per query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        ``queries`` has ``vec_id`` and ``vector``, and may be of any size. A query never matches the indexed row with
        its own id. Ties are broken by the smaller id. Queries are deduplicated by id, keeping the minimum vector.
        """
        queries = materialize(
            queries.groupBy(F.col("vec_id").alias("query_id")).agg(
                F.min("vector").alias("vector")
            )
        )
        top_k = create_small_dataframe(
            queries.sparkSession, [], f"{_HITS_SCHEMA}, place int"
        )
        for search_round in map(slice, SEARCH_ROUND_BOUNDS, SEARCH_ROUND_BOUNDS[1:]):
            thresholds = top_k.filter(F.col("place") == k).select(
                "query_id", F.col("score").alias("floor")
            )
            # Force a sort-merge join: Spark's size estimate ignores the per-query fan-out, so it would broadcast the probes.
            probes = self._visits(
                queries.join(thresholds, "query_id", "left"), search_round
            ).hint("merge")
            hits = self._scan(
                skew_aware_join(probes, self.shards, ["annulus", "shard"]), k
            ).union(top_k.drop("place"))
            top_k = materialize(
                top_per_key(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
            )
        return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")

    def _visits(self, queries: DataFrame, search_round: slice) -> DataFrame:
        """Route queries to the shards they must probe in this round, with one packed row per query block and shard."""
        space, (annuli, inner, outer, shard_counts) = self.space, (
            column.to_numpy() for column in self.annuli.columns
        )

        def route_queries(batches: Batches) -> Batches:
            for block in _blocks(batches):
                ids = block["query_id"].to_numpy()
                matrix = _to_matrix(block["vector"], space.width)
                thresholds = block["floor"].fill_null(np.iinfo(np.int64).min).to_numpy()
                pivot_distances = space.query_distances(matrix)[
                    :, annuli // RINGS_PER_PIVOT
                ]
                lower_bounds = np.maximum(
                    np.maximum(inner - pivot_distances, pivot_distances - outer), 0
                )
                in_round = np.zeros(lower_bounds.shape, bool)
                np.put_along_axis(
                    in_round,
                    np.lexsort((pivot_distances, lower_bounds))[:, search_round],
                    True,
                    axis=1,
                )
                annulus_idx, query_idx = np.nonzero(
                    (
                        in_round
                        & (
                            lower_bounds
                            <= space.radii(matrix, thresholds)[:, None] + _TOLERANCE
                        )
                    ).T
                )
                offsets = find_run_offsets(annulus_idx)
                for start, end in zip(offsets[:-1], offsets[1:]):
                    query_rows, annulus_row = (
                        query_idx[start:end],
                        annulus_idx[start : start + 1],
                    )
                    packed = {"query_ids": ids, "floors": thresholds, "queries": matrix}
                    packed = {
                        name: [values[query_rows].tobytes()]
                        for name, values in packed.items()
                    }
                    yield pa.record_batch(
                        {
                            "annulus": annuli[annulus_row],
                            "shards": shard_counts[annulus_row],
                            **packed,
                        }
                    )

        schema = (
            "annulus long, shards long, query_ids binary, floors binary, queries binary"
        )
        routed = map_batches(queries, route_queries, schema)
        return routed.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
        )

    def _scan(self, probes: DataFrame, k: int) -> DataFrame:
        width = self.space.width

        def scan_shards(batches: Batches) -> Batches:
            for probe in (row for batch in batches for row in zip(*batch.columns)):
                query_ids, thresholds, queries, vec_ids, vectors = (
                    np.frombuffer(field.as_py(), np.int64) for field in probe
                )
                scores = _inner_products(
                    queries.reshape(-1, width), vectors.reshape(-1, width)
                )
                yield _top_hits(query_ids, vec_ids, scores, thresholds, k)

        return map_batches(
            probes.select("query_ids", "floors", "queries", "vec_ids", "vectors"),
            scan_shards,
            _HITS_SCHEMA,
        )


@dataclass(frozen=True)
class _Space:
    """The pivots in the augmented vector space. Distances are normalized by the sphere's radius.

    Pivots also hold integers, so distances do not depend on summation order and task retries are deterministic.
    """

    squared_radius: float
    pivots: np.ndarray
    heights: np.ndarray
    ring_edges: np.ndarray

    @property
    def width(self) -> int:
        return self.pivots.shape[1]

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        squared_radius: float,
        n_pivots: int,
        n_iterations: int = 5,
    ) -> "_Space":
        """Fit pivots by k-means with farthest-first initialization, and set ring boundaries at distance quantiles."""
        sample = sample if len(sample) else np.zeros((1, sample.shape[1]), np.int64)
        augmented = np.column_stack(
            [sample, _augmented_coordinates(sample, squared_radius)]
        )
        min_sq_distances, nearest = np.full(len(augmented), np.inf), np.zeros(
            len(augmented), np.int64
        )
        for pivot in range(n_pivots):
            sq_distances = np.square(
                augmented - augmented[min_sq_distances.argmax()]
            ).sum(axis=1)
            nearest[sq_distances < min_sq_distances], min_sq_distances = (
                pivot,
                np.minimum(min_sq_distances, sq_distances),
            )
        for _ in range(n_iterations):
            centroids = np.array(
                [
                    augmented[nearest == pivot].mean(axis=0)
                    for pivot in np.unique(nearest)
                ]
            )
            space = cls(
                squared_radius,
                centroids[:, :-1].round().astype(np.int64),
                centroids[:, -1],
                np.empty(0),
            )
            distances = space._distances(sample, augmented[:, -1], 1.0)
            nearest = distances.argmin(axis=1)
        quantiles = np.arange(1, RINGS_PER_PIVOT) / RINGS_PER_PIVOT
        edges = [
            np.quantile(np.append(column[nearest == pivot], 0), quantiles)
            for pivot, column in enumerate(distances.T)
        ]
        return cls(squared_radius, space.pivots, space.heights, np.array(edges))

    def key(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's annulus and its distance to the nearest pivot."""
        distances = self._distances(
            vectors, _augmented_coordinates(vectors, self.squared_radius), 1.0
        )
        pivot = distances.argmin(axis=1)
        distance = distances.min(axis=1)
        return (
            pivot * RINGS_PER_PIVOT
            + (distance[:, None] > self.ring_edges[pivot]).sum(axis=1),
            distance,
        )

    def query_distances(self, queries: np.ndarray) -> np.ndarray:
        """Return the distance from each query to each pivot."""
        return self._distances(
            queries, np.zeros(len(queries)), self._stretch(queries)[:, None]
        )

    def radii(self, queries: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Convert score thresholds to search radii. A zero query ties with every vector, so its radius is infinite."""
        squared = 2 - 2 * (thresholds * self._stretch(queries)) / self.squared_radius
        return np.where(queries.any(axis=1), np.sqrt(np.maximum(squared, 0)), np.inf)

    def _stretch(self, queries: np.ndarray) -> np.ndarray:
        return np.sqrt(self.squared_radius / np.maximum(_squared_norms(queries), 1))

    def _distances(
        self, vectors: np.ndarray, heights: np.ndarray, scale: np.ndarray | float
    ) -> np.ndarray:
        products = scale * _inner_products(vectors, self.pivots) + np.outer(
            heights, self.heights
        )
        squared = (
            1
            + (_squared_norms(self.pivots) + self.heights**2 - 2 * products)
            / self.squared_radius
        )
        return np.sqrt(np.maximum(squared, 0))


def _top_hits(
    query_ids: np.ndarray,
    vec_ids: np.ndarray,
    scores: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return each query's top ``k`` hits that meet its score threshold, excluding self-matches."""
    not_self = query_ids[:, None] != vec_ids
    kth_scores = np.partition(
        np.where(not_self, scores, thresholds[:, None]), -min(k, len(vec_ids))
    )[:, -min(k, len(vec_ids))]
    query_idx, vec_idx = np.nonzero(
        not_self & (scores >= np.maximum(thresholds, kth_scores)[:, None])
    )
    order = np.lexsort((vec_ids[vec_idx], -scores[query_idx, vec_idx], query_idx))
    offsets = find_run_offsets(query_idx)
    top_k = order[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))]
    query_idx = query_idx[top_k]
    vec_idx = vec_idx[top_k]
    return pa.record_batch(
        {
            "query_id": query_ids[query_idx],
            "vec_id": vec_ids[vec_idx],
            "score": scores[query_idx, vec_idx],
        }
    )


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, using faster float matmul when doubles can hold every partial sum."""
    fits_double = (
        _squared_norms(left).max(initial=0) * _squared_norms(right).max(initial=0)
        < 2.0**104
    )
    return (
        (left.astype(float) @ right.T.astype(float)).astype(np.int64)
        if fits_double
        else left @ right.T
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=1)


def _augmented_coordinates(vectors: np.ndarray, squared_radius: float) -> np.ndarray:
    return np.sqrt(np.maximum(squared_radius - _squared_norms(vectors), 0))


def _squared_norm_column(vector: Column | str) -> Column:
    """Return the squared norm, or null if the vector or any component is null. Spark orders NaN above all numbers."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert the vectors to matrix rows, zero-padded or truncated to ``width``."""
    offsets = lengths_to_offsets(vectors.value_lengths().to_numpy())
    row_idx = offsets_to_row_indices(offsets)
    col_idx = np.arange(len(row_idx)) - offsets[row_idx]
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[row_idx[col_idx < width], col_idx[col_idx < width]] = (
        vectors.flatten().to_numpy()[col_idx < width]
    )
    return matrix


def _blocks(batches: Batches) -> Batches:
    return (
        batch.slice(start, QUERY_BLOCK)
        for batch in batches
        for start in range(0, batch.num_rows, QUERY_BLOCK)
    )
