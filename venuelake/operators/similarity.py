"""Approximate nearest-neighbour search over sets, without an all-pairs comparison."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelake.operators.joins import skew_aware_join
from venuelake.operators.ranking import first_per_key, number_rows, top_per_key
from venuelake.sources.workspace import materialize, materialize_with_count

SKETCH_ITEMS = 512
ORDERINGS = 20
SIGNATURE_LENGTH = 12
BLOCK_SETS = 1024


def find_most_similar(
    basket_items: DataFrame, threshold: float, block_sets: int = BLOCK_SETS
) -> DataFrame:
    """Return each ``basket``'s best match found, ``other``, with a Jaccard ``similarity`` of at least ``threshold``.

    ``basket_items`` has one row per distinct bigint ``basket`` and ``item``. Identical baskets are matched to each
    other and deduplicated. The distinct sets are then sorted by several MinHash signatures, as in an LSH forest
    (Bawa, Condie and Ganesan, 2005), which puts similar sets close together. Each ordering is split into equal-sized
    blocks, so a hot signature spreads over many tasks, and a matrix product of sketches finds each set's best
    candidate in the block. The exact similarity to the top candidate is then computed with joins, so full sets
    need not be collected into one row. The result is deterministic but approximate: a better match may be missed.
    """
    fingerprint = F.struct(
        *(F.bit_xor(F.xxhash64("item", F.lit(seed))) for seed in (1, 2))
    ).alias("fingerprint")
    sets = materialize(
        basket_items.groupBy("basket").agg(fingerprint, F.count("*").alias("size"))
    )
    unique_sets = sets.groupBy("fingerprint").agg(
        F.min("basket").alias("first"), F.max("basket").alias("last")
    )

    duplicate_id = F.when(F.col("basket") == F.col("first"), F.col("last")).otherwise(
        F.col("first")
    )
    duplicates = skew_aware_join(
        sets, unique_sets.filter("first < last"), ["fingerprint"]
    )
    duplicates = duplicates.select(
        "basket", duplicate_id.alias("other"), F.lit(1.0).alias("similarity")
    )

    deduped = skew_aware_join(
        basket_items,
        unique_sets.select(F.col("first").alias("basket")),
        ["basket"],
        "left_semi",
    )
    scored_pairs = _with_similarity(
        _find_candidate_pairs(deduped, block_sets),
        basket_items,
        sets.drop("fingerprint"),
    )
    matches = scored_pairs.filter(F.col("similarity") >= threshold).unionByName(
        duplicates
    )
    return first_per_key(matches, ["basket"], [F.desc("similarity"), "other"])


def _find_candidate_pairs(items: DataFrame, block_sets: int) -> DataFrame:
    """Return each basket's best candidate match by estimated Jaccard similarity.

    Estimates use a bottom-k sketch of item hashes: all items of a typical basket, or a uniform sample of a large one.
    """
    hashed = top_per_key(
        items.select("basket", F.xxhash64("item").alias("hash")),
        ["basket"],
        ["hash"],
        SKETCH_ITEMS,
    )
    sketches, num_sets = materialize_with_count(
        hashed.groupBy("basket").agg(F.collect_list("hash").alias("sketch"))
    )
    minhashes = sketches.mapInArrow(
        _make_minhash_mapper(), "ordering long, signature binary, basket long"
    )
    block = F.floor(
        (F.col("position") - F.col("ordering") * num_sets) / block_sets
    ).alias("block")
    assignments = number_rows(
        materialize(minhashes), minhashes.columns, "position"
    ).select("ordering", block, "basket")
    blocks = assignments.join(sketches, "basket").groupBy("ordering", "block")
    candidates = blocks.applyInArrow(
        _make_block_matcher(), "basket long, other long, estimate double"
    )
    return first_per_key(candidates, ["basket"], [F.desc("estimate"), "other"]).drop(
        "estimate"
    )


def _with_similarity(pairs: DataFrame, items: DataFrame, sizes: DataFrame) -> DataFrame:
    other_items = items.select(F.col("basket").alias("other"), "item")
    overlap = (
        skew_aware_join(items, pairs, ["basket"])
        .join(other_items, ["other", "item"])
        .groupBy("basket", "other")
        .count()
    )
    with_sizes = skew_aware_join(
        overlap.join(sizes, "basket"), sizes.toDF("other", "other_size"), ["other"]
    )
    return with_sizes.selectExpr(
        "basket", "other", "count / (size + other_size - count) AS similarity"
    )


def _make_minhash_mapper() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build a ``mapInArrow`` function that emits one MinHash signature per basket sketch and ordering."""
    multipliers = (
        np.random.default_rng(0).integers(
            2**64, size=(ORDERINGS, SIGNATURE_LENGTH), dtype=np.uint64
        )
        | 1
    )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, offsets = (
                batch["sketch"].flatten().to_numpy().view(np.uint64),
                batch["sketch"].offsets.to_numpy(),
            )
            for ordering, factors in enumerate(multipliers):
                minhashes = [
                    np.minimum.reduceat(hashes * factor, offsets[:-1] - offsets[0])
                    for factor in factors
                ]
                signatures = pa.array(
                    map(bytes, np.column_stack(minhashes).astype(np.uint16)),
                    pa.binary(),
                )
                columns = [pa.repeat(ordering, len(batch)), signatures, batch["basket"]]
                yield pa.record_batch(columns, ["ordering", "signature", "basket"])

    return compute_signatures


def _make_block_matcher(chunk_size: int = 4096) -> Callable[[pa.Table], pa.Table]:
    def match_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("basket")
        baskets = block["basket"].to_numpy()
        sketches = block["sketch"].combine_chunks()
        rows = sketches.value_parent_indices().to_numpy()
        sizes = sketches.value_lengths().to_numpy()
        hashes, columns = np.unique(sketches.flatten().to_numpy(), return_inverse=True)
        overlap = np.zeros((len(baskets), len(baskets)), np.int32)
        for start in range(0, len(hashes), chunk_size):
            in_chunk = (columns >= start) & (columns < start + chunk_size)
            incidence = np.zeros(
                (len(baskets), min(chunk_size, len(hashes) - start)), np.float32
            )
            incidence[rows[in_chunk], columns[in_chunk] - start] = 1
            overlap += (incidence @ incidence.T).astype(np.int32)
        np.fill_diagonal(overlap, 0)
        estimates = overlap / (np.add.outer(sizes, sizes) - overlap)
        best_indexes = estimates.argmax(axis=1)
        scores = estimates[np.arange(len(baskets)), best_indexes]
        return pa.table(
            {"basket": baskets, "other": baskets[best_indexes], "estimate": scores}
        ).filter(scores > 0)

    return match_block
