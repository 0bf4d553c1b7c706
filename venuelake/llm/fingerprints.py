"""Bottom-k sketches of documents (Broder 1997; Beyer, Haas, Reinwald, Sismanis and Gemulla 2007).

A fingerprint is an ``array<bigint>``: the ``k`` smallest hashes of a text's word shingles, in ascending order. One
with fewer than ``k`` values holds the whole set, and estimates from such fingerprints are exact. Otherwise their
standard error is about ``1 / sqrt(k)``. Pass the same ``k`` to all functions.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelake.llm.arrays import lengths_to_offsets, concat_ranges
from venuelake.llm.expressions import let
from venuelake.llm.shingles import SHINGLE_WORDS, shingle_sets
from venuelake.llm.tasks import ship_library, slice_batches
from venuelake.operators.ranking import top_per_key

SKETCH_SIZE = 128


def fingerprint(
    text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a deterministic fingerprint of a text of any length. Null or blank text yields an empty array."""
    ship_library(SparkSession.active())

    def build_sketches(texts: pa.Array) -> pa.Array:
        hashes, offsets = shingle_sets(texts, shingle_words)
        sizes = np.minimum(np.diff(offsets), k)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(sizes).astype(np.int32),
            hashes[concat_ranges(offsets[:-1], sizes)],
        )

    @F.arrow_udf("array<bigint>")
    def bottom_k(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                build_sketches(batch["text"])
                for batch in slice_batches([pa.record_batch({"text": texts})], "text")
            ]
        )

    return bottom_k(text)


def merge(a: Column | str, b: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Merge two fingerprints into the fingerprint of the union of their shingle sets.

    If a text's chunks overlap by ``shingle_words - 1`` words, merging them yields exactly the text's fingerprint.
    """
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def merge_per_key(
    df: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Group by ``keys`` and merge each group's ``fingerprint`` values, e.g. a site's pages. Null keys are kept.

    Each task emits at most ``k`` hashes per key, so groups can be arbitrarily large.
    """
    hashes_df = df.select(
        F.struct(*keys).alias("key"), F.explode_outer("fingerprint").alias("hash")
    ).distinct()
    bottom_k_df = top_per_key(hashes_df, ["key"], [F.asc_nulls_last("hash")], k)
    merged_df = bottom_k_df.groupBy("key").agg(
        F.sort_array(F.collect_list("hash")).alias("fingerprint")
    )
    return merged_df.select("key.*", "fingerprint")


def estimate_distinct_shingles(sketch: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles. A smaller k-th hash implies a higher cardinality."""
    normalized_kth_hash = F.get(sketch, k - 1).cast("double") / 2.0**64 + 0.5
    return F.coalesce(
        F.try_divide(F.lit(k - 1), normalized_kth_hash),
        F.array_size(sketch).cast("double"),
    )


def estimate_jaccard(a: Column | str, b: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets, from 0 to 1. Returns 1 if both are empty."""
    return _shared_hash_fraction(F.array_union(a, b), a, b, k)


def estimate_containment(
    a: Column | str, b: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``a``'s shingles that are also in ``b``. Returns 1 if ``a`` is empty.

    Returns null if ``b``'s set is so much larger that no hash of ``a`` falls in the range its fingerprint covers.
    """
    return _shared_hash_fraction(a, a, b, k)


def _shared_hash_fraction(
    hashes: Column | str, a: Column | str, b: Column | str, k: int
) -> Column:
    """Return the fraction of ``hashes`` present in both fingerprints, counting only the hash range both cover."""
    threshold = F.least(F.get(a, k - 1), F.get(b, k - 1), F.lit(np.iinfo(np.int64).max))
    sample_size = let(
        threshold,
        lambda limit: F.array_size(F.filter(hashes, lambda value: value <= limit)),
    )
    fraction = F.try_divide(F.array_size(F.array_intersect(a, b)), sample_size)
    return F.coalesce(fraction, F.when(F.array_size(hashes) == 0, 1.0))
