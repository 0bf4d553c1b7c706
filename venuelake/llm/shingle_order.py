"""Sort each document's shingles by ascending corpus-wide document frequency, as prefix filtering requires.

A corpus has about one shingle per word, too many to shuffle as rows. Instead, documents are partitioned into groups
and shingles into buckets, and each (group, bucket) pair exchanges one packed row in each direction. A group
pre-aggregates its counts per distinct shingle and gets a response only for shingles that occur in multiple documents.
"""

from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from venuelake.llm.arrays import (
    lengths_to_offsets,
    pack,
    find_run_offsets,
    splitmix64,
    unpack,
)
from venuelake.llm.shingles import shingle_sets
from venuelake.llm.tasks import apply_and_release, ship_library, slice_batches

GROUP_BYTES = 12 << 20
# The bucket id, a 32-bit hash residue and a one-byte tag must fit in one signed 64-bit sort key.
MAX_BUCKETS = 1 << 23

_REPORTS_SCHEMA = (
    "bucket int, group int, residues binary, counts binary, holders binary"
)
_RESPONSES_SCHEMA = (
    "group int, bucket int, residues binary, counts binary, homes binary"
)
_PROFILES_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, shared binary, homes array<long>"
)


def min_required_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum number of shingles a set of each size must share with another to meet ``threshold``."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def build_shingle_profiles(
    docs: DataFrame, threshold: Fraction, width: int, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Return ``doc_id`` and ``n_shingles`` for every document, plus a profile if it shares enough shingles to match.

    ``digest`` identifies the shingle set. ``shared`` holds the packed hashes of shingles that also occur elsewhere,
    rarest first. ``homes`` holds the blocking keys: each shingle has one, usually the same as other shingles from the
    same documents. Two matching documents share a prefix shingle, and therefore a blocking key.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    # Add a fixed overhead per row so that empty texts also count towards the group size.
    total_bytes = (
        texts.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0]
        or 0
    )
    counter = _ShingleCounter(total_bytes // group_bytes + 1, threshold, width)
    n_partitions = min(
        counter.n_groups,
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def group_by_id(df: DataFrame, id_col: str) -> GroupedData:
        """Partition and group directly by id, because hash partitioning so few keys would cause skew."""
        return df.repartitionById(n_partitions, id_col).groupBy(id_col)

    ship_library(docs.sparkSession)
    groups = group_by_id(
        texts.withColumn(
            "group", F.pmod(F.xxhash64("doc_id"), F.lit(counter.n_groups)).cast("int")
        ),
        "group",
    )
    reports = group_by_id(
        groups.applyInArrow(
            lambda group: apply_and_release(counter.report, group), _REPORTS_SCHEMA
        ),
        "bucket",
    )
    responses = group_by_id(
        reports.applyInArrow(
            lambda bucket: apply_and_release(counter.answer, bucket), _RESPONSES_SCHEMA
        ),
        "group",
    )
    cogrouped = groups.cogroup(responses)
    return cogrouped.applyInArrow(
        lambda group, response: apply_and_release(counter.profile, group, response),
        _PROFILES_SCHEMA,
    )


@dataclass(frozen=True)
class _ShingleCounter:
    """Counts shingle document frequencies, keyed by bucket id and a 32-bit hash residue.

    Rare key collisions inflate a count consistently across groups. This can add candidates but never loses a match.
    """

    n_groups: int
    threshold: Fraction
    width: int

    def report(self, docs: pa.Table) -> pa.Table:
        """Return each key's document count within the group, and a one-byte tag for one of those documents."""
        hashes, offsets = self._shingles(docs)
        doc_tags = splitmix64(docs["doc_id"].to_numpy().view(np.uint64)).astype(
            np.uint8
        )
        postings = np.sort(
            self._keys(hashes) << 8 | np.repeat(doc_tags, np.diff(offsets))
        )
        key_offsets = find_run_offsets(postings >> 8)
        keys = postings[key_offsets[:-1]] >> 8
        min_tags = postings[key_offsets[:-1]].astype(np.uint8)
        bucket_offsets = find_run_offsets(keys >> 32)
        return pa.table(
            {
                "bucket": (keys[bucket_offsets[:-1]] >> 32).astype(np.int32),
                "group": np.full(
                    len(bucket_offsets) - 1, docs["group"][0].as_py(), np.int32
                ),
                "residues": pack(keys.astype(np.uint32), bucket_offsets),
                "counts": pack(np.diff(key_offsets).astype(np.uint32), bucket_offsets),
                "holders": pack(min_tags, bucket_offsets),
            }
        )

    def answer(self, reports: pa.Table) -> pa.Table:
        """Return, per group, the global count and blocking key of each shingle key found in multiple documents.

        The blocking key is a MinHash of the reported document tags, so keys with similar document sets tend to share it.
        """
        (residues, offsets), groups = (
            unpack(reports["residues"], np.uint32),
            reports["group"].to_numpy(),
        )
        order = np.sort(residues.astype(np.int64) << 31 | np.arange(len(residues))) % (
            1 << 31
        )
        key_offsets = find_run_offsets(residues[order])
        doc_tags = (
            np.repeat(groups.astype(np.int64) << 8, np.diff(offsets))
            | unpack(reports["holders"], np.uint8)[0]
        )

        def aggregate_by_key(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
            values[order] = np.repeat(
                reducer.reduceat(values[order], key_offsets[:-1]), np.diff(key_offsets)
            )
            return values

        counts = aggregate_by_key(
            np.add, unpack(reports["counts"], np.uint32)[0].astype(np.int64)
        )
        blocking_keys = aggregate_by_key(
            np.minimum, splitmix64(doc_tags.view(np.uint64))
        )
        shared_indices = np.flatnonzero(counts > 1)
        offsets = np.searchsorted(shared_indices, offsets)
        columns = {"residues": residues, "counts": counts, "homes": blocking_keys}
        columns = {
            name: pack(values[shared_indices], offsets)
            for name, values in columns.items()
        }
        return pa.table(
            {"group": groups, "bucket": reports["bucket"], **columns}
        ).filter(np.diff(offsets) > 0)

    def profile(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        """Build the group's profiles from the responses. Recomputing the shingles is cheaper than caching them."""
        hashes, offsets = self._shingles(docs)
        responses = responses.sort_by("bucket")
        residues, bucket_offsets = unpack(responses["residues"], np.uint32)
        shared_keys = (
            np.repeat(
                responses["bucket"].to_numpy().astype(np.int64) << 32,
                np.diff(bucket_offsets),
            )
            | residues
        )
        counts, blocking_keys = (
            unpack(responses[name], np.int64)[0] for name in ("counts", "homes")
        )

        keys = self._keys(hashes)
        key_indices = np.searchsorted(shared_keys, keys)
        is_shared = np.append(shared_keys, -1)[key_indices] == keys
        sizes = np.diff(offsets)
        overlap_slack = np.diff(
            lengths_to_offsets(is_shared)[offsets]
        ) - min_required_overlap(sizes, self.threshold)

        digests, shared_hashes, prefix_blocking_keys = (
            [None] * len(sizes) for _ in range(3)
        )
        for row in np.flatnonzero((overlap_slack >= 0) & (sizes > 0)):
            doc_slice = slice(offsets[row], offsets[row + 1])
            shared_indices = key_indices[doc_slice][is_shared[doc_slice]]
            order = np.argsort(counts[shared_indices], kind="stable")
            digests[row] = blake2b(hashes[doc_slice], digest_size=16).digest()
            shared_hashes[row] = hashes[doc_slice][is_shared[doc_slice]][
                order
            ].tobytes()
            prefix_blocking_keys[row] = np.unique(
                blocking_keys[shared_indices[order[: overlap_slack[row] + 1]]]
            )
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "shared": pa.array(shared_hashes, pa.binary()),
                "homes": pa.array(prefix_blocking_keys, pa.list_(pa.int64())),
            }
        )

    def _shingles(self, docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hashes, offsets = zip(
            *(
                shingle_sets(batch["text"], self.width)
                for batch in slice_batches(docs.to_batches(), "text")
            )
        )
        return np.concatenate(hashes), lengths_to_offsets(
            np.concatenate([np.diff(part) for part in offsets])
        )

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        bucket = ((hashes >> 32) + (1 << 31)) * min(self.n_groups, MAX_BUCKETS) >> 32
        return bucket << 32 | hashes & 0xFFFFFFFF
