"""Near-duplicate detection using an exact Jaccard self-join on word shingles and connected components.

Two documents match if their shingle sets (see ``shingles``) have a Jaccard similarity of at least ``threshold``.
Shingles are compared by 64-bit hash. Identical sets are deduplicated to one representative, and the distinct sets are
bucketed by their prefix shingles (the ``home`` column; see ``shingle_order``). Large buckets are split into blocks, and
each task joins a tile of at most two blocks using adaptive prefix filtering (see ``prefix_join``). Candidate pairs are
never materialized as rows.

In all functions, null or blank texts have no shingles and match nothing, texts are never truncated, and columns other
than ``doc_id`` and ``text`` are ignored. Rows with a null id are excluded from matching; rows with the same id are
treated as matches.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelake.llm.arrays import unpack
from venuelake.llm.bloom import BloomFilter
from venuelake.llm.prefix_join import PrefixIndex
from venuelake.llm.shingle_order import GROUP_BYTES, build_shingle_profiles
from venuelake.llm.shingles import SHINGLE_WORDS
from venuelake.llm.tasks import apply_and_release, transient_shuffles
from venuelake.operators.components import with_component
from venuelake.operators.joins import skew_aware_join
from venuelake.operators.ranking import first_per_key
from venuelake.sources.workspace import (
    materialize,
    materialize_with_count,
    scratch_folder,
    store,
)


@dataclass(frozen=True)
class JaccardJoin:
    """Jaccard self-join configured by match criteria and task size limits. The size limits do not affect results."""

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    group_bytes: int = GROUP_BYTES
    first_block_sets: int = 128
    block_sets: int = 1024
    block_shingles: int = 1 << 19

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component).

        The cost of a large near-duplicate cluster is linear in its size rather than quadratic. The first pass joins
        within small blocks, which connects such a cluster. The second only compares sets that are not yet connected.
        """
        with scratch_folder(docs.sparkSession) as scratch_dir:
            members, sets = self._distinct_sets(docs, scratch_dir)
            postings = _assign_homes(sets)
            buckets = materialize(
                self._blocks(postings, self.first_block_sets, "home").filter(
                    F.col("sets") > 1
                )
            )
            local_edges = self._join(
                _single_block_tiles(skew_aware_join(postings, buckets, ["home"])),
                sets,
                spanning=True,
            )
            duplicate_edges = members.select(
                F.col("doc_id").alias("a"), F.col("representative").alias("b")
            )
            members = materialize(
                with_component(
                    members,
                    "doc_id",
                    duplicate_edges.union(local_edges.select("a", "b")),
                )
            )

            labels = (
                members.dropna(subset="digest")
                .select("digest", F.col("component").alias("label"))
                .distinct()
            )
            hot_postings = skew_aware_join(
                postings, buckets.filter(F.col("blocks") > 1).select("home"), ["home"]
            )
            cross_edges = self._join(
                self._block_pairs(hot_postings.drop("label").join(labels, "digest")),
                sets,
                spanning=True,
            )
            members = with_component(
                members.withColumnRenamed("component", "label"),
                "label",
                cross_edges.select("a", "b"),
            )

            min_ids = members.groupBy("component").agg(
                F.min("doc_id").alias("component_id")
            )
            return materialize(
                skew_aware_join(members, min_ids, ["component"]).select(
                    "doc_id", "n_shingles", "component_id"
                )
            )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each document's ``representative`` and all matching pairs of distinct shingle sets.

        A representative is the smallest id with the same set. Each pair has the representatives ``a`` and ``b``,
        smaller first, and their ``jaccard`` similarity.
        """
        with scratch_folder(docs.sparkSession) as scratch_dir:
            members, sets = self._distinct_sets(docs, scratch_dir)
            edges = self._join(
                self._block_pairs(_assign_homes(sets)), sets, spanning=False
            ).distinct()
            return members.drop("digest"), materialize(edges)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each component, plus all rows with a null id. All columns are kept."""
        grouped = self.components(docs).groupBy(
            "doc_id", (F.col("doc_id") == F.col("component_id")).alias("stays")
        )
        duplicates, n_duplicates = materialize_with_count(
            grouped.count().filter(~F.col("stays") | (F.col("count") > 1))
        )
        doc_id = F.col("doc_id").cast("long")
        candidates, passthrough = BloomFilter.of(
            duplicates, "doc_id", n_duplicates
        ).split(docs, doc_id)
        flagged = candidates.select(doc_id, F.struct("*").alias("row")).join(
            duplicates, "doc_id", "left"
        )
        retained = flagged.filter(
            F.coalesce("stays", F.lit(True)) & F.isnotnull("doc_id")
        )
        deduplicated = first_per_key(retained, ["doc_id"], ["row.text"]).select("row.*")
        return deduplicated.union(passthrough.dropna(subset="doc_id")).union(
            docs.filter(F.isnull("doc_id"))
        )

    @property
    def _fraction(self) -> Fraction:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _distinct_sets(
        self, docs: DataFrame, scratch_dir: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return all documents with their representatives, and the distinct shingle sets that may have a match."""
        with transient_shuffles(docs.sparkSession):
            profiles = build_shingle_profiles(
                docs, self._fraction, self.shingle_words, self.group_bytes
            )
            profiles = store(profiles, f"{scratch_dir}/profiles")
            sets = first_per_key(
                profiles.dropna(subset="digest"), ["digest"], ["doc_id"]
            )
            sets = store(
                sets.withColumn("n_shared", F.octet_length("shared") / 8),
                f"{scratch_dir}/sets",
            )
        rep_ids = sets.select("digest", F.col("doc_id").alias("representative"))
        members = profiles.select("doc_id", "n_shingles", "digest")
        singletons = members.filter(F.isnull("digest")).withColumn(
            "representative", F.col("doc_id")
        )
        return (
            materialize(
                skew_aware_join(
                    members.dropna(subset="digest"), rep_ids, ["digest"]
                ).unionByName(singletons)
            ),
            sets,
        )

    def _blocks(self, postings: DataFrame, block_sets: int, *keys: str) -> DataFrame:
        """Count ``sets`` and required ``blocks`` per key. The ``anchor`` is the set with the fewest unshared shingles."""
        required_blocks = F.greatest(
            F.count("*") / block_sets, F.sum("n_shared") / self.block_shingles
        )
        return postings.groupBy(*keys).agg(
            F.count("*").alias("sets"),
            F.least(F.ceil(required_blocks), F.count("*")).alias("blocks"),
            F.min_by(
                "digest", F.struct(F.col("n_shingles") - F.col("n_shared"), "digest")
            ).alias("anchor"),
        )

    def _block_pairs(self, postings: DataFrame) -> DataFrame:
        """Build tiles that cover every pair of sets with the same bucket and different labels.

        A label that fills over a quarter of a block gets its own group (``camp``), whose blocks need not be compared
        with each other. The bucket's remaining sets share a null ``camp``, whose blocks must be compared pairwise.
        """
        is_large = F.col("count") > self.block_sets // 4
        groups = (
            postings.groupBy("home", "label")
            .count()
            .withColumn("camp", F.when(is_large, F.col("label")))
            .drop("count")
        )
        postings = materialize(skew_aware_join(postings, groups, ["home", "label"]))
        blocks = self._blocks(postings, self.block_sets, "home", "camp").select(
            "home", "camp", "blocks"
        )
        assigned = skew_aware_join(postings, blocks, ["home", "camp"]).withColumn(
            "block", _assign_block("camp")
        )
        assigned = assigned.select(
            "home", "digest", "label", F.struct("camp", "block").alias("own")
        )

        paired = skew_aware_join(assigned, blocks, ["home"]).filter(
            F.coalesce(F.col("camp") != F.col("own.camp"), F.lit(True))
        )
        replicated = paired.withColumn("block", F.explode(_all_blocks())).withColumn(
            "other", F.struct("camp", "block")
        )
        tile = F.struct(
            "home",
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
        )
        return replicated.select(
            "digest",
            "label",
            tile.alias("tile"),
            (F.col("own") > F.col("other")).alias("side"),
        )

    def _join(self, tiles: DataFrame, sets: DataFrame, spanning: bool) -> DataFrame:
        """Run the similarity join within each tile and return edges between the labels of matching sets."""
        threshold = self._fraction

        def join_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("digest")
            index = PrefixIndex(
                tile["n_shingles"].to_numpy(),
                *unpack(tile["shared"], np.int64),
                threshold,
            )
            labels = tile["label"].to_numpy()
            matches = np.fromiter(
                index.links(tile["side"].to_numpy(), labels, spanning), "i8, i8, f8"
            )
            a = labels[matches["f0"]]
            b = labels[matches["f1"]]
            return pa.table(
                {"a": np.minimum(a, b), "b": np.maximum(a, b), "jaccard": matches["f2"]}
            )

        grouped = tiles.join(
            sets.select("digest", "n_shingles", "shared"), "digest"
        ).groupBy("tile")
        return grouped.applyInArrow(
            lambda tile: apply_and_release(join_tile, tile),
            "a long, b long, jaccard double",
        )


def _assign_homes(sets: DataFrame) -> DataFrame:
    """Return one posting per set and bucket (``home``), labelled with the set's representative."""
    label = F.col("doc_id").alias("label")
    return sets.select(
        "digest", label, "n_shingles", "n_shared", F.explode("homes").alias("home")
    )


def _single_block_tiles(postings: DataFrame) -> DataFrame:
    """Build one tile per block. To connect a bucket's blocks, hash with two salts and copy the anchor to every block."""
    salted = postings.withColumn(
        "deal", F.explode(F.sequence(F.lit(1), F.least("blocks", F.lit(2))))
    )
    blocks = F.when(F.col("digest") == F.col("anchor"), _all_blocks()).otherwise(
        F.array(_assign_block("deal"))
    )
    salted = salted.withColumn("block", F.explode(blocks)).withColumn(
        "side", F.lit(False)
    )
    return salted.select(
        "digest", "label", F.struct("home", "deal", "block").alias("tile"), "side"
    )


def _assign_block(salt_col: str) -> Column:
    return F.pmod(F.xxhash64("digest", "home", salt_col), F.col("blocks"))


def _all_blocks() -> Column:
    return F.sequence(F.lit(0), F.col("blocks") - 1)
