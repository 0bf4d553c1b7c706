"""Fuzzy-match listings with different ids to flag likely duplicate clubs for manual review.

Matching uses three signals: name trigram similarity, address trigram similarity and proximity. A relisted club
often changes one of them, so a pair's ``score`` is the mean of its best two signals.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelake.functions.geo import (
    chord_to_arc_km,
    chord_distance,
    grid_cell,
    is_valid_position,
    to_cartesian,
)
from venuelake.functions.nested import struct_with
from venuelake.functions.text import fold_text, jaccard, minhashes, trigrams
from venuelake.operators.components import with_component
from venuelake.operators.decoding import with_column_once
from venuelake.operators.joins import skew_aware_join, union_all
from venuelake.operators.ranking import first_per_key
from venuelake.plans.lake.cleaning import get_typed_records
from venuelake.plans.lake.snapshot import POSITION_COLUMNS
from venuelake.plans.quality.candidates import find_candidate_pairs
from venuelake.sources.workspace import materialize, materialize_with_count

# Proximity decays from 1 at identical coordinates to 0 at this distance.
NEARBY_KM = 0.3
MIN_SCORE = 0.7

BANDS = 8
HASHES_PER_BAND = 2

# The exact search lowers the minimum score by this tolerance so that rounding cannot drop pairs at the threshold.
_SLACK = 1e-6

PAIR = ["location_id", "duplicate_of"]
EVIDENCE = [
    "club_name",
    "duplicate_name",
    "name_similarity",
    "address_similarity",
    "distance_km",
]


def find_likely_duplicates(
    records: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ids that likely duplicate a smaller id (``duplicate_of``), with the match evidence and ``score``.

    Locality-sensitive hashing (LSH) assigns listings to blocks. Each pass compares every listing with the first
    in its block, so the cost is linear regardless of block size, and many duplicates of one club form a star
    graph around its smallest id. Unmatched listings are re-blocked with an additional hash and compared again,
    until no two ids share a block.
    """
    listings = materialize(_get_distinct_listings(records))
    blocks, matches = _blocks(listings), []
    for seed in count(BANDS + 1):
        scored, pair_count = materialize_with_count(
            _compare_with_first_in_block(materialize(blocks), listings)
        )
        is_match = (F.col("score") >= min_score) & (
            F.col("location_id") != F.col("duplicate_of")
        )
        matches.append(scored.filter(is_match).select(*PAIR, *EVIDENCE, "score"))
        if not pair_count:
            return first_per_key(union_all(matches), PAIR, [F.desc("score"), *EVIDENCE])
        unmatched = scored.filter(~is_match).withColumn(
            "split", minhashes(F.col("text"), F.lit(seed), 1)
        )
        unmatched = unmatched.withColumn("block", F.explode("blocks"))
        blocks = unmatched.select(
            "listing", "location_id", F.xxhash64("block", "split").alias("block")
        )


def match_manual_listings(manual: DataFrame, records: DataFrame) -> DataFrame:
    """Return all id pairs that involve a manual listing and reach ``MIN_SCORE``, with their best evidence and ``score``.

    Manual listings and crawled records have disjoint ids. ``is_manual`` and ``duplicate_is_manual`` flag which side
    was entered manually. ``component_id`` is the smallest id in the connected component, including matches between
    crawled clubs. The search is exact and runs once per ``form``: a distinct combination of name, address and position.
    """
    manual_raw = manual.withColumn("location_id", F.col("location_id").cast("string"))
    listings = materialize(
        _get_distinct_listings(records.select(*manual_raw.columns).union(manual_raw))
    )
    signal_columns = ["name", "address", "point"]
    agg_exprs = F.min("listing").alias("form"), F.min("location_id").alias("first_id")
    forms = materialize(listings.groupBy(*signal_columns).agg(*agg_exprs))
    members = (
        skew_aware_join(listings, forms, signal_columns)
        .select("form", "location_id", "club_name")
        .distinct()
    )
    manual_ids = manual.select("location_id", F.lit(True).alias("is_manual")).distinct()
    members = materialize(
        skew_aware_join(members, manual_ids, ["location_id"], "left").fillna(
            False, "is_manual"
        )
    )
    matches = materialize(_match_forms(forms))
    return skew_aware_join(
        _expand_manual_pairs(matches, members),
        _find_connected_components(matches, members),
        ["location_id"],
    )


def _match_forms(forms: DataFrame) -> DataFrame:
    """Return pairs with ``other <= form`` that reach ``MIN_SCORE``, along with the ``first_id`` of ``other``."""
    pairs = find_candidate_pairs(forms, 2 * (MIN_SCORE - _SLACK), NEARBY_KM).union(
        forms.select("form", "form")
    )
    attributes = forms.select("form", F.struct("*")).hint("merge")
    pairs = skew_aware_join(
        skew_aware_join(pairs, attributes.toDF("form", "a"), ["form"]),
        attributes.toDF("other", "b"),
        ["other"],
    )
    return _with_score(
        pairs.select("form", "other", "b.first_id", *_similarity_signals())
    ).filter(F.col("score") >= MIN_SCORE)


def _expand_manual_pairs(matches: DataFrame, members: DataFrame) -> DataFrame:
    """Expand form matches to id pairs. Joining from the manual side avoids generating pairs of crawled duplicates."""
    reversed_matches = matches.filter("form != other").withColumns(
        {"form": F.col("other"), "other": F.col("form")}
    )
    member_structs = members.select(
        "form", F.struct("location_id", "club_name", "is_manual").alias("a")
    )
    pairs = matches.unionByName(reversed_matches).join(
        member_structs.filter("a.is_manual"), "form"
    )
    pairs = pairs.join(member_structs.toDF("other", "b"), "other").filter(
        "a.location_id != b.location_id"
    )
    max_member = F.greatest("a", "b")
    min_member = F.least("a", "b")
    column_map = {
        "location_id": "duplicate_of",
        "club_name": "duplicate_name",
        "is_manual": "duplicate_is_manual",
    }
    pairs = pairs.withColumns(
        {name: max_member[name] for name in column_map}
        | {column_map[name]: min_member[name] for name in column_map}
    )
    pairs = pairs.select(*PAIR, *EVIDENCE, "score", "is_manual", "duplicate_is_manual")
    return first_per_key(pairs, PAIR, [F.desc("score"), *EVIDENCE])


def _find_connected_components(matches: DataFrame, members: DataFrame) -> DataFrame:
    """Map each ``location_id`` to ``component_id``, the smallest id in its connected component."""
    # A form that matches any other also matches itself, which links all of its ids to its first_id.
    representatives = matches.filter("form = other").select(
        "form", F.col("first_id").alias("a")
    )
    endpoints = members.select("form", F.col("location_id").alias("b")).union(
        matches.select("form", "first_id")
    )
    ids = with_component(
        members.select("location_id").distinct(),
        "location_id",
        skew_aware_join(endpoints, representatives, ["form"]),
    )
    component_ids = ids.groupBy("component").agg(
        F.min("location_id").alias("component_id")
    )
    return skew_aware_join(ids, component_ids, ["component"]).drop("component")


def _get_distinct_listings(records: DataFrame) -> DataFrame:
    """Return the distinct listings of each id with their trigrams. ``listing`` increases with ``location_id``."""
    listings = get_typed_records(
        records, ["club_name", "address_first_line", "city_state", *POSITION_COLUMNS]
    ).distinct()
    return listings.orderBy(*listings.columns).select(
        F.monotonically_increasing_id().alias("listing"),
        "location_id",
        "club_name",
        trigrams(fold_text(F.col("club_name"))).alias("name"),
        trigrams(fold_text(F.col("address_first_line"))).alias("address"),
        fold_text(F.col("city_state")).alias("city"),
        F.when(
            is_valid_position(*POSITION_COLUMNS), to_cartesian(*POSITION_COLUMNS)
        ).alias("point"),
    )


def _blocks(listings: DataFrame) -> DataFrame:
    """Assign listings to LSH blocks. Within a band, listings share a block if two of their three signals agree."""
    band = F.col("band")

    def compute_signature(column: str) -> Column:
        return F.when(
            F.array_size(column) > 0, minhashes(F.col(column), band, HASHES_PER_BAND)
        )

    def build_blocking_key(signal_a: str, signal_b: str, *extra_columns: str) -> Column:
        a, b = f"signal.{signal_a}", f"signal.{signal_b}"
        return F.when(
            F.isnotnull(a) & F.isnotnull(b),
            F.xxhash64(F.lit(signal_a + signal_b), band, a, b, *extra_columns),
        )

    cell = F.when(
        F.isnotnull("point"), grid_cell(F.col("point"), 2 * NEARBY_KM, band / BANDS)
    )
    signal = struct_with(
        name=compute_signature("name"), address=compute_signature("address"), cell=cell
    )
    banded = listings.withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(BANDS))))
    blocking_keys = F.array(
        build_blocking_key("name", "cell"),
        build_blocking_key("address", "cell"),
        build_blocking_key("name", "address", "city"),
    )
    exploded = with_column_once(banded, "signal", signal).withColumn(
        "block", F.explode(blocking_keys)
    )
    return exploded.select("listing", "location_id", "block").filter(
        "block IS NOT NULL"
    )


def _compare_with_first_in_block(blocks: DataFrame, listings: DataFrame) -> DataFrame:
    """Score each listing against the first listing in each of its blocks, skipping blocks with only one id."""
    representatives = blocks.groupBy("block").agg(
        F.min("listing").alias("first"),
        (F.min("location_id") < F.max("location_id")).alias("is_mixed"),
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast the blocks.
    candidates = skew_aware_join(
        blocks.hint("merge"), representatives.filter("is_mixed"), ["block"]
    ).filter("listing != first")
    # A listing is in at most three blocks per band, which bounds the size of the collected list.
    pairs = candidates.groupBy("listing", "first").agg(
        F.collect_list("block").alias("blocks")
    )
    attributes = listings.select("listing", F.struct("*")).hint("merge")
    pairs = skew_aware_join(
        skew_aware_join(pairs, attributes.toDF("listing", "a"), ["listing"]),
        attributes.toDF("first", "b"),
        ["first"],
    )
    evidence = pairs.select(
        "listing",
        "blocks",
        F.flatten(F.array_compact(F.array("a.name", "a.address"))).alias("text"),
        F.col("a.location_id").alias("location_id"),
        F.col("b.location_id").alias("duplicate_of"),
        F.col("a.club_name").alias("club_name"),
        F.col("b.club_name").alias("duplicate_name"),
        *_similarity_signals(),
    )
    return _with_score(evidence)


def _similarity_signals() -> list[Column]:
    """Return the name similarity, address similarity and distance between the structs ``a`` and ``b``."""
    return [
        jaccard(F.col("a.name"), F.col("b.name")).alias("name_similarity"),
        jaccard(F.col("a.address"), F.col("b.address")).alias("address_similarity"),
        chord_to_arc_km(chord_distance(F.col("a.point"), F.col("b.point"))).alias(
            "distance_km"
        ),
    ]


def _with_score(evidence: DataFrame) -> DataFrame:
    signals = (
        "name_similarity",
        "address_similarity",
        1 - F.col("distance_km") / NEARBY_KM,
    )
    ranked = F.sort_array(
        F.array(*(F.greatest(signal, F.lit(0.0)) for signal in signals)), asc=False
    )
    return evidence.withColumn("score", (ranked[0] + ranked[1]) / 2)
