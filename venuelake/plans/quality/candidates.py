"""Generate all listing pairs whose best two signals (name, address, proximity) can sum to a given threshold.

Trigrams have low cardinality, so each one occurs in a fixed fraction of all listings. Blocking keys therefore combine
two signals, and the join condition prunes pairs whose trigram bitmaps prove them too dissimilar
(Sandes, Teodoro and Melo 2020). Hash collisions only add candidates, so there are no false negatives.
"""

from functools import reduce
from itertools import product
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelake.functions.geo import AXES, chord_distance, grid_cell
from venuelake.functions.nested import struct_with
from venuelake.operators.joins import skew_aware_join
from venuelake.session import estimate_shuffle_partitions
from venuelake.sources.workspace import materialize_with_metrics

# Maps each text column to the columns holding the 64-bit words of its bitmap.
BITMAPS = {"name": ["name_bits"], "address": ["address_low_bits", "address_high_bits"]}

# Number of trigrams ranked by frequency; rarer ones are ordered by hash. The ordering does not affect recall.
RANKED_TRIGRAMS = 100_000

# In grid cells with more listings than this, candidates must also share a rare trigram.
CROWDED_CELL = 64

KEYS_PER_TASK = 1_000_000

_SUMMARY = [
    "form",
    *(f"{text}_size" for text in BITMAPS),
    *(word for words in BITMAPS.values() for word in words),
]


def find_candidate_pairs(
    forms: DataFrame, threshold: float, nearby_km: float
) -> DataFrame:
    """Return candidate pairs with ``form > other``, including all whose best two signals sum to at least ``threshold``.

    ``forms`` must have a unique ``form`` id, the trigram sets ``name`` and ``address``, and a ``point``. Proximity
    decays from 1 to 0 at ``nearby_km``. ``threshold`` must be greater than 1.
    """
    key_estimate = F.sum(
        _prefix_size("name", threshold - 1).cast("long")
        * _prefix_size("address", threshold - 1)
        / 2
    )
    ranked, (num_keys,) = materialize_with_metrics(_rank_trigrams(forms), key_estimate)
    tasks = estimate_shuffle_partitions(
        forms.sparkSession, num_keys or 0, KEYS_PER_TASK
    )
    return (
        _block_by_name_and_address(ranked, threshold, tasks)
        .union(_block_by_text_and_location(ranked, threshold, nearby_km))
        .distinct()
    )


def _rank_trigrams(forms: DataFrame) -> DataFrame:
    """Encode each form's name and address trigrams as integer tokens, rarest first, and add set sizes and bitmaps."""
    grams = forms.select(
        "form", F.posexplode(F.array(*BITMAPS)).alias("field", "grams")
    )
    grams = grams.withColumn("gram", F.explode("grams")).select(
        "form", "field", F.hash("field", "gram").alias("hash")
    )
    top_grams = (
        grams.groupBy("hash")
        .count()
        .orderBy(F.desc("count"), "hash")
        .limit(RANKED_TRIGRAMS)
    )
    token = F.shiftleft(F.coalesce("count", F.lit(0)), 32) + F.col("hash")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("hash").bitwiseAND(63)
    )
    agg_exprs = []
    for field_index, (text, words) in enumerate(BITMAPS.items()):
        in_field, word_index = F.col("field") == field_index, F.pmod(
            F.shiftright("hash", 6), F.lit(len(words))
        )
        agg_exprs += [
            F.sort_array(F.collect_list(F.when(in_field, token))).alias(text),
            F.count_if(in_field).alias(f"{text}_size"),
        ]
        agg_exprs += [
            F.bit_or(F.when(in_field & (word_index == i), bit_mask).otherwise(0)).alias(
                word
            )
            for i, word in enumerate(words)
        ]
    ranked = (
        grams.join(F.broadcast(top_grams), "hash", "left")
        .groupBy("form")
        .agg(*agg_exprs)
    )
    return ranked.join(forms.select("form", "point").hint("merge"), "form")


def _block_by_name_and_address(
    ranked: DataFrame, threshold: float, tasks: int
) -> DataFrame:
    """Generate candidate pairs by blocking on a name trigram combined with an address trigram.

    Similarity is bounded by the fraction of trigrams remaining from the first shared one onward. The later that
    trigram occurs in the name, the earlier it must occur in the address.
    """
    name_tokens = ranked.select(
        "*", F.posexplode(_prefix("name", threshold - 1)).alias("skipped", "name_token")
    )
    min_address_similarity = threshold - 1 + F.try_divide("skipped", "name_size")
    keyed = name_tokens.withColumn(
        "address_token", F.explode(_prefix("address", min_address_similarity))
    )
    keyed = keyed.select(
        *_SUMMARY, F.xxhash64("name_token", "address_token").alias("key")
    ).repartition(tasks, "key")
    return _join_on_blocking_key(
        keyed,
        keyed,
        _similarity_bound("name") + _similarity_bound("address") >= threshold,
    )


def _block_by_text_and_location(
    ranked: DataFrame, threshold: float, nearby_km: float
) -> DataFrame:
    """Block on grid cell, probing every cell close enough for an exact text match to reach ``threshold``."""
    radius_km = (2 - threshold) * nearby_km
    cell_size_km = 2 * nearby_km
    corners = (
        struct_with(
            **{
                axis: F.col("point")[axis] + offset
                for axis, offset in zip(AXES, offsets)
            }
        )
        for offsets in product((-radius_km, radius_km), repeat=len(AXES))
    )
    nearby_cells = F.array_distinct(
        F.array(*(F.xxhash64(grid_cell(corner, cell_size_km)) for corner in corners))
    )
    geolocated = ranked.filter("point IS NOT NULL")
    probes = geolocated.withColumn("cell", F.explode(nearby_cells))
    indexed = geolocated.withColumn(
        "cell", F.xxhash64(grid_cell(F.col("point"), cell_size_km))
    )
    dense_cells = indexed.groupBy("cell").count().filter(F.col("count") > CROWDED_CELL)

    def add_blocking_keys(df: DataFrame) -> DataFrame:
        rare_tokens = F.concat(
            *(_prefix(text, threshold - 1) for text in BITMAPS)
        ).alias("rare")
        df = skew_aware_join(
            df.select(*_SUMMARY, "point", "cell", rare_tokens),
            dense_cells,
            ["cell"],
            "left",
        )
        token = F.explode(
            F.when(F.isnotnull("count"), F.col("rare")).otherwise(F.array("cell"))
        )
        return df.withColumn("token", token).select(
            *_SUMMARY, "point", F.xxhash64("cell", "token").alias("key")
        )

    proximity = 1 - chord_distance(F.col("a.point"), F.col("b.point")) / nearby_km
    max_text_similarity = F.greatest(*map(_similarity_bound, BITMAPS))
    return _join_on_blocking_key(
        add_blocking_keys(probes),
        add_blocking_keys(indexed),
        proximity + max_text_similarity >= threshold,
    )


def _join_on_blocking_key(
    left: DataFrame, right: DataFrame, condition: Column
) -> DataFrame:
    """Join ``left`` (``a``) to ``right`` (``b``) on the blocking key, where ``a.form > b.form`` and ``condition`` holds."""
    pairs = (
        left.alias("a")
        .join(right.alias("b").hint("merge"), "key")
        .filter("a.form > b.form")
        .filter(condition)
    )
    return pairs.select("a.form", F.col("b.form").alias("other"))


def _prefix(text: str, min_similarity: Column | float) -> Column:
    """Return the rarest trigrams for prefix filtering: any text reaching ``min_similarity`` must share one of them."""
    return F.slice(text, 1, _prefix_size(text, min_similarity))


def _prefix_size(text: str, min_similarity: Column | float) -> Column:
    return F.greatest(
        F.floor((1 - min_similarity) * F.col(f"{text}_size")) + 1, F.lit(0)
    ).cast("int")


def _similarity_bound(text: str) -> Column:
    """Return a Jaccard upper bound for ``a`` and ``b``: each differing bit implies a trigram unique to one side."""
    hamming_distance = reduce(
        add,
        (
            F.bit_count(F.col(f"a.{word}").bitwiseXOR(F.col(f"b.{word}")))
            for word in BITMAPS[text]
        ),
    )
    total_size = F.col(f"a.{text}_size") + F.col(f"b.{text}_size")
    return (total_size - hamming_distance) / F.greatest(
        total_size + hamming_distance, F.lit(1)
    )
