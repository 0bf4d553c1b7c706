"""Count item co-occurrences using bitmaps that pack 64 baskets into each word.

``basket_items`` has one row per distinct ``basket`` and ``item``. It is read several times, so pass a
materialized DataFrame. A basket's items are never collected into a single row.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuelake.operators.joins import skew_aware_join, union_all
from venuelake.sources.workspace import materialize, materialize_with_count

WORD_BITS = 64

# Baskets are assigned bit positions within hash buckets of about this size.
BASKETS_PER_GROUP = 4096

# Baskets with more rare items than this are split into tiles to spread pair generation across tasks.
TILE_ITEMS = 256


def build_bitmaps(
    basket_items: DataFrame, items: DataFrame, num_baskets: int
) -> DataFrame:
    """Return the ``bits`` of each bitmap ``word`` for each of ``items``, with one bit set per basket containing it."""
    filtered = skew_aware_join(
        basket_items, items.select("item"), ["item"], "left_semi"
    )
    num_groups = math.ceil(num_baskets / BASKETS_PER_GROUP) or 1
    grouped = filtered.withColumn(
        "group", F.pmod(F.xxhash64("basket"), F.lit(num_groups))
    )
    indexed = grouped.withColumn(
        "seat", F.dense_rank().over(Window.partitionBy("group").orderBy("basket")) - 1
    )
    word = F.floor(F.col("seat") / WORD_BITS) * num_groups + F.col("group")
    bit = F.expr(f"shiftleft(1L, seat % {WORD_BITS})")
    return (
        indexed.groupBy("group", word.alias("word"), "item")
        .agg(F.bit_or(bit).alias("bits"))
        .drop("group")
    )


def count_common_pairs(bitmaps: DataFrame) -> DataFrame:
    """Count the ``baskets`` containing each pair ``item_a`` < ``item_b``, given the output of ``build_bitmaps``."""
    pairs = _extend_itemsets(materialize(bitmaps).withColumn("prefix", F.array()))
    return _count_support(pairs).select(
        F.col("prefix")[0].alias("item_a"), F.col("item").alias("item_b"), "baskets"
    )


def count_pairs(
    basket_items: DataFrame, num_baskets: int, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return every co-occurring pair ``item_a`` < ``item_b`` with the number of ``baskets`` containing it.

    Common items, which average at least one basket per bitmap word, would generate many duplicate pairs, so
    their pairs are counted with bitmaps. Only pairs involving a rare item are enumerated per basket.
    """
    support = basket_items.groupBy("item").agg(
        (F.count("*") * WORD_BITS < num_baskets).alias("rare")
    )
    common_pairs = count_common_pairs(
        build_bitmaps(basket_items, support.filter(~F.col("rare")), num_baskets)
    )
    return common_pairs.unionByName(
        _count_rare_pairs(skew_aware_join(basket_items, support, ["item"]), tile_items)
    )


def _count_rare_pairs(flagged_items: DataFrame, tile_items: int) -> DataFrame:
    """Count pairs involving a ``rare`` item by joining each tile of a basket's rare items to its other items."""
    tile_counts = (
        flagged_items.filter("rare")
        .groupBy("basket")
        .agg(F.ceil(F.count("*") / tile_items).alias("tiles"))
    )
    tiled = skew_aware_join(flagged_items, tile_counts, ["basket"])
    rare_items = tiled.filter("rare").select(
        "basket",
        F.pmod(F.xxhash64("item"), "tiles").alias("tile"),
        F.col("item").alias("rare_item"),
    )
    replicated = tiled.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    pairs = rare_items.join(replicated.hint("merge"), ["basket", "tile"])
    pairs = pairs.filter(~F.col("rare") | (F.col("rare_item") < F.col("item")))
    pair_keys = F.least("rare_item", "item").alias("item_a"), F.greatest(
        "rare_item", "item"
    ).alias("item_b")
    return pairs.groupBy(*pair_keys).agg(F.count("*").alias("baskets"))


def find_frequent_itemsets(
    basket_items: DataFrame, num_baskets: int, min_baskets: int, max_size: int
) -> DataFrame:
    """Return all itemsets of size 2 to ``max_size`` that occur in at least ``min_baskets`` baskets.

    Each row has the sorted ``items`` and their support count in ``baskets``.

    Uses Eclat (Zaki, 2000) with one pass per itemset size: two frequent itemsets that differ only in their last
    item form a candidate whose bitmap is the AND of theirs. Unlike MLlib's FP-growth it stops at ``max_size``,
    so many baskets sharing forty items do not trigger a search of 2^40 itemsets.
    """
    is_frequent = F.col("baskets") >= min_baskets
    items = (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(is_frequent)
    )
    bitmaps = build_bitmaps(basket_items, items, num_baskets).withColumn(
        "prefix", F.array()
    )
    results = []
    for _ in range(max_size - 1):
        candidates = _extend_itemsets(materialize(bitmaps))
        frequent, num_frequent = materialize_with_count(
            _count_support(candidates).filter(is_frequent)
        )
        results.append(
            frequent.select(
                F.array_append("prefix", F.col("item")).alias("items"), "baskets"
            )
        )
        if num_frequent < 2:
            break
        bitmaps = skew_aware_join(candidates, frequent, ["prefix", "item"], "left_semi")
    return union_all(results)


def _extend_itemsets(bitmaps: DataFrame) -> DataFrame:
    """Merge pairs of itemsets (a ``prefix`` plus a last ``item``) with the same prefix and overlapping bitmaps."""
    right = bitmaps.select(
        "prefix",
        "word",
        F.col("item").alias("later_item"),
        F.col("bits").alias("later_bits"),
    )
    joined = bitmaps.join(right.hint("merge"), ["word", "prefix"]).filter(
        F.col("item") < F.col("later_item")
    )
    return joined.select(
        F.concat("prefix", F.array("item")).alias("prefix"),
        F.col("later_item").alias("item"),
        "word",
        F.col("bits").bitwiseAND(F.col("later_bits")).alias("bits"),
    ).filter(F.col("bits") != 0)


def _count_support(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy("prefix", "item").agg(
        F.sum(F.bit_count("bits")).alias("baskets")
    )
