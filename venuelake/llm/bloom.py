"""A blocked Bloom filter (Putze, Sanders and Singler 2007), built and probed with SQL functions alone."""

from dataclasses import dataclass
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelake.sources.files import generate_unique_name

WORDS_PER_BLOCK = 8
BITS_PER_KEY = 16
MAX_BLOCKS = 1 << 19


@dataclass(frozen=True)
class BloomFilter:
    """A table of 512-bit blocks. A key sets one bit in each word of one block, so a probe reads one cache line."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls,
        listed: DataFrame,
        key: Column | str,
        n_keys: int,
        max_blocks: int = MAX_BLOCKS,
    ) -> "BloomFilter":
        """A filter for about ``n_keys`` keys, which lets through about one in a thousand others.

        It never exceeds ``max_blocks``, 32 MiB by default, so it is safe to broadcast. Beyond 16 million keys it
        lets through more and more others, but never misses a listed key.
        """
        n_blocks = min(
            max(ceil(n_keys * BITS_PER_KEY / (64 * WORDS_PER_BLOCK)), 1), max_blocks
        )
        block, masks = _block_and_bits(F.col("hash"), n_blocks)
        hashes = listed.select(F.xxhash64(key).alias("hash"))
        return cls(
            hashes.groupBy(block.alias("block")).agg(
                F.array(*map(F.bit_or, masks)).alias("words")
            ),
            n_blocks,
        )

    def split(self, rows: DataFrame, key: Column | str) -> tuple[DataFrame, DataFrame]:
        """The rows whose key may be listed, and those whose key surely is not. Neither needs a shuffle."""
        hashed = generate_unique_name("hash")
        number = generate_unique_name("block")
        words = generate_unique_name("words")
        block, masks = _block_and_bits(F.col(hashed), self.n_blocks)
        blocks = F.broadcast(self.blocks.toDF(number, words))
        probed = rows.withColumn(hashed, F.xxhash64(key)).join(
            blocks, block == F.col(number), "left"
        )
        all_set = reduce(
            and_,
            (
                F.get(words, word).bitwiseAND(mask) != 0
                for word, mask in enumerate(masks)
            ),
        )
        possible = F.coalesce(all_set, F.lit(False))
        return probed.filter(possible).drop(hashed, number, words), probed.filter(
            ~possible
        ).drop(hashed, number, words)


def _block_and_bits(hashed: Column, n_blocks: int) -> tuple[Column, list[Column]]:
    """A hash's block, and its bit in each word of the block."""
    distances = (
        F.shiftright(hashed, 6 * word).bitwiseAND(63).cast("int")
        for word in range(WORDS_PER_BLOCK)
    )
    masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), distance)
        for distance in distances
    ]
    return F.pmod(F.xxhash64(hashed), F.lit(n_blocks)), masks
