"""A memory-bounded cache of token ids per word, with vectorized batch lookups."""

from array import array
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from venuelake.llm.arrays import get_bytes_and_offsets, pack, concat_ranges, splitmix64

MEMO_BYTES = 64 << 20

_PLACE_WEIGHTS = splitmix64(np.arange(64, dtype=np.uint64))


class WordCache:
    """Cache words and their token ids in two Arrow arrays, indexed by sorted hashes and verified by byte comparison.

    Only cache misses are converted to Python objects. The cache is cleared when it exceeds ``max_bytes``.
    """

    def __init__(
        self, merge_word: Callable[[bytes], Sequence[int]], max_bytes: int = MEMO_BYTES
    ) -> None:
        self._merge_word = merge_word
        self._max_bytes = max_bytes
        self._forget()

    @property
    def nbytes(self) -> int:
        """The number of bytes the cache retains between lookups."""
        return sum(
            part.nbytes for part in (self._words, self._ids, self._hashes, self._rows)
        )

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, packed as uint32 values. The words must be distinct and non-empty."""
        hashes = _hashes(words)
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        rows = np.empty(len(words), np.int32)
        rows[order] = self._rows[positions]
        is_miss = pc.not_equal(self._words.take(rows), words).to_numpy(
            zero_copy_only=False
        )[order]

        miss_idx = order[is_miss]
        rows[miss_idx] = len(self._words) + np.arange(len(miss_idx))
        self._learn(words.take(miss_idx))
        self._hashes = np.insert(self._hashes, positions[is_miss], hashes[miss_idx])
        self._rows = np.insert(self._rows, positions[is_miss], rows[miss_idx])
        token_ids = self._ids.take(rows)
        if self.nbytes > self._max_bytes:
            self._forget()
        return token_ids

    def _learn(self, words: pa.Array) -> None:
        token_ids, offsets = array("I"), [0]
        for word_token_ids in map(
            self._merge_word, words.to_numpy(zero_copy_only=False)
        ):
            token_ids.extend(word_token_ids)
            offsets.append(len(token_ids))
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays(
            [self._ids, pack(np.array(token_ids, "<u4"), offsets)]
        )

    def _forget(self) -> None:
        """Reset the cache to one sentinel, the empty word with the maximum hash, which keeps lookups in bounds."""
        self._words = self._ids = pa.array([b""])
        self._hashes, self._rows = np.array([np.iinfo(np.uint64).max]), np.zeros(
            1, np.int32
        )


def _hashes(words: pa.Array) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(words)
    positions = concat_ranges(np.zeros(len(words), np.int64), np.diff(offsets))
    return np.add.reduceat(
        _PLACE_WEIGHTS[positions & len(_PLACE_WEIGHTS) - 1] * data, offsets[:-1]
    )
