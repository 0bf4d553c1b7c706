"""Vectorized computation of 64-bit word shingle hashes for a batch of texts."""

import numpy as np
import pyarrow as pa

from venuelake.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)

SHINGLE_WORDS = 5

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def shingle_sets(
    texts: pa.Array, width: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, as values and offsets.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A shingle is ``width`` consecutive words.
    A text with fewer words produces a single shingle of all its words, and a blank or null text produces none.
    """
    word_hashes, word_offsets = _word_hashes(*get_bytes_and_offsets(texts))
    n_words = np.diff(word_offsets)
    counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    # Zero-pad each text to complete a short shingle and to stop shingles from crossing text boundaries.
    starts = word_offsets[:-1] + width * np.arange(len(n_words))
    padded = np.zeros(len(word_hashes) + width * (len(n_words) + 1), np.uint64)
    padded[concat_ranges(starts, n_words)] = word_hashes
    weights = splitmix64(np.arange(width, dtype=np.uint64)) | np.uint64(1)
    combined = sum(weight * padded[i : i - width] for i, weight in enumerate(weights))
    return _sorted_sets(
        splitmix64(combined[concat_ranges(starts, counts)]).view(np.int64),
        lengths_to_offsets(counts),
    )


def _word_hashes(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word in eight-byte chunks."""
    # Insert a space before each text as a separator, and eight at the end to keep eight-byte reads in bounds.
    data = np.insert(data, np.append(offsets, [offsets[-1]] * 7), ord(" "))
    data += (data - np.uint8(ord("A")) < 26) * np.uint8(ord("a") - ord("A"))
    is_whitespace = (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = splitmix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_words = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_extra)
    chunk_offsets = 8 * concat_ranges(np.ones_like(n_extra), n_extra)
    tail_hashes = splitmix64(
        chunks[starts[word_idx] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - chunk_offsets, 8)]
    )
    np.add.at(hashes, word_idx, splitmix64(tail_hashes + chunk_offsets.view(np.uint64)))
    return splitmix64(hashes + lengths.view(np.uint64)), np.searchsorted(
        starts, offsets + np.arange(len(offsets))
    )


def _sorted_sets(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for row in np.split(values, offsets[1:-1]):
        row.sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, offsets)
