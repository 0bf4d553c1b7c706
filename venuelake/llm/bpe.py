"""Exact linear-time BPE encoding using backtracking, and decoding using an offset table.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its own
bytes (Berglund and van der Merwe 2023). The encoder therefore does not need to replay merges: it picks the longest
token that is compatible with the previous one and backtracks at a dead end.

Token IDs are stored as one binary value per document, in little-endian uint32: ``np.frombuffer(ids, "<u4")``. All
three operators process whole texts row by row without a shuffle. Each input row produces one output row, even if its
``doc_id`` is null or duplicated. Null ``text`` or ``ids`` values are treated as empty, and other columns are ignored.
"""

import json
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from venuelake.llm.arrays import lengths_to_offsets, pack, concat_ranges, unpack
from venuelake.llm.tasks import map_slices
from venuelake.llm.tokenizing import BYTE_SYMBOLS, TOKEN_ID_DTYPE, ByteLevelTokenizer

PAIR_CACHE_SIZE = 1 << 18


def encode(docs_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and ``ids``."""
    tokenizer = BacktrackingTokenizer.broadcast(docs_df.sparkSession, tokenizer_path)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "ids": pack(*tokenizer.value.encode(batch["text"])),
        }

    return map_slices(
        _select_with_doc_id(docs_df, "text"),
        "text",
        encode_batch,
        "doc_id long, ids binary",
    )


def decode(encoded_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode ``ids``, returning ``doc_id`` and ``text``. Unknown IDs are skipped; invalid UTF-8 becomes U+FFFD."""
    tokenizer = BacktrackingTokenizer.broadcast(encoded_df.sparkSession, tokenizer_path)

    def decode_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "text": tokenizer.value.decode(*unpack(batch["ids"], TOKEN_ID_DTYPE)),
        }

    return map_slices(
        _select_with_doc_id(encoded_df, "ids"),
        "ids",
        decode_batch,
        "doc_id long, text string",
    )


def encode_and_decode(
    docs_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the ``decoded`` text in one pass, to verify that the round trip is lossless."""
    tokenizer = BacktrackingTokenizer.broadcast(docs_df.sparkSession, tokenizer_path)

    def round_trip_batch(batch: pa.RecordBatch) -> dict:
        encoded = tokenizer.value.encode(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "ids": pack(*encoded),
            "decoded": tokenizer.value.decode(*encoded),
        }

    return map_slices(
        _select_with_doc_id(docs_df, "text"),
        "text",
        round_trip_batch,
        "doc_id long, ids binary, decoded string",
    )


def _select_with_doc_id(df: DataFrame, column: str) -> DataFrame:
    return df.select(df["doc_id"].cast("long"), column)


class BacktrackingTokenizer(ByteLevelTokenizer):
    """A byte-level tokenizer with its own implementation of BPE merging and decoding."""

    @cached_property
    def _tables(self) -> "_MergeTables":
        return _MergeTables(json.loads(self.definition)["model"], self.special_ids)

    def merge_word(self, word: bytes) -> list[int]:
        """Encode one word as token IDs. Dead-end positions are never retried, which keeps the runtime linear."""
        tables, n_bytes = self._tables, len(word)
        lengths = tables.lengths
        longest_prefix = tables.shorter
        is_compatible = tables.compatible
        longest_match = [-1] * (n_bytes + 1)
        for last_index, token in tables.automaton.iter(word.decode("latin-1")):
            longest_match[last_index + 1 - lengths[token]] = token

        ids = []
        dead_ends = set()
        position = 0
        token = longest_match[0]
        while position < n_bytes:
            if token < 0:
                dead_ends.add(position)
                token = ids.pop()
                position -= lengths[token]
            end = position + lengths[token]
            if end in dead_ends or (ids and not is_compatible(ids[-1], token)):
                token = longest_prefix[token]
            else:
                ids.append(token)
                position, token = end, longest_match[end]
        return ids

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row of token IDs to text."""
        vocab_bytes = self._tables.spelling
        vocab_offsets = self._tables.spelling_offsets
        ids = np.minimum(ids, len(vocab_offsets) - 2)
        lengths = np.diff(vocab_offsets)[ids]
        row_bytes = pack(
            vocab_bytes[concat_ranges(vocab_offsets[ids], lengths)],
            lengths_to_offsets(lengths)[offsets],
        )
        return pa.array(
            [text.decode(errors="replace") for text in row_bytes.to_pylist()],
            pa.string(),
        )


class _MergeTables:
    """Lookup tables for the tokenizer, indexed by token ID."""

    def __init__(self, model: dict, special_ids: dict[bytes, int]) -> None:
        vocab = model["vocab"]
        symbol_to_byte = {ord(symbol): byte for byte, symbol in enumerate(BYTE_SYMBOLS)}
        id_to_text = {
            token: symbols.translate(symbol_to_byte) for symbols, token in vocab.items()
        }
        id_to_text |= {
            token: text.decode("latin-1") for text, token in special_ids.items()
        }
        # The last entry is an empty placeholder for all unknown IDs.
        texts = [id_to_text.get(token, "") for token in range(max(id_to_text) + 2)]
        self.lengths = list(map(len, texts))
        self.spelling = np.frombuffer("".join(texts).encode("latin-1"), np.uint8)
        self.spelling_offsets = lengths_to_offsets(np.array(self.lengths))

        self._merge_ranks: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int]] = {}
        self._made_at = {vocab[symbol]: -1 for symbol in BYTE_SYMBOLS}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._add_merge(rank, vocab[left], vocab[right], vocab[left + right])

        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token in self._made_at:
            self.automaton.add_word(texts[token], token)
        self.automaton.make_automaton()
        self.shorter = [self._longest_proper_prefix(text) for text in texts]
        # A full compatibility table would have billions of entries, so pairs are computed lazily and cached.
        self.compatible = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)

    def _add_merge(self, rank: int, left: int, right: int, token: int) -> None:
        """Record a merge rule. Skip its token if encoding the token's own bytes cannot produce it: it is unreachable."""
        if (
            left in self._made_at
            and right in self._made_at
            and self._stay_apart(left, right)
        ):
            self._parts[token], self._made_at[token] = (left, right), rank
        self._merge_ranks[left, right] = rank

    def _longest_proper_prefix(self, text: str) -> int:
        prefix_tokens = (
            self.automaton.get(text[:end], -1) for end in range(len(text) - 1, 0, -1)
        )
        return next((token for token in prefix_tokens if token >= 0), -1)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge across two adjacent tokens takes priority, by undoing their merges latest first."""
        token_ranks = self._made_at
        next_rank = float("inf")
        while self._merge_ranks.get((left, right), next_rank) >= next_rank:
            if token_ranks[left] > token_ranks[right]:
                next_rank = token_ranks[left]
                left = self._parts[left][1]
            elif token_ranks[right] >= 0:
                # Rank ties go to the leftmost merge, which here is the one across the token boundary.
                next_rank = token_ranks[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False
