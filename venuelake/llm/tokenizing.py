"""Batched byte-level BPE tokenization: pre-tokenize texts into words, then apply merges once per distinct word."""

import json
import os
import re
from codecs import charmap_decode
from collections.abc import Callable, Sequence
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Regex, Tokenizer, normalizers

from venuelake.llm.arrays import get_bytes_and_offsets, pack, concat_ranges, unpack
from venuelake.llm.word_memo import WordCache

TOKEN_ID_DTYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Suffixes that the byte-level pre-tokenizer splits off, with their leading apostrophe, as separate words.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
OTHER, LETTER, NUMBER, BLANK = range(4)

# Vocabulary files map printable Latin-1 bytes to themselves, and all other bytes to code points starting at 256.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
BYTE_SYMBOLS = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


class ByteLevelTokenizer:
    """A batch tokenizer that produces the same ids as the tokenizers library and uses its BPE model for merges.

    Special token strings in the input are encoded as those tokens. Ids are little-endian unsigned 32-bit integers.
    """

    def __init__(self, definition: str) -> None:
        self.definition = definition
        config = json.loads(definition)
        self.special_ids = _special_ids(config)
        self.greatest_id = max(
            [*config["model"]["vocab"].values(), *self.special_ids.values()]
        )
        self._classes = _character_classes()

    @classmethod
    def load(cls, path: str | None = None) -> "ByteLevelTokenizer":
        """Load a ``tokenizer.json`` file, defaulting to the 50k vocabulary in ``$TOKENIZER_DIR``."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
            ).read_text("utf-8")
        )

    @classmethod
    def broadcast(cls, spark: SparkSession, path: str | None = None) -> Broadcast:
        """Load and broadcast the tokenizer. Each worker builds its lookup tables once and reuses them across tasks."""
        return spark.sparkContext.broadcast(cls.load(path))

    @cached_property
    def merge_word(self) -> Callable[[bytes], Sequence[int]]:
        """A function that applies BPE merges to one word and returns its token ids."""
        tokenize = Tokenizer.from_str(self.definition).model.tokenize
        return lambda word: [
            token.id
            for token in tokenize(charmap_decode(word, "strict", BYTE_SYMBOLS)[0])
        ]

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token ids, plus ``end_id`` if given, as values and offsets. Null is treated as empty."""
        data, offsets = get_bytes_and_offsets(texts)
        special_spans = self._find_specials(data, offsets)
        is_boundary = find_word_boundaries(
            data, np.append(offsets, special_spans[:, :2]), self._classes
        )
        is_boundary[
            concat_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        word_offsets = np.flatnonzero(is_boundary)

        words = pack(data, word_offsets).dictionary_encode()
        encoded_words = self._memo.ids_of(words.dictionary).cast(pa.large_binary())
        ids, id_offsets = unpack(encoded_words.take(words.indices), TOKEN_ID_DTYPE)
        id_offsets = id_offsets[np.searchsorted(word_offsets, offsets)]
        if end_id is None:
            return ids, id_offsets
        return np.insert(ids, id_offsets[1:], end_id), id_offsets + np.arange(
            len(id_offsets)
        )

    def _find_specials(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start and end byte offsets of each special token, using leftmost-longest matching."""
        tokens = sorted(self.special_ids, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, tokens)))
        content = data.tobytes()
        row_spans = (
            zip(offsets[:-1], offsets[1:])
            if any(token in content for token in tokens)
            else ()
        )
        spans = [
            match.span()
            for start, end in row_spans
            for match in pattern.finditer(content, int(start), int(end))
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    @cached_property
    def _memo(self) -> WordCache:
        special_ids = self.special_ids
        merge_word = self.merge_word
        return WordCache(
            lambda word: (
                [special_ids[word]] if word in special_ids else merge_word(word)
            )
        )


def find_word_boundaries(
    data: np.ndarray, split_offsets: np.ndarray, char_classes: np.ndarray
) -> np.ndarray:
    """Return a mask of the byte-level pre-tokenizer's word boundaries over all UTF-8 byte offsets, including the end.

    A word is a run of letters, numbers or other symbols, with an optional leading space; a run of whitespace,
    excluding its last character if a word follows; or a contraction. No word crosses any of the ``split_offsets``.
    """
    byte_classes, widths = _byte_classes(data, char_classes)
    is_forced = np.zeros(len(data) + 3, bool)
    is_forced[split_offsets] = True
    is_boundary = is_forced[: len(data) + 1].copy()
    is_boundary[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    is_whitespace = byte_classes == BLANK
    whitespace_ends = (
        np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_forced[1 : len(data)]
        )
        + 1
    )
    is_boundary[whitespace_ends] = data[whitespace_ends - 1] != ord(" ")
    is_boundary[whitespace_ends - widths[whitespace_ends - 1]] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_forced[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
    return is_boundary


def _byte_classes(
    data: np.ndarray, char_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each byte, the class and UTF-8 byte width of the character it belongs to."""
    byte_classes = np.frombuffer(
        bytearray(data).translate(char_classes[:256].tobytes()), np.uint8
    )
    widths = np.ones(len(data), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    width = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    byte_classes[non_ascii], widths[non_ascii] = np.repeat(
        char_classes[code_points], width
    ), np.repeat(width, width)
    return byte_classes, widths


@cache
def _character_classes() -> np.ndarray:
    """Classify every code point using the tokenizers library, whose Unicode version may differ from Python's."""
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    char_classes = np.full(0x110000, OTHER, np.uint8)
    for char_class, negated_pattern in (
        (LETTER, r"\P{L}+"),
        (NUMBER, r"\P{N}+"),
        (BLANK, r"\S+"),
    ):
        class_chars = normalizers.Replace(Regex(negated_pattern), "").normalize_str(
            all_chars
        )
        char_classes[np.frombuffer(class_chars.encode("utf-32-le"), "<u4")] = char_class
    return char_classes


def _special_ids(config: dict) -> dict[bytes, int]:
    """Validate that the tokenizer is a plain byte-level BPE and return a mapping of its added tokens to their ids."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported = (
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    )
    if (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex")) != (
        "BPE",
        "ByteLevel",
        True,
    ) or any(unsupported):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    return {token["content"].encode(): token["id"] for token in added_tokens}
