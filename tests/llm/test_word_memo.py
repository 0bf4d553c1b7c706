"""Tests that the word cache avoids repeated merges, bounds its memory use and preserves token IDs."""

import numpy as np
import pyarrow as pa

from tests.llm.corpus import ids_to_bytes
from venuelake.llm import word_memo
from venuelake.llm.word_memo import WordCache


def assert_lookup_matches(cache: WordCache, words: list[bytes]) -> None:
    assert cache.ids_of(pa.array(words, pa.binary())).to_pylist() == [
        ids_to_bytes(list(word)) for word in words
    ]


def test_each_word_is_tokenized_once():
    tokenized_words = []
    cache = WordCache(lambda word: tokenized_words.append(word) or list(word))
    for words in (
        [b"ab", b"ba", b"\0"],
        [],
        [b"ba", b"c" * 500, b"ab"],
        [b"c" * 500, b"\0"],
    ):
        assert_lookup_matches(cache, words)
    assert sorted(tokenized_words) == [b"\0", b"ab", b"ba", b"c" * 500]


def test_hash_collisions_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(
        word_memo, "_hashes", lambda words: np.zeros(len(words), np.uint64)
    )
    cache = WordCache(list)
    for words in ([b"a", b"b"], [b"b", b"c", b"a"], [b"c"]):
        assert_lookup_matches(cache, words)


def test_cache_resets_when_full():
    cache = WordCache(list, max_bytes=2000)
    for start in range(0, 1000, 10):
        assert_lookup_matches(
            cache, [b"%d" % number for number in range(start, start + 20)]
        )
        assert cache.nbytes <= 2000
