"""Tests for shingle sets and their bottom-k sketches."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    ODD_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    shingles,
)
from tests.support import create_df, collect_sorted_rows
from venuelake.llm.fingerprints import (
    estimate_containment,
    estimate_distinct_shingles,
    fingerprint,
    merge,
    merge_per_key,
    estimate_jaccard,
)
from venuelake.llm.shingles import shingle_sets

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "É",
    "é",
    " ",
    "\n",
    "\x0b",
    "\x00",
    "\xa0",
    "abcdefgh",
    "abcdefghi",
]


@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts):
    hashes, offsets = shingle_sets(pa.array(texts, pa.string()), width=2)
    actual = [set(part) for part in np.split(hashes, offsets[1:-1])]
    expected = [shingles(text, 2) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def estimate_similarities(spark, pairs: list[tuple]) -> list[tuple]:
    pairs_df = create_df(
        spark,
        [(pair_id, *pair) for pair_id, pair in enumerate(pairs)],
        "number int, a string, b string",
    )
    sketches = pairs_df.select(
        "number", fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    estimates = sketches.select(
        "number",
        estimate_jaccard("a", "b"),
        estimate_containment("a", "b"),
        estimate_distinct_shingles("a"),
    )
    return [row[1:] for row in collect_sorted_rows(estimates)]


def test_estimates_are_exact_for_small_sets(spark):
    pairs = [
        ("a b c d e f", "A B C D E"),
        ("a b", "a b c"),
        (None, ""),
        ("", "a"),
        ("a", None),
    ]
    assert estimate_similarities(spark, pairs) == [
        (0.5, 0.5, 2),
        (0, 0, 1),
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
    ]


def test_estimates_are_within_tolerance_for_long_texts(spark):
    rng = random.Random(1)
    texts = [random_text(rng, size) for size in (300, 2000, 5000, 100_000)]
    pairs = [
        (text, apply_random_edits(rng, text, len(text) // chars_per_edit))
        for text in texts
        for chars_per_edit in (60, 300)
    ]
    pairs += [(text[: len(text) // 3], text) for text in texts]
    for (a, b), (jaccard, containment, distinct_count) in zip(
        pairs, estimate_similarities(spark, pairs)
    ):
        a, b = shingles(a), shingles(b)
        assert jaccard == pytest.approx(len(a & b) / len(a | b), abs=0.13)
        assert containment == pytest.approx(len(a & b) / len(a), abs=0.13)
        assert distinct_count == pytest.approx(len(a), rel=0.27)


def test_merging_overlapping_parts_matches_full_text_fingerprint(spark):
    words = random_text(random.Random(2), 3000).split()
    full_text_and_parts = tuple(map(" ".join, (words, words[:1004], words[1000:])))
    texts = create_df(spark, [full_text_and_parts], "whole string, a string, b string")
    [(full_sketch, merged_sketch)] = collect_sorted_rows(
        texts.select(fingerprint("whole"), merge(fingerprint("a"), fingerprint("b")))
    )
    assert merged_sketch == full_sketch and len(full_sketch) == 128

    parts = [
        (None, " ".join(words[start : start + 104])) for start in range(0, 3000, 100)
    ] + [("blank", None)]
    parts = create_df(spark, parts, "hash string, text string").withColumn(
        "fingerprint", fingerprint("text")
    )
    assert collect_sorted_rows(merge_per_key(parts, ["hash"])) == [
        (None, full_sketch),
        ("blank", []),
    ]


def test_edge_case_fingerprints_are_independent_of_other_rows(spark):
    sketches = [
        row[1]
        for row in collect_sorted_rows(
            documents(spark, ODD_TEXTS * 2).select("doc_id", fingerprint("text"))
        )
    ]
    assert sketches[: len(ODD_TEXTS)] == sketches[len(ODD_TEXTS) :]
    assert list(map(len, sketches)) == [len(shingles(text)) for text in ODD_TEXTS * 2]
    assert collect_sorted_rows(documents(spark, []).select(fingerprint("text"))) == []
