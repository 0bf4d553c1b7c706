"""Tests that both BPE tokenizers, and decoding, match the Hugging Face ``tokenizers`` library."""

import json
import os
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import ODD_TEXTS, ids_to_bytes, documents, token_ids, tokenizer
from tests.support import create_df, sort_rows, collect_sorted_rows, read_parquet_rows
from venuelake.llm import bpe
from venuelake.llm.queries import encoded_documents
from venuelake.llm.tokenizing import BYTE_SYMBOLS, ByteLevelTokenizer

TEXT_FRAGMENTS = [
    *"'stdmSé1!=. \n\t\x00\x1c\x85\xa0\u3000\u0558漢😀",
    "re",
    "ve",
    "ll",
    "  ",
    "aaa",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=14
).map("".join)


@pytest.fixture(scope="module", params=[ByteLevelTokenizer, bpe.BacktrackingTokenizer])
def codec(request):
    return request.param.load()


def encode_texts(codec, texts: list) -> list[list[int]]:
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_token_ids_match_reference_for_arbitrary_text(codec, texts):
    assert encode_texts(codec, texts) == list(map(token_ids, texts))


@pytest.mark.parametrize("unit", ["a", "ab", "=", " ", "0", "\n", "ing", "é"])
def test_encodes_very_long_words(codec, unit):
    assert encode_texts(codec, [unit * 50_001]) == [token_ids(unit * 50_001)]


def test_backtracking_follows_merge_order_over_longest_match():
    merges = [
        ("b", "c"),
        ("a", "b"),
        ("ab", "c"),
        ("a", "a"),
        ("aa", "b"),
        ("c", "a"),
        ("aa", "aa"),
        ("bc", "a"),
    ]
    vocabulary = {
        token: token_id
        for token_id, token in enumerate([*BYTE_SYMBOLS, *map("".join, merges)])
    }
    model = {"type": "BPE", "vocab": vocabulary, "merges": merges}
    tokenizer_json = json.dumps(
        json.loads(tokenizer().to_str()) | {"added_tokens": [], "model": model}
    )
    words = [
        "".join(letters)
        for size in range(1, 8)
        for letters in product("abc", repeat=size)
    ]
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_str(tokenizer_json).encode_batch(words)
    ]
    assert encode_texts(bpe.BacktrackingTokenizer(tokenizer_json), words) == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelTokenizer.load(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_edge_case_rows_round_trip(spark):
    doc_ids = [None, 1, 1, *range(3, len(ODD_TEXTS))]
    encoded = bpe.encode(documents(spark, ODD_TEXTS, doc_ids))
    assert collect_sorted_rows(encoded) == sort_rows(
        zip(doc_ids, (ids_to_bytes(token_ids(text)) for text in ODD_TEXTS))
    )
    assert collect_sorted_rows(bpe.decode(encoded)) == sort_rows(
        zip(doc_ids, (text or "" for text in ODD_TEXTS))
    )
    assert collect_sorted_rows(bpe.encode_and_decode(documents(spark, []))) == []


def test_decoding_unknown_ids_and_invalid_utf8_matches_reference(spark):
    cases = [[], token_ids("😀")[:1], [999_999, 64], token_ids("漢字")[::-1], [50256]]
    rows = [(doc_id, ids_to_bytes(ids)) for doc_id, ids in enumerate(cases)] + [
        (9, None)
    ]
    expected = [tokenizer().decode(ids, skip_special_tokens=False) for ids in cases] + [
        ""
    ]
    assert [
        text
        for _, text in collect_sorted_rows(
            bpe.decode(create_df(spark, rows, "doc_id int, ids binary"))
        )
    ] == expected


def test_report_hashes_token_ids_and_text_of_sample_documents(spark, sample_dir):
    expected = [
        (
            doc["doc_id"],
            len(ids),
            sha256(ids_to_bytes(ids)).hexdigest(),
            sha256(doc["text"].encode()).hexdigest(),
        )
        for doc in read_parquet_rows(sample_dir, "documents")
        for ids in [token_ids(doc["text"])]
    ]
    assert collect_sorted_rows(encoded_documents(spark, sample_dir)) == sort_rows(
        expected
    )
