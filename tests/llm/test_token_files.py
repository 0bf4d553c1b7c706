"""Tests that token files round-trip losslessly and preserve order."""

import json
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import ODD_TEXTS, ids_to_bytes, documents, random_text, token_ids
from tests.support import collect_sorted_rows, read_parquet_rows
from venuelake.llm.queries import stored_tokens
from venuelake.llm.token_files import (
    decode_ranks,
    decode_shard,
    encode_ranks,
    read_token_files,
    write_token_files,
)


def expected_layout(docs: list[tuple]) -> list[tuple]:
    expected, offset = [], 0
    for doc_id, text in sorted(docs, key=lambda doc: (doc[0], doc[1] or "")):
        ids = [*token_ids(text), 0]
        expected.append((doc_id, offset, len(ids), ids_to_bytes(ids)))
        offset += len(ids)
    return expected


def test_ranks_are_encoded_in_one_to_four_bytes():
    control, data = encode_ranks(np.array([7, 0x0102, 0x030405, 0x06070809]))
    assert (control.tolist(), data.tolist()) == (
        [0b11_10_01_00],
        [7, 2, 1, 5, 4, 3, 9, 8, 7, 6],
    )


@given(
    st.lists(
        st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 65_535, 65_536, 2**24])
    )
)
def test_rank_encoding_round_trips(ranks):
    assert (
        decode_ranks(*encode_ranks(np.array(ranks, np.uint32)), len(ranks)).tolist()
        == ranks
    )


def test_edge_case_rows_round_trip_in_order_across_shards(spark, tmp_path):
    rng = random.Random(1)
    output_dir = tmp_path / "token files"
    texts = [
        *ODD_TEXTS,
        *(random_text(rng, rng.randrange(200)) for _ in range(80)),
        "twice",
        "twice",
        "unplaced",
    ]
    doc_ids = [*rng.sample(range(-(2**62), 2**62, 2**40), len(texts) - 3), 7, 7, None]
    write_token_files(
        documents(spark, texts, doc_ids), str(output_dir), shard_tokens=1000
    )

    expected = expected_layout(list(zip(doc_ids, texts))[:-1])
    assert collect_sorted_rows(read_token_files(spark, str(output_dir))) == expected
    index = json.loads((output_dir / "_index.json").read_text())
    shards = sorted(output_dir.glob("*.tokens"))
    counts = Counter(
        np.frombuffer(b"".join(row[3] for row in expected), "<u4").tolist()
    )
    assert index["ranked_ids"] == sorted(
        counts, key=lambda token: (-counts[token], token)
    )
    assert (index["shards"], index["tokens"]) == (len(shards), counts.total()) and len(
        shards
    ) > 10
    assert (
        index["bytes"]
        == sum(shard.stat().st_size for shard in shards)
        < 2 * counts.total()
    )
    decoded_shards = [
        decode_shard(shard.read_bytes(), np.array(index["ranked_ids"], "<u4"))
        for shard in shards
    ]
    assert [
        doc_id for shard in decoded_shards for doc_id in shard["doc_id"].to_pylist()
    ] == [row[0] for row in expected]


def test_multi_block_shard_round_trips_with_out_of_vocabulary_end_id(spark, tmp_path):
    texts = [random_text(random.Random(seed), 30_000) for seed in range(3)]
    write_token_files(documents(spark, texts), str(tmp_path), end_id=70_000)
    expected = [
        (doc_id, ids_to_bytes([*token_ids(text), 70_000]))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(read_token_files(spark, str(tmp_path)), "doc_id", "ids")
        == expected
    )


def test_read_fails_on_truncated_or_missing_shard(spark, tmp_path):
    write_token_files(
        documents(spark, ["one two", "three four"]), str(tmp_path), shard_tokens=1
    )
    shard = min(tmp_path.glob("*.tokens"))
    # Simulate corruption by truncating the shard, then deleting it.
    for corrupt_shard in (
        lambda: shard.write_bytes(shard.read_bytes()[:-1]),
        shard.unlink,
    ):
        corrupt_shard()
        with pytest.raises(ValueError, match="its index lists"):
            read_token_files(spark, str(tmp_path))


def test_empty_corpus_round_trips_and_is_not_overwritten(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path))
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ["more"]), str(tmp_path))


def test_stored_tokens_matches_expected_layout_on_sample_data(spark, sample_dir):
    expected = expected_layout(
        [
            (doc["doc_id"], doc["text"])
            for doc in read_parquet_rows(sample_dir, "documents")
        ]
    )
    assert collect_sorted_rows(stored_tokens(spark, sample_dir)) == [
        (*row[:3], zlib.crc32(row[3])) for row in expected
    ]
