"""Tests for document splitting, the genetic bin-packing algorithm and end-to-end sequence packing."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpus import ODD_TEXTS, ids_to_bytes, documents, token_ids
from tests.support import create_df, sort_rows, collect_sorted_rows, read_parquet_rows
from venuelake.llm.evolution import Island
from venuelake.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from venuelake.llm.queries import packed_pieces


def expected_pieces(doc_id: int | None, text: str | None, capacity: int) -> list[tuple]:
    ids = [*token_ids(text), 0]
    boundaries = sorted({0, *range(len(ids), 0, -capacity)})
    return [
        (doc_id, piece, start, end - start, ids_to_bytes(ids[start:end]))
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
    ]


def validate_and_count_sequences(packed, capacity: int) -> int:
    """Assert that every sequence is contiguous and within ``capacity``, and return the number of sequences."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id] and offset + length <= capacity
        end_offsets[sequence_id] += length
    return len(end_offsets)


def adversarial_lengths(count: int) -> list[int]:
    """Generate lengths around a third of 2048, which best-fit decreasing packs poorly."""
    rng = random.Random(1)
    return [rng.randrange(400, 1000) for _ in range(count)]


def test_crossover_assigns_each_item_once_and_inherits_bins_from_second_parent():
    island = Island(np.array(adversarial_lengths(200)), 2048, np.random.default_rng(0))
    first_parent = island.founder(0)
    second_parent = island.founder(0.5)

    def get_bins(packing) -> set:
        return {
            frozenset(np.flatnonzero(packing == bin_id))
            for bin_id in range(packing.max() + 1)
        }

    for child in (island.cross(first_parent, second_parent) for _ in range(20)):
        assert get_bins(child) & (
            get_bins(second_parent) - get_bins(first_parent)
        ) and frozenset() not in get_bins(child)
        assert child.min() == 0 and np.bincount(child, island.lengths).max() <= 2048


def test_genetic_algorithm_beats_best_fit_and_is_independent_of_partitioning(spark):
    lengths = adversarial_lengths(600)
    pieces = create_df(
        spark,
        [(n, 0, size) for n, size in enumerate(lengths)],
        "doc_id int, piece int, length int",
    )
    packed, packed_multi_partition = (
        pack_pieces(pieces.repartition(num_partitions), lot_pieces=200)
        for num_partitions in (1, 5)
    )
    best_fit_bin_count = (
        Island(np.array(lengths), 2048, np.random.default_rng(0)).founder(0).max() + 1
    )
    assert validate_and_count_sequences(packed, 2048) <= best_fit_bin_count - 4
    assert collect_sorted_rows(packed) == collect_sorted_rows(packed_multi_partition)


def test_splits_packs_and_assembles_edge_case_rows(spark):
    texts = [*ODD_TEXTS, " a" * 63, " a" * 64, " a" * 127, "twice", "twice"]
    doc_ids = [None, *range(1, len(texts) - 2), 99, 99]
    pieces = split_into_pieces(documents(spark, texts, doc_ids), capacity=64)
    packed = pack_pieces(
        pieces.withColumns(dict.fromkeys(("rank", "row", "offset"), pieces["piece"])),
        capacity=64,
    )

    expected = sort_rows(
        piece for doc in zip(doc_ids, texts) for piece in expected_pieces(*doc, 64)
    )
    assert collect_sorted_rows(packed, *pieces.columns) == expected
    sequences = {
        sequence_id: token_bytes
        for sequence_id, _, _, token_bytes in collect_sorted_rows(
            assemble_sequences(packed)
        )
    }
    assert (
        len(sequences)
        == validate_and_count_sequences(packed, 64)
        == -(-sum(piece[3] for piece in expected) // 64)
    )
    for sequence_id, offset, token_bytes in collect_sorted_rows(
        packed, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(token_bytes)


def test_empty_input_produces_no_pieces(spark):
    assert (
        collect_sorted_rows(pack_pieces(split_into_pieces(documents(spark, [])))) == []
    )


def test_packs_sample_into_minimum_number_of_sequences(spark, sample_dir):
    docs = read_parquet_rows(sample_dir, "documents")
    packed = packed_pieces(spark, sample_dir)
    expected = sort_rows(
        piece
        for doc in docs
        for piece in expected_pieces(doc["doc_id"], doc["text"], 2048)
    )
    actual = collect_sorted_rows(
        packed, "doc_id", "piece", "start", "length", "ids_crc32"
    )
    assert actual == [(*piece[:4], zlib.crc32(piece[4])) for piece in expected]
    assert validate_and_count_sequences(packed, 2048) == -(
        -sum(piece[3] for piece in expected) // 2048
    )


def test_rejects_pieces_with_invalid_length(spark):
    pieces = create_df(
        spark,
        [(1, 0, None), (2, 0, 0), (3, 0, 9), (4, 0, 8)],
        "doc_id long, piece int, length long",
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(pieces, capacity=8)
