"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    ODD_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    shingles,
)
from tests.support import (
    assert_same_rows,
    sort_rows,
    collect_sorted_rows,
    read_parquet_rows,
)
from venuelake.llm.arrays import lengths_to_offsets
from venuelake.llm.near_duplicates import JaccardJoin
from venuelake.llm.prefix_join import PrefixIndex
from venuelake.llm.queries import near_duplicate_groups

SMALL_TASK_OPTIONS = {"group_bytes": 20_000, "first_block_sets": 4, "block_sets": 8}


def brute_force_links(
    sets: dict[int, frozenset], threshold_percent: int = 80
) -> list[tuple]:
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    candidates = (
        (a, b, overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in overlaps
        if overlap
    )
    return [
        (a, b, overlap / union)
        for a, b, overlap, union in candidates
        if 100 * overlap >= threshold_percent * union
    ]


def brute_force_components(sets: dict[int, frozenset]) -> list[tuple]:
    component_by_doc = {doc_id: doc_id for doc_id in sets}
    for a, b, _ in brute_force_links(sets):
        low, high = sorted((component_by_doc[a], component_by_doc[b]))
        component_by_doc = {
            doc_id: low if label == high else label
            for doc_id, label in component_by_doc.items()
        }
    return sort_rows(
        (doc_id, len(sets[doc_id]), component_by_doc[doc_id]) for doc_id in sets
    )


@pytest.fixture(scope="module")
def texts() -> list:
    """Return a shuffled corpus for deduplication tests.

    It contains exact duplicates, variants near the similarity threshold, a chain of successive edits, texts with
    shared passages, a pair with a Jaccard similarity of exactly 0.8, and edge cases.
    """
    rng = random.Random(1)
    base_text = random_text(rng, 120)
    edit_chain = [random_text(rng, 80)]
    passages = [random_text(rng, 40) for _ in range(5)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    corpus = (
        [base_text] * 20
        + [apply_random_edits(rng, base_text, rng.randrange(1, 5)) for _ in range(90)]
        + edit_chain
    )
    corpus += [" ".join(rng.sample(passages, 3)) for _ in range(40)] + [
        random_text(rng, 30, 2) for _ in range(40)
    ]
    corpus += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "a b c d e f g",
        *ODD_TEXTS,
        *ODD_TEXTS,
        "ONE",
    ]
    return rng.sample(corpus, len(corpus))


@pytest.mark.parametrize("sizes", [{}, SMALL_TASK_OPTIONS])
def test_components_match_brute_force_regardless_of_task_size(spark, texts, sizes):
    expected = brute_force_components(dict(enumerate(map(shingles, texts))))
    assert (
        collect_sorted_rows(JaccardJoin(**sizes).components(documents(spark, texts)))
        == expected
    )


@pytest.mark.parametrize(("percent", "width"), [(80, 5), (50, 3)])
def test_pairs_returns_all_links_between_distinct_sets(spark, texts, percent, width):
    sets = [shingles(text, width) for text in texts]
    representatives = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    members, links = JaccardJoin(percent / 100, width, block_sets=32).pairs(
        documents(spark, texts)
    )
    assert collect_sorted_rows(members, "doc_id", "representative") == list(
        enumerate(representatives)
    )
    assert_same_rows(
        collect_sorted_rows(links),
        brute_force_links(
            {doc_id: sets[doc_id] for doc_id in representatives}, percent
        ),
    )


def test_adaptive_prefixes_prune_candidates_without_losing_links():
    rng = random.Random(2)
    sets = [frozenset(rng.sample(range(1500), 200)) for _ in range(150)]
    sets += [frozenset(list(token_set)[10:]) for token_set in sets[:10]]
    counts = Counter(token for token_set in sets for token in token_set)
    sorted_tokens = [
        token
        for token_set in sets
        for token in sorted(token_set, key=lambda token: (counts[token], token))
    ]
    sizes = np.array(list(map(len, sets)))
    set_ids = np.arange(len(sets))
    index = PrefixIndex(
        sizes, np.array(sorted_tokens), lengths_to_offsets(sizes), Fraction(4, 5)
    )

    candidates, required_overlap = index.candidates(0, set_ids != 0)
    assert required_overlap > 1 and 150 in candidates and len(candidates) < 15
    links = index.links(np.zeros(len(sets), bool), set_ids, spanning=False)
    assert_same_rows(
        [(int(b), int(a), float(jaccard)) for a, b, jaccard in links],
        brute_force_links(dict(enumerate(sets))),
    )


def test_deduplicate_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(random.Random(3), 100)
    doc_texts = [text, text + " more", text + " more", text, text, None, None, "x"]
    docs = documents(spark, doc_texts, [5, 3, 3, 9, None, 1, 2, 7])
    deduplicated = JaccardJoin().deduplicate(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated, "doc_id", "row") == [
        (doc_id, "extra") for doc_id in (None, 1, 2, 3, 7)
    ]


def test_accepts_empty_input_and_rejects_invalid_threshold(spark):
    assert collect_sorted_rows(JaccardJoin().deduplicate(documents(spark, []))) == []
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(threshold=0).components(documents(spark, []))


def test_sample_groups_match_brute_force(spark, sample_dir):
    sets = {
        doc["doc_id"]: frozenset(map(hash, shingles(doc["text"])))
        for doc in read_parquet_rows(sample_dir, "documents")
    }
    assert collect_sorted_rows(
        near_duplicate_groups(spark, sample_dir)
    ) == brute_force_components(sets)
