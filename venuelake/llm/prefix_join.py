"""Set similarity join on a bounded number of shingle sets with adaptive prefix filtering (Wang, Li and Feng, SIGMOD 2012).

Under a global shingle order, two sets that meet the similarity threshold share at least one shingle in their prefixes.
If both prefixes are extended by ``m - 1`` shingles, they share at least ``m``. A longer prefix means more postings to
scan but fewer candidates to verify, so each set extends its prefix while the estimated saving exceeds the cost.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from venuelake.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from venuelake.llm.shingle_order import min_required_overlap

# Required prefix overlap at each step. The values double because shingles match in runs.
REQUIRED_MATCHES = 2 ** np.arange(8)
# Fixed overhead of a posting list lookup, measured in scanned postings.
LOOKUP_COST = 8


class PrefixIndex:
    """An inverted index of sets, each represented by its full size and its ordered shared shingles.

    Shingles unique to one set sort first and never match, so only their count is needed.
    Postings are keyed by token and by the ``REQUIRED_MATCHES`` step at which they enter their set's prefix.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        shingles: np.ndarray,
        offsets: np.ndarray,
        threshold: Fraction,
    ) -> None:
        self.sizes = sizes
        self.offsets = offsets
        self.lengths = np.diff(offsets)
        self.threshold = threshold
        unique_shingles, self.tokens = np.unique(shingles, return_inverse=True)
        self.marked = np.zeros(len(unique_shingles), bool)
        self.least = min_required_overlap(sizes, threshold)

        set_ids = offsets_to_row_indices(offsets)
        suffix_lengths = offsets[set_ids + 1] - np.arange(len(shingles))
        self.steps = np.searchsorted(
            REQUIRED_MATCHES, self.least[set_ids] - suffix_lengths + 1
        )
        posting_keys = self._cell(self.tokens, self.steps)
        order = np.argsort(posting_keys, kind="stable")
        self.cells = posting_keys[order]
        self.postings = set_ids[order]

    def candidates(self, probe: int, eligible: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the eligible candidates for ``probe`` by descending prefix overlap, and the overlap required."""
        eligible = eligible & (
            np.minimum(self.lengths, self.lengths[probe])
            >= self._needed(probe, self.sizes)
        )
        if not eligible.any():
            return np.flatnonzero(eligible), 1
        match_counts = np.zeros(len(self.sizes), np.int64)
        n_scanned = 0
        required_matches = 1
        for step, min_matches in enumerate(
            REQUIRED_MATCHES[REQUIRED_MATCHES <= self.least[probe]]
        ):
            starts, counts = self._added_postings(probe, step)
            n_added = counts.sum()
            if step:
                # Assume that match counts grow in proportion to the number of postings scanned.
                would_prune = eligible & (
                    match_counts * (n_scanned + n_added) < min_matches * n_scanned
                )
                if self.lengths[
                    would_prune
                ].sum() <= n_added + LOOKUP_COST * np.count_nonzero(counts):
                    break
            match_counts += np.bincount(
                self.postings[concat_ranges(starts, counts)],
                minlength=len(match_counts),
            )
            eligible &= match_counts >= min_matches
            n_scanned = n_scanned + n_added
            required_matches = int(min_matches)
        candidate_ids = np.flatnonzero(eligible)
        return (
            candidate_ids[np.argsort(-match_counts[candidate_ids], kind="stable")],
            required_matches,
        )

    def verify(
        self, probe: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that meet the threshold against ``probe``, and their Jaccard similarities."""
        probe_tokens = self.tokens[self.offsets[probe] : self.offsets[probe + 1]]
        self.marked[probe_tokens] = True
        is_shared = self.marked[
            self.tokens[
                concat_ranges(self.offsets[candidates], self.lengths[candidates])
            ]
        ]
        self.marked[probe_tokens] = False
        overlaps = np.add.reduceat(
            is_shared, lengths_to_offsets(self.lengths[candidates])[:-1], dtype=np.int64
        )
        is_match = overlaps >= self._needed(probe, self.sizes[candidates])
        return (
            candidates[is_match],
            (overlaps / (self.sizes[probe] + self.sizes[candidates] - overlaps))[
                is_match
            ],
        )

    def links(
        self, sides: np.ndarray, labels: np.ndarray, spanning: bool
    ) -> Iterator[tuple[int, int, float]]:
        """Yield similar pairs with different labels, joining the two ``sides`` or self-joining if only one is present.

        With ``spanning``, each match merges its two labels, so only edges between separate components are searched.
        """
        labels, set_ids, two_sided = (
            labels.copy(),
            np.arange(len(labels)),
            sides.any() and not sides.all(),
        )
        for probe in set_ids[sides] if two_sided else set_ids[1:]:
            pending, _ = self.candidates(
                probe,
                (~sides if two_sided else set_ids < probe) & (labels != labels[probe]),
            )
            # One match per label is enough, and the label's top-ranked candidate usually provides it.
            batch = (
                pending[np.unique(labels[pending], return_index=True)[1]]
                if spanning
                else pending
            )
            while len(batch):
                matches, similarities = self.verify(probe, batch)
                _, first_indices = np.unique(labels[matches], return_index=True)
                yield from ((probe, matches[i], similarities[i]) for i in first_indices)
                if spanning:
                    labels[np.isin(labels, labels[matches])] = labels[probe]
                batch = pending = np.setdiff1d(
                    pending[labels[pending] != labels[probe]], batch
                )

    def _needed(self, probe: int, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for ``probe`` to meet the threshold against a set of each size."""
        return min_required_overlap(
            self.sizes[probe] + sizes, self.threshold / (1 + self.threshold)
        )

    def _added_postings(self, probe: int, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and lengths of the posting ranges that first match the probe's prefix at this step."""
        probe_slice = slice(self.offsets[probe], self.offsets[probe + 1])
        in_prefix = self.steps[probe_slice] <= step
        tokens = self.tokens[probe_slice][in_prefix]
        is_new = self.steps[probe_slice][in_prefix] == step
        starts = np.searchsorted(
            self.cells, self._cell(tokens, np.where(is_new, 0, step))
        )
        return (
            starts,
            np.searchsorted(self.cells, self._cell(tokens, step), "right") - starts,
        )

    @staticmethod
    def _cell(tokens: np.ndarray, steps: np.ndarray | int) -> np.ndarray:
        return tokens * (len(REQUIRED_MATCHES) + 1) + steps
