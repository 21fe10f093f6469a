"""Cluster the weighted sets in one task by exact similarity, without comparing all pairs.

Similarity is at most the fraction of a set's weight that overlaps the other set, so a match must
contain one of the set's rarest shingles (prefix filtering). Candidates already in the same
component are skipped, and an upper bound prunes most others before the exact value is computed.
"""

from functools import cached_property

import numpy as np

from tillbook.llm.minhash import WeightedSets

# Keeps floating-point rounding from rejecting a similarity exactly at the threshold.
TOLERANCE = 1e-9


class SimilarityLinker:
    """Links similar sets. `roots` maps each set to the lowest index in its connected component."""

    def __init__(self, weighted_sets: WeightedSets, threshold: float):
        self.roots = np.arange(len(weighted_sets))
        self._bags = weighted_sets
        self._threshold = threshold - TOLERANCE
        self._is_done = np.zeros(len(weighted_sets), bool)

    def link_all(self) -> None:
        """Link all similar sets. Takes one comparison per set if they all match the first."""
        self._is_done[0] = True
        for set_id in range(1, len(self._bags)):
            if self._bags.similarity(0, set_id) >= self._threshold:
                self.roots[set_id] = 0
        for set_id in range(1, len(self._bags)):
            if self.roots[set_id] != 0:
                self.link(set_id)

    def link(self, set_id: int) -> None:
        """Merge one set's component with those of all sets similar to it."""
        self._is_done[set_id] = True
        if self._is_done.all():
            return
        candidates = self._index.candidates(set_id, self._threshold)
        candidates = candidates[
            ~self._is_done[candidates] & (self.roots[candidates] != self.roots[set_id])
        ]
        for other_id in candidates[
            self._index.bounds(set_id, candidates) >= self._threshold
        ]:
            min_root, max_root = sorted(self.roots[[set_id, other_id]])
            if (
                min_root != max_root
                and self._bags.similarity(set_id, other_id) >= self._threshold
            ):
                self.roots[self.roots == max_root] = min_root

    @cached_property
    def _index(self) -> "_ShingleIndex":
        return _ShingleIndex(self._bags)


class _ShingleIndex:
    """An inverted index from shingles to sets, with shingle weights normalized per set."""

    def __init__(self, weighted_sets: WeightedSets):
        self._bags = weighted_sets
        self._sizes = np.diff(weighted_sets.bounds)
        set_ids = weighted_sets.owners
        _, self._ids, self._holder_counts = np.unique(
            weighted_sets.shingles, return_inverse=True, return_counts=True
        )
        self._holders = set_ids[np.argsort(self._ids)]
        self._first_holders = np.cumsum(self._holder_counts) - self._holder_counts
        self._shares = (
            weighted_sets.weights / np.bincount(set_ids, weighted_sets.weights)[set_ids]
        )
        self._not_own = np.bincount(
            set_ids, self._shares * (self._holder_counts[self._ids] > 1)
        )
        self._marks = np.zeros(len(self._holder_counts))

    def candidates(self, set_id: int, threshold: float) -> np.ndarray:
        """Return the sets with one of this set's rarest shingles and enough non-unique weight."""
        shingle_ids = self._ids[self._bags.entries(set_id)]
        weights = self._shares[self._bags.entries(set_id)]
        order = np.argsort(self._holder_counts[shingle_ids])
        prefix = shingle_ids[order][
            np.cumsum(weights[order]) - weights[order] <= 1 - threshold
        ]
        is_candidate = (
            _similarity_upper_bound(self._not_own[set_id], self._not_own) >= threshold
        )
        if is_candidate.any():
            entries = _concat_ranges(
                self._first_holders[prefix], self._holder_counts[prefix]
            )
            is_candidate &= (
                np.bincount(self._holders[entries], minlength=len(is_candidate)) > 0
            )
        return np.flatnonzero(is_candidate)

    def bounds(self, set_id: int, candidates: np.ndarray) -> np.ndarray:
        """Return an upper bound on each candidate's similarity, exact if no shingle repeats."""
        query_entries = self._bags.entries(set_id)
        candidate_entries = _concat_ranges(
            self._bags.bounds[candidates], self._sizes[candidates]
        )
        self._marks[self._ids[query_entries]] = self._shares[query_entries]
        query_weights = self._marks[self._ids[candidate_entries]]
        self._marks[self._ids[query_entries]] = 0
        offsets = np.cumsum(self._sizes[candidates]) - self._sizes[candidates]
        candidate_overlap = np.add.reduceat(
            self._shares[candidate_entries] * (query_weights > 0), offsets
        )
        return _similarity_upper_bound(
            np.add.reduceat(query_weights, offsets), candidate_overlap
        )


def _similarity_upper_bound(overlap_a: np.ndarray, overlap_b: np.ndarray) -> np.ndarray:
    """Return the maximum similarity of two sets, given the fraction of weight each one shares."""
    return (
        overlap_a
        * overlap_b
        / np.maximum(overlap_a + overlap_b - overlap_a * overlap_b, TOLERANCE)
    )


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )
