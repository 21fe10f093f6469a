"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures.

Probability Jaccard (Moulton and Jiang, 2018) generalizes Jaccard similarity to weighted sets and
reduces to it for uniform weights. It is exactly the probability that two ProbMinHash signatures
(Ertl, 2020) collide in a given register.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillbook.llm.words import PLAIN_TRANSLATION, mix64, split_words

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_REGISTER_BITS = 20
_ARRIVALS_PER_BATCH = 100_000


@dataclass(frozen=True)
class WeightedSets:
    """Weighted sets in CSR layout. Set `i` is `shingles[bounds[i]:bounds[i + 1]]`, ascending."""

    shingles: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def entries(self, set_id: int) -> slice:
        """Return the slice of `shingles` and `weights` for one set."""
        return slice(self.bounds[set_id], self.bounds[set_id + 1])

    @property
    def owners(self) -> np.ndarray:
        """The index of the set that each entry belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def similarity(self, left_id: int, right_id: int) -> float:
        """Return the probability Jaccard similarity of two non-empty sets."""
        left = self.entries(left_id)
        right = self.entries(right_id)
        positions = np.searchsorted(self.shingles[right], self.shingles[left])
        is_shared = (
            self.shingles[right].take(positions, mode="clip") == self.shingles[left]
        )
        x = self.weights[left][is_shared]
        y = self.weights[right][positions[is_shared]]
        # Shingle i contributes 1 / sum_j max(x_j / x_i, y_j / y_i). When sorted by x / y, the max
        # is the y term for j < i and the x term for j >= i, so prefix sums give every denominator.
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        x_suffix_sum = self.weights[left].sum() - x.cumsum() + x
        y_prefix_sum = self.weights[right].sum() - y.sum() + y.cumsum() - y
        return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())


def build_shingle_sets(texts: pa.Array, width: int) -> WeightedSets:
    """Build a weighted set of hashed shingles of `width` normalized words for each text.

    A text shorter than `width` yields a single shingle. A shingle that occurs n times has weight
    1 + ln(n), so a repeated line cannot dominate the text.
    """
    words = split_words(texts, PLAIN_TRANSLATION)
    set_ids = words.text_numbers
    hashes = words.hashes()
    remaining = words.bounds[1:][set_ids] - np.arange(len(set_ids))
    shingles = hashes
    for offset in range(1, width):
        shingles = np.where(
            remaining > offset,
            shingles * _GOLDEN_RATIO_64 + np.roll(hashes, -offset),
            shingles,
        )
    is_complete = remaining >= np.minimum(words.per_text, width)[set_ids]
    shingles = mix64(shingles[is_complete]).view(np.int64)
    set_ids = set_ids[is_complete]

    boundary_ids = np.arange(len(texts) + 1)
    for text_shingles in np.split(
        shingles, np.searchsorted(set_ids, boundary_ids[1:-1])
    ):
        text_shingles.sort()
    is_run_start = np.ones(len(shingles), bool)
    is_run_start[1:] = (shingles[1:] != shingles[:-1]) | (set_ids[1:] != set_ids[:-1])
    starts = np.flatnonzero(is_run_start)
    weights = 1 + np.log(np.diff(starts, append=len(shingles)))
    return WeightedSets(
        shingles[starts], weights, np.searchsorted(set_ids[starts], boundary_ids)
    )


def compute_signatures(shingle_sets: WeightedSets, n_registers: int) -> np.ndarray:
    """Compute the ProbMinHash signature of each set. An empty set has an all-zero signature.

    Each shingle generates Poisson arrivals at a rate equal to its weight. Arrivals are hashed to
    registers, and each register keeps the shingle that arrives first. A shingle stops once its
    arrival time exceeds that of every register in its set, so a long text needs little more than
    one arrival per shingle, rather than one per shingle and register.
    """
    min_times = np.full(len(shingle_sets) * n_registers, np.inf)
    signatures = np.zeros(len(shingle_sets) * n_registers, np.uint64)
    shingles = shingle_sets.shingles.view(np.uint64)
    weights = shingle_sets.weights
    set_ids = shingle_sets.owners
    elapsed, n_arrivals = np.zeros(len(shingles)), 0
    while len(shingles):
        steps = min(max(_ARRIVALS_PER_BATCH // len(shingles), 1), n_arrivals + 1)
        arrival_ids = np.arange(n_arrivals + 1, n_arrivals + steps + 1, dtype=np.uint64)
        bits = mix64(arrival_ids[:, None] * _GOLDEN_RATIO_64 + shingles)
        intervals = -np.log(
            ((bits >> _REGISTER_BITS) + 0.5) / 2 ** (64 - _REGISTER_BITS)
        )
        intervals[0] += elapsed
        unscaled_times = intervals.cumsum(axis=0) if steps > 1 else intervals
        times = unscaled_times / weights
        register_ids = (bits & (1 << _REGISTER_BITS) - 1).view(
            np.int64
        ) * n_registers >> _REGISTER_BITS
        slots = set_ids * n_registers + register_ids

        np.minimum.at(min_times, slots.ravel(), times.ravel())
        is_earliest = times == min_times[slots]
        signatures[slots[is_earliest]] = np.broadcast_to(shingles, slots.shape)[
            is_earliest
        ]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, n_registers).max(axis=1)[set_ids]
        )
        shingles = shingles[active]
        weights = weights[active]
        set_ids = set_ids[active]
        elapsed = unscaled_times[-1][active]
        n_arrivals = n_arrivals + steps
    return signatures.reshape(-1, n_registers)


def compute_band_keys(shingle_sets: WeightedSets, bands: int, rows: int) -> np.ndarray:
    """Compute an LSH key per set and band by hashing the band index and its `rows` registers."""
    signatures = compute_signatures(shingle_sets, bands * rows).reshape(
        len(shingle_sets), bands, rows
    )
    keys = np.arange(bands, dtype=np.uint64)
    for row in range(rows):
        keys = mix64(keys * _GOLDEN_RATIO_64 + signatures[:, :, row])
    return keys.view(np.int64)
