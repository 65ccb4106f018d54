"""Partition shingle sets into segments so that similar sets must share a signature.

Two sets that meet the threshold differ in at most ``H`` shingles, a bound derived from their sizes.
The shingle universe is hash-partitioned into segments. A segment in which the sets differ accounts
for at least one difference, or two if they are more than one deletion apart. The first probe of a
segment finds the sets that match it exactly, and the second finds those one deletion away. Any
``H + 1`` probes therefore find every match, so each set can choose its cheapest ones.

Set sizes are bucketed into power-of-two bands, each with its own number of segments. A pair is
found in the band of its smaller set, so a set also visits the lower bands that may contain a match.

Based on Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set
Similarity Joins", PVLDB 9(4).
"""

from fractions import Fraction

import numpy as np

from tablewright.llm.arrays import (
    Runs,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    splitmix64,
)


class Segments:
    """The segments of a batch of shingle sets.

    A visit is a (set, band) pair. The per-visit arrays are ``owners`` (set index), ``bands``,
    ``needed`` (required probe count) and segment ``offsets``. The per-segment arrays are ``visits``
    (visit index), ``numbers`` (position in the band) and ``signatures`` (a hash of band, position
    and content).
    """

    def __init__(self, sets: Runs, threshold: Fraction):
        sizes = sets.sizes
        min_bands = _get_size_bands(
            -(-sizes * threshold.numerator // threshold.denominator)
        )
        band_counts = np.where(sizes > 0, _get_size_bands(sizes) - min_bands + 1, 0)
        self.owners = sizes_to_parent_indices(band_counts)
        self.bands = concat_ranges(min_bands, band_counts)
        max_sizes = (1 << self.bands) - 1
        self.needed = (
            _max_hamming_distance(sizes[self.owners], max_sizes, threshold) + 1
        )
        # A few extra segments let even a band's largest sets skip empty or high-frequency ones.
        segment_counts = (
            _max_hamming_distance(max_sizes, max_sizes, threshold) + 1
        ) * 9 // 8 + 1
        self.offsets = sizes_to_offsets(segment_counts)
        self.visits = sizes_to_parent_indices(segment_counts)
        self.numbers = concat_ranges(0, segment_counts)

        visit_sets = sets.take(self.owners)
        visit_ids = sizes_to_parent_indices(visit_sets.sizes)
        high_bits = (visit_sets.values >> np.uint64(32)).astype(np.int64)
        self._shingles = visit_sets.values
        self._segment_of = self.offsets[visit_ids] + (
            high_bits * segment_counts[visit_ids] >> 32
        )
        hash_sums = splitmix64(self.bands[self.visits] << 40 | self.numbers)
        np.add.at(hash_sums, self._segment_of, self._shingles)
        self.signatures = hash_sums.view(np.int64)

    def deletions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's segment index and that segment's signature without the shingle."""
        return self._segment_of, self.signatures[
            self._segment_of
        ] - self._shingles.view(np.int64)


def allocate_probes(
    costs: np.ndarray, visit_ids: np.ndarray, required_probes: np.ndarray
) -> np.ndarray:
    """Return the number of probes (0 to 2) per segment, choosing the cheapest for each visit.

    ``costs[segment]`` holds the candidate counts of the segment's first and second probes.
    The second probe requires the first, so it is ranked by their cumulative cost.
    """
    probe_visits = np.repeat(visit_ids, 2)
    order = np.lexsort((costs.cumsum(axis=1).ravel(), probe_visits))
    ranks = concat_ranges(0, np.bincount(probe_visits, minlength=len(required_probes)))
    return np.bincount(
        order[ranks < required_probes[probe_visits[order]]] // 2, minlength=len(costs)
    )


def _get_size_bands(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64)


def _max_hamming_distance(
    sizes: np.ndarray, max_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Bound the Hamming distance to a match when the smaller set's size is at most ``max_sizes``."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    max_match_sizes = np.where(
        sizes <= max_sizes, sizes * denominator // numerator, max_sizes
    )
    return (
        (sizes + max_match_sizes)
        * (denominator - numerator)
        // (denominator + numerator)
    )
