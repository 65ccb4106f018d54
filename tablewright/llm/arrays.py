"""NumPy helpers for ragged arrays: variable-length runs stored contiguously in one flat array."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Runs(NamedTuple):
    """A ragged array in which run ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The length of each run."""
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> "Runs":
        """Select the runs at ``indices``, in the given order."""
        starts = self.offsets[indices]
        sizes = self.offsets[indices + 1] - starts
        return Runs(self.values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes))

    def as_sets(self) -> "Runs":
        """Return a copy with each run sorted and deduplicated."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        return Runs(values[is_first[:-1]], sizes_to_offsets(is_first)[self.offsets])

    def sums(self) -> np.ndarray:
        """Return the sum of each run, with 0 for empty runs."""
        is_nonempty = self.sizes > 0
        nonempty_sums = np.add.reduceat(self.values, self.offsets[:-1][is_nonempty])
        sums = np.zeros(len(is_nonempty), nonempty_sums.dtype)
        sums[is_nonempty] = nonempty_sums
        return sums


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the run that each value belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def chunk_by_weight(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices, each with a total weight within ``budget`` or a single item."""
    offsets, start = sizes_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def factorize(keys: np.ndarray) -> np.ndarray:
    """Dictionary-encode keys as zero-based integer codes, in order of first appearance."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers, using the SplitMix64 constants."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
