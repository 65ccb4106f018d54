"""A MinHash index that finds short items inside long texts.

MinHash estimates Jaccard similarity, which is near 0 between a short item and a long text that
fully contains it. Items are therefore partitioned by size, and for each partition a text is split
into overlapping windows of about that size. Within a partition, the containment threshold implies
a minimum Jaccard similarity with some window, which determines the number of hash functions. A text
and an item that share a MinHash value form a candidate pair, verified by exact shingle overlap.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablewright.llm.arrays import (
    Runs,
    chunk_by_weight,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    splitmix64,
)
from tablewright.llm.words import Words, normalize_text

# The first partition contains all items with up to 2 ** MIN_LEVEL shingles.
MIN_LEVEL = 4
# Batch sizes for hashing shingles and for expanding hits into their posting lists.
HASH_BATCH_SIZE = 1 << 15
POSTINGS_BATCH_SIZE = 1 << 21


class Match(NamedTuple):
    """A ``text`` index, an ``item`` index and their number of ``shared`` shingles."""

    text: int
    item: int
    shared: int


class ContainmentIndex:
    """An index for finding texts that contain at least ``threshold`` of an item's shingles."""

    def __init__(
        self, items: pa.Array, shingle_words: int, threshold: float, miss_rate: float
    ):
        self._width = shingle_words
        self._items = self._shingles(items).as_sets()
        self.sizes = self._items.sizes
        ratio = Fraction(threshold).limit_denominator()
        self._needed = -(-self.sizes * ratio.numerator // ratio.denominator)
        levels = np.maximum(np.frexp(self.sizes - 1)[1], MIN_LEVEL)
        self._partitions = {}
        for level in np.unique(levels[self.sizes > 0]).tolist():
            item_indices = np.flatnonzero((levels == level) & (self.sizes > 0))
            min_overlap = self._needed[item_indices]
            window_size = 2 << level
            min_jaccard = (
                min_overlap / (window_size + self.sizes[item_indices] - min_overlap)
            ).min()
            num_hashes = math.ceil(math.log(miss_rate) / math.log1p(-min_jaccard))
            self._partitions[level] = _IndexPartition(
                item_indices, self._items.take(item_indices), num_hashes
            )

    def search(self, texts: pa.Array) -> Iterator[Match]:
        """Yield verified matches, ordered by text and then by item."""
        shingles = self._shingles(texts)
        pairs = np.unique(
            np.concatenate([np.zeros(0, np.int64), *self._candidates(shingles)])
        )
        text_indices, item_indices = np.divmod(pairs, max(len(self.sizes), 1))
        candidate_texts, starts = np.unique(text_indices, return_index=True)
        for text_index, candidate_items in zip(
            candidate_texts.tolist(), np.split(item_indices, starts[1:])
        ):
            text_shingles = np.sort(
                shingles.values[
                    shingles.offsets[text_index] : shingles.offsets[text_index + 1]
                ]
            )
            item_shingles, offsets = self._items.take(candidate_items)
            is_shared = (
                text_shingles[
                    np.minimum(
                        np.searchsorted(text_shingles, item_shingles),
                        len(text_shingles) - 1,
                    )
                ]
                == item_shingles
            )
            overlaps = Runs(is_shared, offsets).sums()
            for i in np.flatnonzero(overlaps >= self._needed[candidate_items]):
                yield Match(text_index, candidate_items[i], overlaps[i])

    def _shingles(self, texts: pa.Array) -> Runs:
        return Words.of(normalize_text(texts, keep_digits=True)).shingles(self._width)

    def _candidates(self, shingles: Runs) -> Iterator[np.ndarray]:
        """Yield (text, item) pairs that share a MinHash value, each encoded as one integer.

        A window spans two adjacent cells, so any cell-length span lies inside one. Alternate
        windows become the cells of the next level, so shingles are hashed only at the first level.
        """
        if not self._partitions:
            return
        num_hashes = max(partition.hashes for partition in self._partitions.values())
        cells, cell_counts = _compute_cell_minhashes(shingles, num_hashes)
        for level in count(MIN_LEVEL):
            text_indices = sizes_to_parent_indices(cell_counts)
            positions = concat_ranges(0, cell_counts)
            has_next = positions + 1 < cell_counts[text_indices]
            windows = np.minimum(cells, cells[np.arange(len(cells)) + has_next])
            if level in self._partitions:
                for texts, items in self._partitions[level].look_up(
                    windows, text_indices
                ):
                    yield np.unique(texts * len(self.sizes) + items)
            if level == max(self._partitions):
                return
            cells = windows[positions % 2 == 0]
            cell_counts = (cell_counts + 1) // 2


class _IndexPartition:
    """An inverted index from MinHash values to items, for items of similar size."""

    def __init__(self, item_indices: np.ndarray, shingle_sets: Runs, num_hashes: int):
        self.hashes = num_hashes
        starts = shingle_sets.offsets[:-1]
        minhashes = [
            np.minimum.reduceat(shingle_sets.values * multiplier, starts)
            for multiplier in _get_hash_multipliers(num_hashes)
        ]
        values = np.concatenate(minhashes)
        self._values, sizes = np.unique(values, return_counts=True)
        self._postings = Runs(
            np.tile(item_indices, num_hashes)[np.argsort(values)],
            sizes_to_offsets(sizes),
        )
        # Nearly all lookups miss, so prefilter with a presence table to skip the binary search.
        self._is_present = np.zeros(1 << min((64 * len(values)).bit_length(), 24), bool)
        self._is_present[self._slots(self._values)] = True

    def look_up(
        self, windows: np.ndarray, text_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield aligned text and item indices wherever a window and an item share a MinHash."""
        rows, columns = np.nonzero(
            self._is_present[self._slots(windows[:, : self.hashes])]
        )
        values = windows[rows, columns]
        positions = np.minimum(
            np.searchsorted(self._values, values), len(self._values) - 1
        )
        is_hit = self._values[positions] == values
        texts = text_indices[rows[is_hit]]
        positions = positions[is_hit]
        for batch in chunk_by_weight(
            self._postings.sizes[positions], POSTINGS_BATCH_SIZE
        ):
            items = self._postings.take(positions[batch])
            yield np.repeat(texts[batch], items.sizes), items.values

    def _slots(self, values: np.ndarray) -> np.ndarray:
        return values.view(np.int64) & (len(self._is_present) - 1)


def _compute_cell_minhashes(
    shingles: Runs, num_hashes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a MinHash signature per cell of consecutive shingles, and the cell count per text."""
    cell_size = 1 << MIN_LEVEL
    cell_counts = -(-shingles.sizes // cell_size)
    text_indices = sizes_to_parent_indices(cell_counts)
    cell_starts = (
        shingles.offsets[text_indices] + concat_ranges(0, cell_counts) * cell_size
    )
    last_indices = shingles.offsets[text_indices + 1] - 1
    minhashes = np.empty((num_hashes, len(text_indices)), np.uint64)
    for batch in chunk_by_weight(
        np.full(len(text_indices), cell_size), HASH_BATCH_SIZE
    ):
        # Pad each text's last cell with its last shingle, which does not affect the minimum.
        cells = shingles.values[
            np.minimum(
                cell_starts[batch] + np.arange(cell_size)[:, None], last_indices[batch]
            )
        ]
        for row, multiplier in zip(minhashes, _get_hash_multipliers(num_hashes)):
            (cells * multiplier).min(axis=0, out=row[batch])
    return np.ascontiguousarray(minhashes.T), cell_counts


def _get_hash_multipliers(num_hashes: int) -> np.ndarray:
    """Return odd multipliers, since multiplying by an odd number permutes the 64-bit hashes."""
    return splitmix64(np.arange(num_hashes) + (1 << 32)) | np.uint64(1)
