"""Vectorized word splitting and shingling that avoids allocating a Python object per word."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tablewright.llm.arrays import Runs, sizes_to_offsets, concat_ranges, splitmix64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts.

    The words of text ``i`` are ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, equivalent to matching ``WORD_PATTERN``."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        ids = encoded.indices.to_numpy().astype(np.int64)
        return cls(
            encoded.dictionary,
            ids,
            sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()],
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def total(self, word_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``word_values``, indexed by vocabulary id, over the words of each text."""
        return Runs(np.asarray(word_values)[self.ids], self.offsets).sums()

    def shingles(self, width: int) -> Runs:
        """Return a 64-bit hash of every ``width``-word shingle in each text, in order.

        A text with fewer than ``width`` words has one shingle, or none if it has no words.
        """
        word_counts = self.sizes
        starts = self.offsets[:-1] + np.arange(len(word_counts)) * width
        num_positions = len(self.ids) + len(word_counts) * width
        padded_hashes = np.zeros(num_positions + width, np.uint64)
        padded_hashes[concat_ranges(starts, word_counts)] = hash_strings(
            self.vocabulary
        )[self.ids]
        window_hashes = np.zeros(num_positions, np.uint64)
        for offset, multiplier in enumerate(
            splitmix64(np.arange(width)) | np.uint64(1)
        ):
            window_hashes += padded_hashes[offset : offset + num_positions] * multiplier
        shingle_counts = np.minimum(word_counts, np.maximum(word_counts - width + 1, 1))
        return Runs(
            splitmix64(window_hashes[concat_ranges(starts, shingle_counts)]),
            sizes_to_offsets(shingle_counts),
        )


class WordCache:
    """Memory-bounded cache for an expensive function that maps words to bytes."""

    # Python's overhead per dict entry in bytes, excluding the key and value contents.
    ENTRY_OVERHEAD = 120

    def __init__(self, compute: Callable[[list[str]], Iterable[bytes]], max_bytes: int):
        self._compute = compute
        self._max_bytes = max_bytes
        self._known: dict[str, bytes] = {}
        self._bytes = 0

    def __call__(self, vocabulary: pa.Array) -> list[bytes]:
        """Return the value for each word, computing cache misses. The words must be distinct."""
        words = to_python_strings(vocabulary)
        values = list(map(self._known.get, words))
        if miss_indices := [
            index for index, value in enumerate(values) if value is None
        ]:
            uncached_words = [words[index] for index in miss_indices]
            for index, word, value in zip(
                miss_indices, uncached_words, self._compute(uncached_words)
            ):
                values[index] = self._known[word] = value
                self._bytes += len(word) + len(value) + self.ENTRY_OVERHEAD
        if self._bytes > self._max_bytes:
            self._forget_newest()
        return values

    def _forget_newest(self) -> None:
        """Evict entries in LIFO order until the cache is at most 80% full.

        Frequent words tend to appear early, so the newest entries are the least likely to recur.
        """
        while self._bytes > 0.8 * self._max_bytes:
            word, value = self._known.popitem()
            self._bytes -= len(word) + len(value) + self.ENTRY_OVERHEAD


def normalize_text(texts: pa.Array, keep_digits: bool) -> pa.Array:
    """Lowercase texts and replace non-letters with spaces, preserving digits if ``keep_digits``."""
    allowed_classes = r"\pL\pM\pN" if keep_digits else r"\pL\pM"
    lowercased = pc.utf8_lower(
        pc.replace_substring_regex(texts, rf"[^\x00-\x7F{allowed_classes}]+", " ")
    )
    # ASCII punctuation is so common that a byte lookup table is several times faster than a regex.
    is_allowed = str.isalnum if keep_digits else str.isalpha
    translation_table = bytes(
        code if code > 0x7F or is_allowed(chr(code)) else 0x20 for code in range(256)
    )
    validity, offsets, data = lowercased.buffers()
    normalized_data = pa.py_buffer(data.to_pybytes().translate(translation_table))
    return pa.Array.from_buffers(
        lowercased.type, len(lowercased), [validity, offsets, normalized_data]
    )


def to_python_strings(values: pa.Array) -> list[str]:
    """Convert an Arrow string array to a list of Python strings; faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_python_strings(values)), np.uint64, len(values)
    )
