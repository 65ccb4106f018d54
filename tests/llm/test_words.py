"""Tests for the batch helpers shared by all operators, checked against plain Python."""

import numpy as np
import pyarrow as pa

from tablewright.llm.arrays import Runs, chunk_by_weight
from tablewright.llm.words import WordCache, Words, normalize_text
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, split_words


def test_words_from_sliced_array_match_regex_split():
    texts = [text or "" for _, text, *_ in EDGE_CASE_DOCUMENTS]
    words = Words.of(pa.array(["left out", *texts])[1:])
    assert words.sizes.tolist() == [len(split_words(text)) for text in texts]
    assert words.vocabulary.take(words.ids).to_pylist() == split_words(" ".join(texts))


def test_shingles_respect_document_boundaries_and_word_order():
    texts = ["a b c a b c", "", "c a b", "b a", "a b", "a"]
    shingles = Words.of(pa.array(texts)).shingles(3)
    assert shingles.sizes.tolist() == [4, 0, 1, 1, 1, 1]
    assert shingles.as_sets().sizes.tolist() == [3, 0, 1, 1, 1, 1]
    assert len(set(shingles.values)) == 6


def test_normalize_text_preserves_letters_of_any_script():
    texts = pa.array(["skipped", "Él—dijo:«R2» 東京!", ""])[1:]
    assert normalize_text(texts, keep_digits=True).to_pylist() == [
        "él dijo  r2  東京 ",
        "",
    ]
    assert normalize_text(texts, keep_digits=False)[0].as_py().split() == [
        "él",
        "dijo",
        "r",
        "東京",
    ]
    assert normalize_text(pa.array([""]), keep_digits=True).to_pylist() == [""]


def test_empty_runs_sum_to_zero():
    runs = Runs(np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3]))
    assert runs.sums().tolist() == [0, 3, 0, 4, 0]


def test_oversized_item_gets_separate_chunk():
    assert list(chunk_by_weight(np.array([2, 3, 9, 0, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_full_cache_retains_earliest_entries():
    cache_misses = []

    def encode_words(words):
        cache_misses.extend(words)
        return [word.encode() for word in words]

    cache = WordCache(encode_words, max_bytes=3 * WordCache.ENTRY_OVERHEAD)
    for _ in range(2):
        assert cache(pa.array(list("abcd"))) == [b"a", b"b", b"c", b"d"]
    assert cache_misses == list("abcdcd")
