"""Tests for benchmark decontamination, checked against a brute-force search."""

import random

import pyarrow as pa
import pytest

from tablewright.llm import queries
from tablewright.llm.containment_index import ContainmentIndex
from tablewright.llm.decontamination import decontaminate, find_contamination
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    make_edge_case_documents,
    generate_words,
    with_conflicting_columns,
)
from tests.tables import table


def shingles(words: list[str]) -> set:
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_index_search_matches_brute_force_across_lengths_and_offsets(threshold):
    rng = random.Random(0)
    items = [
        generate_words(rng, length) for length in (5, 9, 14, 20, 21, 37, 70, 300)
    ] * 2
    texts = []
    for item in rng.choices(items, k=400):
        passage = item[: round(len(item) * rng.uniform(0.5, 1.2))]
        prefix, suffix = (
            generate_words(rng, rng.choice([0, 7, 90, 2_000])) for _ in range(2)
        )
        texts.append(prefix + passage + suffix)
    expected = [
        (text_idx, item_idx, len(text_shingles & item_shingles))
        for text_idx, text_shingles in enumerate(map(shingles, texts))
        for item_idx, item_shingles in enumerate(map(shingles, items))
        if len(text_shingles & item_shingles) / len(item_shingles) >= threshold
    ]
    index = ContainmentIndex(
        pa.array(map(" ".join, items)), 5, threshold, miss_rate=1e-4
    )
    assert len(expected) > 200
    assert list(index.search(pa.array(map(" ".join, texts)))) == expected


@pytest.mark.parametrize("block_bytes", [700, 1 << 20])
def test_handles_edge_case_documents_at_any_block_size(spark, block_bytes):
    items = [
        (1, LONG_TEXT[-300:].partition(" ")[2].upper()),
        (2, "one!"),
        (2, "one!"),
        (3, "row"),
    ]
    items += [(None, "The same row, twice over."), (4, None), (5, "?")]
    docs = make_edge_case_documents(spark)
    benchmark = with_conflicting_columns(
        table(spark, "item_id int, text string", items)
    )
    matches_df = find_contamination(docs, benchmark, block_bytes=block_bytes)
    expected = [(8, 1, 1.0), (4, 2, 1.0), (6, None, 1.0), (6, None, 1.0)]
    assert_same_rows(matches_df.select("doc_id", "item_id", "containment"), expected)
    clean_df = docs.filter("doc_id IS NULL OR doc_id NOT IN (4, 6, 8)")
    assert_same_rows(decontaminate(docs, benchmark, block_bytes=block_bytes), clean_df)


def test_handles_empty_inputs(spark):
    docs = make_edge_case_documents(spark)
    benchmark = table(spark, "item_id int, text string", [(1, "one")])
    assert_same_rows(decontaminate(docs, benchmark.limit(0)), docs)
    assert find_contamination(docs.limit(0), benchmark).isEmpty()


def test_contaminated_documents_query_matches_sql(spark, small_dir):
    result_df = queries.contaminated_documents(spark, small_dir)
    assert assert_matches_sql(result_df, queries.CONTAMINATED_DOCUMENTS_SQL, small_dir)
