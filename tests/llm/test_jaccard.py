"""Tests for the Jaccard similarity join and connected components, checked against brute force."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tablewright.llm import queries
from tablewright.llm.arrays import Runs, sizes_to_offsets, splitmix64
from tablewright.llm.jaccard.components import connected_components
from tablewright.llm.jaccard.join import (
    drop_near_duplicates,
    similar_pairs,
    similarity_components,
)
from tablewright.llm.jaccard.probing import build_index
from tablewright.llm.jaccard.segments import Segments, allocate_probes
from tests.compare import assert_matches_sql, assert_same_rows, rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    split_lowercase_words,
    generate_words,
    with_conflicting_columns,
)
from tests.shuffles import measure_shuffle_bytes
from tests.tables import table


def shingles(text: str | None, width: int) -> set:
    words = split_lowercase_words(text)
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def generate_near_duplicates(rng: random.Random) -> list[str]:
    """Generate distinct texts by randomly editing base texts, so many pairs lie near any threshold."""
    shared_suffix, texts = generate_words(rng, 25), []
    for length in (1, 4, 8, 15, 31, 33, 63, 66, 128):
        variants = [generate_words(rng, length) + shared_suffix * (length % 2 == 0)]
        for _ in range(35):
            words = list(rng.choice(variants))
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(3)] = generate_words(
                rng, rng.randrange(3), "ab"
            )
            variants.append(words)
        texts += map(" ".join, variants)
    return rng.sample(sorted(set(texts) - {""}), len(set(texts) - {""}))


def find_similar_pairs(texts: list[str], width: int, threshold: float) -> list[tuple]:
    pairs = combinations(enumerate(shingles(text, width) for text in texts), 2)
    return [(a, b) for (a, x), (b, y) in pairs if len(x & y) / len(x | y) >= threshold]


def find_connected_components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


@pytest.mark.parametrize("width, threshold", [(1, 0.9), (2, 0.4)])
def test_finds_each_similar_pair_exactly_once(spark, width, threshold):
    texts = generate_near_duplicates(random.Random(width))
    docs = documents(spark, enumerate([*texts, texts[5]]))
    membership, pairs = similar_pairs(docs, width, threshold, block_shingles=1_500)
    assert len(find_similar_pairs(texts, width, threshold)) > 500
    assert_same_rows(pairs, find_similar_pairs(texts, width, threshold))
    duplicates_df = membership.filter("doc_id != representative").select(
        "doc_id", "representative"
    )
    assert rows(duplicates_df) == [(len(texts), 5)]


@pytest.mark.parametrize("width, threshold", [(3, 0.9), (5, 0.8)])
def test_components_match_brute_force(spark, width, threshold):
    texts = generate_near_duplicates(random.Random(width))
    texts += [texts[0].upper(), *[texts[1]] * 150]
    component_ids = find_connected_components(
        len(texts), find_similar_pairs(texts, width, threshold)
    )
    expected = [
        (n, len(shingles(text, width)), component_ids[n])
        for n, text in enumerate(texts)
    ]
    docs = documents(spark, enumerate(texts))
    assert_same_rows(similarity_components(docs, width, threshold, 1_500), expected)


@pytest.mark.parametrize("threshold", [Fraction(9, 10), Fraction(4, 5), Fraction(1, 3)])
def test_worst_case_probe_allocation_finds_pair_at_exact_threshold(threshold):
    rng = np.random.default_rng(0)
    for union_size in range(threshold.denominator, 600, threshold.denominator):
        hashes = splitmix64(rng.integers(1 << 60, size=union_size))
        diff_size = union_size - int(union_size * threshold)
        offset = rng.choice([0, diff_size // 2, diff_size])
        sets = [hashes[offset:], hashes[: union_size - diff_size + offset]]
        segments = Segments(
            Runs(np.concatenate(sets), sizes_to_offsets(list(map(len, sets)))),
            threshold,
        )
        set_ids, (deletion_segments, deletions) = (
            segments.owners[segments.visits],
            segments.deletions(),
        )
        for query_id in (0, 1):
            other_signatures = segments.signatures[set_ids != query_id]
            hits = np.zeros((len(set_ids), 2), np.int64)
            hits[:, 0] = np.isin(segments.signatures, other_signatures)
            hits[:, 1] = np.isin(
                segments.signatures, deletions[set_ids[deletion_segments] != query_id]
            )
            hits[deletion_segments[np.isin(deletions, other_signatures)], 1] = 1
            # Use hits as probe costs so the allocator avoids matching the other set if it can.
            probes = allocate_probes(hits, segments.visits, segments.needed)
            assert (hits * (probes[:, None] > [0, 1]))[set_ids == query_id].any()


def test_allocation_uses_second_probes_to_avoid_high_cost_segment():
    costs = np.array([[0, 0], [900, 0], [1, 2], [0, 800]])
    assert allocate_probes(costs, np.zeros(4, np.int64), np.array([5])).tolist() == [
        2,
        0,
        2,
        1,
    ]


def test_handles_edge_case_documents(spark):
    data = [
        *EDGE_CASE_DOCUMENTS,
        (20, LONG_TEXT + " more"),
        (21, "A ROW without an  id"),
        (-1, "one"),
    ]
    docs = with_conflicting_columns(documents(spark, data))
    component_ids = {20: 8, None: 21, 4: -1}
    expected = [
        (n, len(shingles(text, 5)), component_ids.get(n, n)) for n, text, *_ in data
    ]
    assert_same_rows(similarity_components(docs), expected)
    assert_same_rows(
        drop_near_duplicates(docs), docs.filter("doc_id NOT IN (20, 4)").distinct()
    )


def test_texts_with_duplicate_or_null_ids_are_matched_independently(spark):
    first, second, third = (
        " ".join(generate_words(random.Random(seed), 80)) for seed in range(3)
    )
    data = [
        (1, first),
        (1, second),
        (None, third),
        (None, first + " more"),
        (5, third + " more"),
    ]
    data += [
        (7, second + " more"),
        (7, second + " more"),
        (8, None),
        (None, "all alone"),
    ]
    component_ids = [1, 1, 5, 1, 5, 1, 1, 8, None]
    expected = [
        (n, len(shingles(text, 5)), component_id)
        for (n, text), component_id in zip(data, component_ids)
    ]
    assert_same_rows(similarity_components(documents(spark, data)), expected)


def test_unmatched_texts_are_not_shuffled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    # Use long synthetic words so that each text is much larger than its segment hashes.
    rng = random.Random(0)
    texts = [" ".join(rng.randbytes(100).hex() for _ in range(40)) for _ in range(300)]
    docs = documents(spark, enumerate([*texts, texts[0] + " more"]))

    def check_components() -> None:
        duplicates_df = similarity_components(docs).filter("doc_id != component_id")
        assert rows(duplicates_df.select("doc_id", "component_id")) == [(300, 0)]

    assert measure_shuffle_bytes(spark, check_components) < sum(map(len, texts)) / 3


def test_index_entries_are_shuffled_compactly(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    hashes = splitmix64(np.arange(200_000)).view(np.int64)
    data = enumerate(hashes.reshape(400, -1).tolist(), start=1 << 60)
    sets_df = table(spark, "node bigint, shingles array<bigint>", data).coalesce(2)
    assert measure_shuffle_bytes(
        spark, lambda: build_index(sets_df, Fraction(9, 10))
    ) < 24 * len(hashes)


def test_empty_input_has_no_components(spark):
    assert similarity_components(documents(spark, [])).isEmpty()


def test_contracts_chain_and_star_graphs_exceeding_edges_per_task(spark):
    edges = [
        *((n, n + 1) for n in range(150)),
        *((-1, n) for n in range(200, 300)),
        (-1, -1),
    ]
    components_df = connected_components(
        table(spark, "a bigint, b bigint", edges), edges_per_task=60
    )
    assert sorted(
        row["count"] for row in components_df.groupBy("root").count().collect()
    ) == [101, 151]


def test_near_duplicate_components_query_matches_sql(spark, medium_dir):
    result_df = queries.near_duplicate_components(spark, medium_dir)
    assert_matches_sql(result_df, queries.NEAR_DUPLICATE_COMPONENTS_SQL, medium_dir)
