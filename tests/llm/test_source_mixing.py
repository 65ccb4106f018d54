"""Tests for source mixing, checked against plain Python target allocation and sampling."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, xxhash64

from tablewright.llm import queries
from tablewright.llm.source_mixing import (
    COPY_SCALE,
    mix_sources,
    plan_mix,
    assign_cyclic_weights,
)
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_edge_case_documents,
    split_words,
)
from tests.tables import table


def compute_expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights, targets = {
        source: n % 3 + 1 for n, source in enumerate(sorted_sources)
    }, {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        capped = {
            s: 3 * sizes[s]
            for s in uncapped_weights
            if scale * uncapped_weights[s] > 3 * sizes[s]
        }
        if not capped:
            return targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        targets |= capped
        uncapped_weights = {
            s: weight for s, weight in uncapped_weights.items() if s not in capped
        }


def assert_meets_targets(plan) -> None:
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    targets = compute_expected_targets(
        {s: sum(row.size for row in group) for s, group in by_source.items()}
    )
    for source, group in by_source.items():
        assert group[0].target == pytest.approx(targets[source])
        assert abs(sum(row.taken for row in group) - targets[source]) <= max(
            r.size for r in group
        )
        expected_copies = targets[source] / max(group[0].source_size, 1)
        assert {row.copies for row in group} <= {
            math.floor(expected_copies),
            math.ceil(expected_copies),
        }


def test_skewed_source_matches_sequential_sampling_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sources = rng.choices(["hot", "B", "a", "é", None], [70, 20, 1, 3, 6], k=6_000)
    data = [
        (n, "w " * rng.randrange(40), None, source) for n, source in enumerate(sources)
    ]
    docs = documents(spark, data)
    weights = assign_cyclic_weights(docs, (1, 2, 3))
    plan = plan_mix(docs, weights).collect()
    assert_meets_targets(plan)
    assert_same_rows(plan_mix(docs.repartition(5), weights), list(map(tuple, plan)))

    position = (
        spark.range(1).select(xxhash64(lit(0), lit("hot"))).first()[0] % COPY_SCALE
    )
    for row in sorted(
        (r for r in plan if r.source == "hot"), key=lambda r: (r.size, r.doc_id)
    ):
        scaled_rate = round(row.target / row.source_size * COPY_SCALE)
        copies, position = divmod(position + scaled_rate, COPY_SCALE)
        assert row.copies == copies


def test_edge_case_documents_are_emitted_unchanged_with_planned_copy_counts(spark):
    docs = make_edge_case_documents(spark)
    weights = assign_cyclic_weights(docs, (1, 2, 3))
    plan = plan_mix(docs, weights).collect()
    sizes = [
        (doc_id, source, len(split_words(text)))
        for doc_id, text, _, source in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows([row[:3] for row in plan], sizes)
    assert_meets_targets(plan)
    mixed_rows = rows(mix_sources(docs, weights))
    assert set(mixed_rows) <= set(rows(docs))
    planned_counts = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(row[0] for row in mixed_rows) == planned_counts


def test_excludes_unweighted_sources_and_respects_max_copies(spark):
    docs = documents(
        spark, [(n, "two words", None, source) for n, source in enumerate("abcd")]
    )
    weights = table(
        spark, "source string, weight double", [("a", 1), ("b", 0), ("c", math.nan)]
    )
    plan = plan_mix(docs, weights, total_words=1e9, max_copies=2)
    assert_same_rows(
        plan.select("source", "taken"), [("a", 4), ("b", 0), ("c", 0), ("d", 0)]
    )
    assert mix_sources(docs.limit(0), weights).isEmpty()


def test_source_mix_query_meets_targets(spark, medium_dir):
    assert_meets_targets(queries.source_mix(spark, medium_dir).collect())
