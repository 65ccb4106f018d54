"""Test the pointer-doubling hierarchy operators against naive graph traversal."""

import random

import pytest

from tablewright.operators.hierarchy import (
    connected_components,
    sum_descendants,
    resolve_roots,
)
from tests.compare import assert_same_rows
from tests.tables import table


def generate_random_parents() -> dict:
    rng = random.Random(4)
    return {node: rng.choice([None, -1, *range(200)]) for node in range(200)}


HIERARCHY_CASES = {
    "tangle": generate_random_parents(),
    "long chain": {n: n - 1 if n else None for n in range(130)},
    "long loop with a tail": {n: (n + 1) % 37 if n < 37 else n - 1 for n in range(45)},
    "even loops": {1: 2, 2: 1, 3: 4, 4: 5, 5: 6, 6: 3, 0: 5},
}


def get_ancestor_path(parents: dict, node: int) -> list[int]:
    """Return the node and its ancestors, nearest first, up to a root, missing parent or cycle."""
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


@pytest.mark.parametrize("shape", HIERARCHY_CASES)
def test_resolve_roots_matches_naive_traversal(spark, shape):
    parents, expected = HIERARCHY_CASES[shape], []
    for node in parents:
        path = get_ancestor_path(parents, node)
        next_parent = parents[path[-1]]
        root_info = (
            "complete" if next_parent is None else "broken",
            path[-1],
            len(path) - 1,
        )
        expected.append(
            (node, *(("cycle", None, None) if next_parent in parents else root_info))
        )
    assert_same_rows(
        resolve_roots(table(spark, "id long, parent long", parents.items())), expected
    )


@pytest.mark.parametrize("shape", HIERARCHY_CASES)
def test_sum_descendants_matches_naive_traversal(spark, shape):
    parents = HIERARCHY_CASES[shape]
    weights = {node: node * node - 50 if node % 7 else None for node in parents}
    descendant_weights = {node: [] for node in parents}
    for node in parents:
        for ancestor in get_ancestor_path(parents, node)[1:]:
            descendant_weights[ancestor].append(weights[node] or 0)

    data = [(node, parent, weights[node]) for node, parent in parents.items()]
    totals_df = sum_descendants(table(spark, "id long, parent long, weight long", data))
    assert_same_rows(
        totals_df,
        [
            (node, len(values), sum(values))
            for node, values in descendant_weights.items()
        ],
    )


def test_connected_components_matches_naive_set_merging(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(40), rng.randrange(40)) for _ in range(30)] + [(50, 50)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))

    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_same_rows(
        connected_components(table(spark, "a long, b long", edges)), expected
    )
