"""Distributed connected components by repeated graph contraction."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from tablewright.llm.arrays import splitmix64
from tablewright.llm.batches import Batches, map_batches
from tablewright.llm.tables import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Map each ``node`` of the edges ``a``, ``b`` to a ``root`` that identifies its component.

    Edges are repartitioned evenly, regardless of their nodes, and each task merges the nodes
    connected within its partition. The smaller, contracted graph is then processed recursively.
    Roots are chosen at random, so that even a long chain shrinks by a steady factor per round.
    """
    edges = materialize(edges.filter(col("a") != col("b")))
    num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    partitioned = edges.repartition(num_partitions)
    merged = map_batches(
        partitioned, partial(_merge_partition_edges, seed), "node bigint, root bigint"
    )
    if num_partitions == 1:
        return materialize(merged)

    root_hash = xxhash64(lit(seed), "root")
    roots = materialize(
        merged.groupBy("node").agg(min_by("root", root_hash).alias("root"))
    )
    contracted = edges.join(roots.toDF("a", "root_a"), "a").join(
        roots.toDF("b", "root_b"), "b"
    )
    endpoints = least("root_a", "root_b").alias("a"), greatest(
        "root_a", "root_b"
    ).alias("b")
    final_roots = connected_components(
        contracted.select(*endpoints).distinct(), edges_per_task, seed + 1
    )
    joined = roots.join(final_roots.toDF("root", "above"), "root", "left")
    return materialize(joined.select("node", coalesce("above", "root").alias("root")))


def spanning_edges(
    a: np.ndarray, b: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node of the given edges and the randomly chosen root of its component."""
    endpoints = np.concatenate([a, b])
    _, first_indices, codes = np.unique(
        splitmix64(splitmix64(endpoints) + np.uint64(seed)),
        return_index=True,
        return_inverse=True,
    )
    parents, (a, b) = np.arange(len(first_indices)), np.split(codes, 2)
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        is_unmerged = parents[a] != parents[b]
        a = parents[a[is_unmerged]]
        b = parents[b[is_unmerged]]
    return endpoints[first_indices], endpoints[first_indices[parents]]


def _merge_partition_edges(seed: int, batches: Batches) -> Batches:
    if partition_batches := list(batches):
        edges = pa.Table.from_batches(partition_batches)
        nodes, roots = spanning_edges(
            edges["a"].to_numpy(), edges["b"].to_numpy(), seed
        )
        yield pa.record_batch({"node": nodes, "root": roots})
