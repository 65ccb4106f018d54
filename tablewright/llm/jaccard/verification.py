"""Exact verification of index candidates, without materializing a row per candidate pair.

Each set is first compared with its anchor, the most central set of its cluster. Sets that match the
anchor form its core group and the rest form its non-core group; the ``home`` column identifies the
group. Candidate pairs are then tracked between groups. Each group is split into blocks of bounded
size, and two blocks are compared by one matrix product, so a large cluster of near duplicates is
spread over many tasks. Grouping affects only the cost: every candidate pair is either compared or
already known to be connected.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tablewright.llm.arrays import Runs, factorize, sizes_to_parent_indices
from tablewright.llm.batches import Batches, map_batches
from tablewright.llm.jaccard.components import spanning_edges
from tablewright.llm.jaccard.probing import to_shingle_runs
from tablewright.llm.tables import materialize
from tablewright.operators.membership import bloom_might_contain

# Added to each set's shingle count when sizing blocks, which also bounds the sets per block.
SET_OVERHEAD = 128
MATRIX_COLUMNS = 4096

_POSTING_LIST_KEYS = ["signature", "whole"]


def find_verified_edges(
    sets: DataFrame,
    index: DataFrame,
    probes: DataFrame,
    threshold: Fraction,
    block_shingles: int,
    every_link: bool,
) -> DataFrame:
    """Return edges ``a``, ``b``: all matches if ``every_link``, else enough to preserve connectivity."""
    assignments = _assign_blocks(sets, probes, threshold, block_shingles)
    group_pairs = _find_candidate_group_pairs(assignments, index, probes)
    if not every_link:
        group_pairs = group_pairs.filter((col("a") != col("b")) | ~col("a.is_core"))
    block_pairs = _build_block_pairs(sets, assignments, materialize(group_pairs))
    edges = map_batches(
        block_pairs,
        partial(_compare_block_pairs, threshold, every_link),
        "a bigint, b bigint",
    )
    if every_link:
        return edges
    return edges.union(assignments.filter("home.is_core").select("node", "home.anchor"))


def _assign_blocks(
    sets: DataFrame, probes: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Assign a group (``home``) and a ``block`` to every node that has a candidate match."""
    anchors = materialize(probes.groupBy("node").agg(F.min("anchor").alias("anchor")))
    anchor_sets = sets.filter(
        bloom_might_contain(col("node"), anchors.select("anchor"))
    )
    anchor_pairs = _join_shingle_sets(anchors, sets).join(
        anchor_sets.toDF("anchor", "central"), "anchor"
    )
    overlap = F.size(array_intersect("shingles", "central")).cast("bigint")
    size = F.size("shingles").cast("bigint")
    is_core = _meets_threshold(threshold, overlap, size + F.size("central"))
    members = materialize(
        anchor_pairs.select(
            "node", "anchor", is_core.alias("is_core"), size.alias("size")
        )
    )
    num_blocks = ceil(F.sum(col("size") + SET_OVERHEAD) / block_shingles).alias(
        "blocks"
    )
    block_counts = materialize(members.groupBy("anchor", "is_core").agg(num_blocks))
    return materialize(
        members.join(block_counts, ["anchor", "is_core"]).select(
            "node",
            struct("anchor", "is_core", "blocks").alias("home"),
            pmod(xxhash64("node"), "blocks").alias("block"),
        )
    )


def _find_candidate_group_pairs(
    assignments: DataFrame, index: DataFrame, probes: DataFrame
) -> DataFrame:
    """Return group pairs ``a <= b`` whose probes find each other, as matching sets always do."""

    def get_group_postings(postings: DataFrame, output_col: str) -> DataFrame:
        return (
            postings.join(assignments, "node")
            .select(*_POSTING_LIST_KEYS, col("home").alias(output_col))
            .distinct()
        )

    probe_group = col("seeker")
    index_group = col("found")
    return (
        get_group_postings(probes, "seeker")
        .join(get_group_postings(index, "found"), _POSTING_LIST_KEYS)
        .groupBy(
            least(probe_group, index_group).alias("a"),
            greatest(probe_group, index_group).alias("b"),
        )
        .agg(
            (
                bool_or(probe_group <= index_group)
                & bool_or(probe_group >= index_group)
            ).alias("is_mutual")
        )
        .filter("is_mutual")
        .select("a", "b")
    )


def _build_block_pairs(
    sets: DataFrame, assignments: DataFrame, group_pairs: DataFrame
) -> DataFrame:
    """Return one row per pair of blocks to compare, with the shingle sets of both."""
    candidate_groups = group_pairs.select(explode(array("a", "b")).alias("home"))
    members = materialize(
        assignments.join(materialize(candidate_groups.distinct()), "home")
    )
    blocks = materialize(
        _join_shingle_sets(members, sets)
        .groupBy("home", "block")
        .agg(collect_list(struct("node", "shingles")).alias("members"))
    )
    block_pairs = group_pairs
    for side in "ab":
        block_ids = sequence(lit(0), col(f"{side}.blocks") - 1)
        block_pairs = block_pairs.withColumn(f"block_{side}", explode(block_ids))
    block_pairs = block_pairs.filter(
        (col("a") != col("b")) | (col("block_a") <= col("block_b"))
    )
    for side in "ab":
        join_keys = [side, f"block_{side}"]
        block_pairs = block_pairs.join(
            blocks.toDF(*join_keys, f"members_{side}"), join_keys
        )
    is_diagonal = (col("a") == col("b")) & (col("block_a") == col("block_b"))
    return block_pairs.select(
        "members_a", "members_b", is_diagonal.alias("is_diagonal")
    )


def _join_shingle_sets(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Join materialized ``nodes`` to their shingles, Bloom-filtering other sets before the shuffle."""
    return sets.filter(bloom_might_contain(col("node"), nodes.select("node"))).join(
        nodes, "node"
    )


def _compare_block_pairs(
    threshold: Fraction, every_link: bool, batches: Batches
) -> Batches:
    for batch in batches:
        edges = [
            _find_edges_between(
                left.values, right.values, is_diagonal.as_py(), threshold, every_link
            )
            for left, right, is_diagonal in zip(*batch.columns)
        ]
        a, b = map(np.concatenate, zip(*edges))
        yield pa.record_batch({"a": a, "b": b})


def _find_edges_between(
    left: pa.StructArray,
    right: pa.StructArray,
    is_diagonal: bool,
    threshold: Fraction,
    every_link: bool,
) -> tuple[np.ndarray, np.ndarray]:
    left_sets, right_sets = (
        to_shingle_runs(side.field("shingles")) for side in (left, right)
    )
    size_sum = left_sets.sizes[:, None] + right_sets.sizes
    is_match = _meets_threshold(
        threshold, _compute_intersection_sizes(left_sets, right_sets), size_sum
    )
    rows, columns = np.nonzero(np.triu(is_match, 1) if is_diagonal else is_match)
    a = left.field("node").to_numpy()[rows]
    b = right.field("node").to_numpy()[columns]
    return (a, b) if every_link else spanning_edges(a, b)


def _compute_intersection_sizes(left: Runs, right: Runs) -> np.ndarray:
    """Return the matrix of intersection sizes between each left set and each right set."""
    codes = factorize(np.concatenate([left.values, right.values]))
    codes_by_side = np.split(codes, [len(left.values)])
    is_shared = np.logical_and(
        *(np.bincount(side, minlength=codes.max() + 1) for side in codes_by_side)
    )
    code_to_column = np.where(is_shared, is_shared.cumsum() - 1, -1)
    coordinates = [
        (sizes_to_parent_indices(sets.sizes), code_to_column[side])
        for sets, side in zip((left, right), codes_by_side)
    ]
    overlaps = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    for start in range(0, is_shared.sum(), MATRIX_COLUMNS):
        width = min(MATRIX_COLUMNS, is_shared.sum() - start)
        matrices = [np.zeros((height, width), np.float32) for height in overlaps.shape]
        for matrix, (rows, columns) in zip(matrices, coordinates):
            in_chunk = (columns >= start) & (columns < start + width)
            matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps


def _meets_threshold(
    threshold: Fraction, overlap: Column | np.ndarray, size_sum: Column | np.ndarray
):
    """Check the Jaccard threshold, given two sets' intersection size and the sum of their sizes."""
    return (
        overlap * (threshold.denominator + threshold.numerator)
        >= size_sum * threshold.numerator
    )
