"""Traversal of parent-child hierarchies of any depth, tolerating missing parents and cycles.

Pointer jumping doubles the distance covered in each iteration, so a chain of length d takes about
log2(d) joins. The state has one row per node, never one per ancestor-descendant pair, and is
materialized after each iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from tablewright.functions.numbers import WIDE_INTEGER_TYPE
from tablewright.operators.joins import join_group_aggregates
from tablewright.scratch import materialize


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` from every unique ``id`` and return ``id, status, top, depth``.

    The status is ``complete`` if the chain ends at a node with a null parent, ``broken`` if it
    ends at a node whose parent does not exist, and ``cycle`` if it never ends. ``top`` is the
    terminal node and ``depth`` the distance to it; both are null for nodes in or below a cycle.
    """
    status = col("status")
    ids = nodes.select(col("id").alias("found"))
    end_status = when(col("parent").isNull(), "complete").when(
        col("found").isNull(), "broken"
    )
    chains = materialize(
        nodes.join(ids, coalesce("parent", "id") == col("found"), "left").select(
            "id",
            end_status.alias("status"),
            when(end_status.isNull(), col("parent")).otherwise(col("id")).alias("top"),
            end_status.isNull().cast("bigint").alias("depth"),
        )
    )

    # Each iteration resolves at least one remaining acyclic chain, so stop when progress stalls.
    prev_unresolved = None
    while (num_unresolved := chains.filter(status.isNull()).count()) not in (
        0,
        prev_unresolved,
    ):
        prev_unresolved = num_unresolved
        pending_df = chains.filter(status.isNull()).alias("lower")
        ancestors = chains.alias("upper")
        extended_df = pending_df.join(
            ancestors, col("lower.top") == col("upper.id")
        ).select(
            "lower.id",
            "upper.status",
            "upper.top",
            (col("lower.depth") + col("upper.depth")).alias("depth"),
        )
        chains = materialize(chains.filter(status.isNotNull()).unionByName(extended_df))

    return chains.select(
        "id",
        coalesce(status, lit("cycle")).alias("status"),
        *[when(status.isNotNull(), col(name)).alias(name) for name in ("top", "depth")],
    )


def sum_descendants(nodes: DataFrame) -> DataFrame:
    """Count the descendants of every unique ``id`` via ``parent`` links and sum their weights.

    Returns ``id, descendants, descendant_weight``, excluding the node itself. ``weight`` must be
    an integer. Each descendant is counted once, even in a cycle.
    """
    weight = coalesce("weight", lit(0)).cast(WIDE_INTEGER_TYPE)
    state = nodes.select(
        "id",
        weight.alias("own_weight"),
        col("parent").alias("jump"),
        lit(1).cast("bigint").alias("size"),
        weight.alias("weight"),
        col("id").alias("lowest"),
    )

    # The set of jump targets shrinks until only cycle members remain. Keep iterating until they
    # converge on the minimum ID in their cycle, which then identifies the cycle.
    prev_reached = None
    while True:
        state = materialize(_pointer_jump_step(state))
        num_reached, num_updated = (
            state.filter("reached").agg(count("*"), count_if("lowered")).first()
        )
        if num_reached in (0, prev_reached) and not num_updated:
            break
        prev_reached = num_reached

    totals = state.filter(~col("reached")).select("id", "own_weight", "size", "weight")
    if num_reached:
        totals = totals.unionByName(_aggregate_cycle_totals(state))
    return totals.select(
        "id",
        (col("size") - 1).alias("descendants"),
        (col("weight") - col("own_weight")).cast("bigint").alias("descendant_weight"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of the undirected edges ``a, b`` and return ``id, component``.

    Each component is identified by its minimum ID, and that node is omitted from the result. Each
    iteration attaches every node to its smallest neighbour and contracts the resulting trees.
    """
    members = edges.select(col("a").alias("id"), col("a").alias("component")).limit(0)
    while True:
        canonical_edges = edges.select(
            greatest("a", "b").alias("a"), least("a", "b").alias("b")
        )
        edges = materialize(canonical_edges.filter(col("a") != col("b")).distinct())
        if edges.isEmpty():
            return members
        candidates = edges.union(edges.select("b", lit(None))).toDF("id", "parent")
        forest = candidates.groupBy("id").agg(F.min("parent").alias("parent"))
        trees = resolve_roots(materialize(forest))
        roots = trees.filter(col("depth") > 0).select(
            "id", col("top").alias("component")
        )
        members = _replace_with_root_ids(members, "component", roots).unionByName(roots)
        edges = _replace_with_root_ids(
            _replace_with_root_ids(edges, "a", roots), "b", roots
        )


def _pointer_jump_step(state: DataFrame) -> DataFrame:
    """Extend each node's subtree totals from depth < k to depth < 2k.

    ``jump`` is the k-th ancestor, and ``lowest`` is the minimum ID on the path before it.
    """
    has_ancestor = col("jump").isNotNull()
    incoming_totals = (
        state.filter(has_ancestor)
        .groupBy(col("jump").alias("id"))
        .agg(F.sum("size").alias("more_size"), F.sum("weight").alias("more_weight"))
    )
    ancestors = state.select("id", "jump", "lowest").toDF(
        "landing", "next_jump", "next_lowest"
    )
    return (
        # Join nodes without a jump target to themselves to avoid skew on null join keys.
        state.join(ancestors, coalesce("jump", "id") == col("landing"), "left")
        .join(incoming_totals, "id", "left")
        .select(
            "id",
            "own_weight",
            col("next_jump").alias("jump"),
            (col("size") + zeroifnull("more_size")).alias("size"),
            (col("weight") + zeroifnull("more_weight"))
            .cast(WIDE_INTEGER_TYPE)
            .alias("weight"),
            least("lowest", "next_lowest").alias("lowest"),
            col("more_size").isNotNull().alias("reached"),
            (col("next_lowest") < col("lowest")).alias("lowered"),
        )
    )


def _aggregate_cycle_totals(state: DataFrame) -> DataFrame:
    """Assign each cycle member the totals over its cycle and all of the cycle's descendants."""
    cycle_members = state.filter("reached").select("id", "own_weight", "lowest")
    incoming_totals = (
        state.filter(col("jump").isNotNull())
        .groupBy(col("jump").alias("id"))
        .agg(count("*").alias("size"), F.sum("own_weight").alias("weight"))
    )
    cycle_totals = (
        incoming_totals.join(cycle_members, "id")
        .groupBy("lowest")
        .agg(F.sum("size").alias("size"), F.sum("weight").alias("weight"))
    )
    return join_group_aggregates(cycle_members, cycle_totals, ["lowest"]).drop("lowest")


def _replace_with_root_ids(df: DataFrame, id_col: str, roots: DataFrame) -> DataFrame:
    joined_df = df.join(roots.toDF(id_col, "_root"), id_col, "left")
    return joined_df.withColumn(id_col, coalesce("_root", id_col)).select(*df.columns)
