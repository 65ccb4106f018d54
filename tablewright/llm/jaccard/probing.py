"""Build the inverted segment index in Spark and select the cheapest probes for each set.

A posting list is keyed by ``signature`` and ``whole``. It contains the sets that have a segment
with that signature, either intact or after one deletion. Posting lists are only counted and joined,
never collected, so they can be arbitrarily long.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, inline, lit, struct

from tablewright.llm.arrays import Runs, chunk_by_weight, factorize
from tablewright.llm.batches import Batches, map_batches
from tablewright.llm.jaccard.segments import Segments, allocate_probes
from tablewright.llm.tables import materialize

MAX_ENTRIES_PER_BATCH = 1 << 18


def find_candidate_sets(sketches: DataFrame) -> DataFrame:
    """Return the ``set_id`` and ``private`` segment count of each set that may have a match.

    A segment is private if no other set has it. A set that can spend all its probes on private
    segments has no match. This typically prunes most sets before deletion neighbourhoods are built.
    """
    visits = sketches.select("set_id", inline("visits"))
    private_segments = (
        visits.select("set_id", "band", explode("signatures").alias("signature"))
        .groupBy("signature", "band")
        .agg(count("*").alias("holders"), F.min("set_id").alias("set_id"))
        .filter(col("holders") == 1)
        .select("set_id", "band", lit(0).alias("needed"), lit(1).alias("private"))
    )
    return (
        visits.select("set_id", "band", "needed", lit(0).alias("private"))
        .union(private_segments)
        .groupBy("set_id", "band")
        .agg(F.sum("needed").alias("needed"), F.sum("private").alias("private"))
        .filter(col("private") < col("needed"))
        .groupBy("set_id")
        .agg(F.min("private").alias("private"))
    )


def build_index(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build the index: one row per ``node`` and posting list, with its ``band`` and ``segment``.

    ``n_whole`` and ``first_whole`` are the length and smallest node of the signature's whole-segment
    posting list. Deletion variants that match no whole segment yield no candidates and are dropped.
    """
    # Columns shared by a node's entries come last, so the shuffle compresses them as a single run.
    schema = "signature bigint, segment int, node bigint, needed int, band int, whole boolean"
    whole_entries = map_batches(
        sets, partial(_generate_index_entries, threshold, False), schema
    )
    posting_stats = materialize(
        whole_entries.groupBy("signature").agg(
            count("*").alias("n_whole"), F.min("node").alias("first_whole")
        )
    )
    entries = map_batches(
        sets, partial(_generate_index_entries, threshold, True), schema
    )
    return materialize(entries.join(posting_stats, "signature"))


def choose_probes(index: DataFrame) -> DataFrame:
    """Return the posting lists each ``node`` probes that yield candidates, with its ``anchor``."""
    deletion_counts = (
        index.filter(~col("whole"))
        .groupBy("signature")
        .agg(count("*").alias("n_short"))
    )
    entry = struct("segment", "signature", "whole", "n_whole", "first_whole", "n_short")
    # A group holds at most one entry per segment and shingle of a single document.
    visits = (
        index.join(materialize(deletion_counts), "signature", "left")
        .fillna(0, ["n_short"])
        .repartition("node")
        .groupBy("node", "band", "needed")
        .agg(collect_list(entry).alias("entries"))
    )
    schema = "signature bigint, node bigint, anchor bigint, whole boolean"
    return materialize(map_batches(visits, _select_cheapest_probes, schema))


def to_shingle_runs(shingle_lists: pa.ListArray) -> Runs:
    """Convert an Arrow column of shingle sets to ``Runs``."""
    offsets = shingle_lists.offsets.to_numpy().astype(np.int64)
    return Runs(
        shingle_lists.flatten().to_numpy().view(np.uint64), offsets - offsets[0]
    )


def _generate_index_entries(
    threshold: Fraction, with_deletions: bool, batches: Batches
) -> Batches:
    for sets in _split_by_list_length(batches, "shingles"):
        segments = Segments(to_shingle_runs(sets["shingles"]), threshold)
        visit_ids = segments.visits
        segment_metadata = pa.record_batch(
            {
                "segment": segments.numbers.astype(np.int32),
                "node": sets["node"].take(segments.owners[visit_ids]),
                "needed": segments.needed[visit_ids].astype(np.int32),
                "band": segments.bands[visit_ids].astype(np.int32),
            }
        )
        yield _build_postings(segment_metadata, segments.signatures, whole=True)
        if with_deletions:
            segment_ids, signatures = segments.deletions()
            yield _build_postings(
                segment_metadata.take(segment_ids), signatures, whole=False
            )


def _build_postings(
    batch: pa.RecordBatch, signatures: np.ndarray, whole: bool
) -> pa.RecordBatch:
    postings = batch.add_column(0, "signature", pa.array(signatures))
    return postings.append_column("whole", pa.repeat(whole, len(batch)))


def _select_cheapest_probes(batches: Batches) -> Batches:
    for visits in _split_by_list_length(batches, "entries"):
        entries = visits["entries"].flatten().flatten()
        segment, signature, whole, n_whole, first_whole, n_deletions = map(
            np.asarray, entries
        )
        visit_ids = visits["entries"].value_parent_indices().to_numpy()
        segment = factorize(visit_ids << 32 | segment)
        # Each lookup is (probe index, whether it reads the whole-segment posting list, cost).
        lookups = [
            (0, True, np.where(whole, n_whole - 1, 0)),
            (1, True, np.where(whole, 0, n_whole)),
            (1, False, np.where(whole, n_deletions, 0)),
        ]
        costs = np.zeros((segment.max() + 1, 2), np.int64)
        for probe, _, cost in lookups:
            np.add.at(costs[:, probe], segment, cost)
        segment_to_visit = np.zeros(len(costs), np.int64)
        segment_to_visit[segment] = visit_ids
        probe_counts = allocate_probes(
            costs, segment_to_visit, visits["needed"].to_numpy()
        )[segment]
        anchors = _select_anchors(visit_ids, first_whole, whole & (n_whole > 1))
        nodes = pa.record_batch({"node": visits["node"], "anchor": anchors})
        for probe, reads_whole, cost in lookups:
            selected = np.flatnonzero((probe_counts > probe) & (cost > 0))
            yield _build_postings(
                nodes.take(visit_ids[selected]), signature[selected], reads_whole
            )


def _select_anchors(
    visit_ids: np.ndarray, min_nodes: np.ndarray, is_shared: np.ndarray
) -> np.ndarray:
    """For each (set, band) visit, return the most frequent minimum node of its shared segments.

    Segments count whether or not they are probed. The long posting lists that probes avoid are
    shared by an entire cluster, so its members select the same anchor regardless of its size.
    """
    pair_codes = factorize(visit_ids << 32 | factorize(min_nodes))
    order = np.lexsort(
        (min_nodes, -np.bincount(pair_codes, is_shared)[pair_codes], visit_ids)
    )
    return min_nodes[order[np.flatnonzero(np.diff(visit_ids, prepend=-1))]]


def _split_by_list_length(batches: Batches, list_col: str) -> Batches:
    for batch in batches:
        for chunk in chunk_by_weight(
            batch[list_col].value_lengths().to_numpy(), MAX_ENTRIES_PER_BATCH
        ):
            yield batch[chunk]
