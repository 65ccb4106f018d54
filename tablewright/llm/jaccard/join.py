"""Find, cluster and drop near-duplicate documents.

Each document is represented by its set of shingles of ``shingle_words`` words, after ASCII
lowercasing and splitting on whitespace; a shorter text is a single shingle. Shingles are identified
by 64-bit hashes. Two documents match if their Jaccard similarity is at least ``threshold``, and
there are no false negatives.

Identical texts are deduplicated first. ``segments`` explains why probing the index built in
``probing`` finds every match, and ``verification`` compares the resulting candidates.

In all functions, a text that is null or has no words matches nothing, not even an identical text.
Repeated rows are treated as ordinary duplicates. A row with a null ``doc_id`` can match others, but
null never identifies a group that has a non-null id. Empty input produces empty output.
"""

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    least,
    lit,
    monotonically_increasing_id,
    sha2,
    shiftleft,
    struct,
    unhex,
    when,
)

from tablewright.llm.arrays import Runs, list_array, sizes_to_offsets, struct_array
from tablewright.llm.batches import map_text_batches, text_or_empty
from tablewright.llm.jaccard.components import connected_components
from tablewright.llm.jaccard.probing import (
    build_index,
    choose_probes,
    find_candidate_sets,
)
from tablewright.llm.jaccard.segments import Segments
from tablewright.llm.jaccard.verification import find_verified_edges
from tablewright.llm.tables import materialize, stored_briefly
from tablewright.llm.words import Words
from tablewright.operators.joins import join_on
from tablewright.operators.membership import bloom_might_contain

BLOCK_SHINGLES = 1 << 17

_SKETCH_TYPE = """
    n_shingles bigint, visits array<struct<band: int, needed: int, signatures: array<bigint>>>
"""
# Set ids fit in this many bits as long as there are fewer than a million partitions.
_ID_BITS = 53


class SimilarPairs(NamedTuple):
    """All matching pairs, with identical texts represented by their smallest ``doc_id``."""

    membership: DataFrame
    """One row per document: ``doc_id``, ``n_shingles`` and its ``representative``."""
    pairs: DataFrame
    """One row per matching pair of distinct texts: their representatives ``doc_id <= other_id``."""


def similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> SimilarPairs:
    """Find all matching pairs in ``docs`` by comparing full texts. Other columns are ignored."""
    texts, edges = _link(
        docs, shingle_words, threshold, block_shingles, every_link=True
    )
    id_lookup = texts.select("node", "first_id")
    pairs = edges.join(id_lookup.toDF("a", "id_a"), "a").join(
        id_lookup.toDF("b", "id_b"), "b"
    )
    is_swapped = col("id_a") > col("id_b")
    return SimilarPairs(
        _join_to_documents(docs, texts, "first_id", "representative"),
        pairs.select(
            when(is_swapped, col("id_b")).otherwise(col("id_a")).alias("doc_id"),
            when(is_swapped, col("id_a")).otherwise(col("id_b")).alias("other_id"),
        ),
    )


def similarity_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's smallest id) per row.

    This is cheaper than ``similar_pairs``, since sets known to be connected are not compared.
    Other columns are ignored.
    """
    components = _assign_components(
        *_link(docs, shingle_words, threshold, block_shingles, every_link=False)
    )
    return _join_to_documents(docs, components, "leader.first_id", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep one row with the smallest ``doc_id`` per component, leaving all columns unchanged."""
    components = _assign_components(
        *_link(docs, shingle_words, threshold, block_shingles, every_link=False)
    )
    rows = docs.select(
        _digest(), col("doc_id").alias("first_id"), struct("*").alias("row")
    )
    join_keys = ["digest", "first_id"]
    key_counts = materialize(rows.groupBy(*join_keys).agg(count("*").alias("uses")))
    has_leader_id = col("first_id").eqNullSafe(col("leader.first_id"))
    should_keep = has_leader_id & (col("digest") == col("leader.digest")) | (
        col("n_shingles") == 0
    )
    retained_keys = materialize(
        key_counts.join(components.drop("first_id"), "digest")
        .filter(should_keep)
        .select(*join_keys, "uses")
    )

    def filter_by_keys(keys: DataFrame) -> DataFrame:
        return join_on(rows, keys, join_keys, "left_semi", null_safe=True)

    result = filter_by_keys(retained_keys.filter(col("uses") == 1))
    if not (duplicate_keys := retained_keys.filter(col("uses") > 1)).isEmpty():
        result = result.union(filter_by_keys(duplicate_keys).dropDuplicates(join_keys))
    return result.select("row.*")


def _link(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    block_shingles: int,
    every_link: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct texts, with a ``node`` for each candidate, and the similarity edges."""
    if not (0 < threshold <= 1 and shingle_words >= 1):
        raise ValueError("threshold must lie in (0, 1] and shingle_words be positive")
    spark = docs.sparkSession
    threshold_ratio = Fraction(threshold).limit_denominator(10_000)
    texts = _deduplicate_texts(docs, shingle_words, threshold_ratio)

    candidate_keys = texts.filter(col("node").isNotNull()).select(
        "digest", "first_id", "node"
    )
    rows = docs.select(
        _digest(), col("doc_id").alias("first_id"), text_or_empty().alias("text")
    )
    rows = rows.filter(
        bloom_might_contain(col("first_id"), candidate_keys.select("first_id"))
    )
    candidates = join_on(rows, candidate_keys, ["digest", "first_id"], null_safe=True)
    shingles = map_text_batches(
        spark, partial(_shingles, shingle_words), "array<bigint>", col("text")
    )
    sets = materialize(
        candidates.dropDuplicates(["node"]).select("node", shingles.alias("shingles"))
    )

    index = build_index(sets, threshold_ratio)
    probes = choose_probes(index)
    return texts, find_verified_edges(
        sets, index, probes, threshold_ratio, block_shingles, every_link
    )


def _deduplicate_texts(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return ``digest``, ``first_id``, ``n_shingles`` and ``node`` for each distinct text.

    ``node`` is null for texts pruned because they cannot match any other.
    """
    sketch_fn = partial(_compute_sketches, shingle_words, threshold)
    sketch = map_text_batches(
        docs.sparkSession, sketch_fn, _SKETCH_TYPE, text_or_empty()
    )
    distinct = (
        docs.select("doc_id", _digest(), sketch.alias("sketch"))
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), first("sketch").alias("sketch"))
        .select(
            "digest",
            "first_id",
            "sketch.*",
            monotonically_increasing_id().alias("set_id"),
        )
    )
    with stored_briefly(distinct) as sketches:
        texts = sketches.drop("visits").join(
            find_candidate_sets(sketches), "set_id", "left"
        )
        # Within a cluster, the set with the fewest private segments gets the smallest node id.
        private_count = when(col("private").isNotNull(), least("private", lit(1023)))
        node = shiftleft(private_count, _ID_BITS) + col("set_id")
        return materialize(
            texts.select("digest", "first_id", "n_shingles", node.alias("node"))
        )


def _assign_components(texts: DataFrame, edges: DataFrame) -> DataFrame:
    """Annotate each text with the ``first_id`` and ``digest`` of its component's ``leader``."""
    sort_key = struct(
        col("first_id").isNull().alias("is_unnamed"), "first_id", "digest"
    )
    members = materialize(texts.join(connected_components(edges), "node"))
    leaders = materialize(members.groupBy("root").agg(F.min(sort_key).alias("leader")))
    leader_lookup = members.join(leaders, "root").select("digest", "leader")
    return materialize(
        texts.join(leader_lookup, "digest", "left").withColumn(
            "leader", coalesce("leader", sort_key)
        )
    )


def _join_to_documents(
    docs: DataFrame, texts: DataFrame, group_col: str, output_col: str
) -> DataFrame:
    group_id = when(col("n_shingles") > 0, col(group_col)).otherwise(col("doc_id"))
    rows = docs.select("doc_id", _digest()).join(texts, "digest")
    return rows.select("doc_id", "n_shingles", group_id.alias(output_col))


def _digest() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("digest")


def _build_shingle_sets(shingle_words: int, texts: pa.Array) -> Runs:
    return Words.of(pc.ascii_lower(texts)).shingles(shingle_words).as_sets()


def _shingles(shingle_words: int, texts: pa.Array) -> pa.Array:
    values, offsets = _build_shingle_sets(shingle_words, texts)
    return list_array(values.view(np.int64), offsets)


def _compute_sketches(
    shingle_words: int, threshold: Fraction, texts: pa.Array
) -> pa.Array:
    sets = _build_shingle_sets(shingle_words, texts)
    segments = Segments(sets, threshold)
    visits = struct_array(
        band=segments.bands.astype(np.int32),
        needed=segments.needed.astype(np.int32),
        signatures=list_array(segments.signatures, segments.offsets),
    )
    visit_offsets = sizes_to_offsets(np.bincount(segments.owners, minlength=len(texts)))
    return struct_array(n_shingles=sets.sizes, visits=list_array(visits, visit_offsets))
