"""Find and remove documents that contain benchmark items.

The benchmark is indexed in blocks of bounded size. Each block's index is broadcast and matched in
one scan of the documents, which are never shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, octet_length, size, xxhash64

from tablewright.llm.arrays import list_array, sizes_to_offsets, struct_array
from tablewright.llm.batches import map_text_batches, text_or_empty
from tablewright.llm.containment_index import ContainmentIndex
from tablewright.llm.tables import materialize
from tablewright.operators.windows import RunningSum, with_window_columns

# Per-item overhead of the MinHash values, counted toward the block size.
ITEM_OVERHEAD_BYTES = 256
BLOCK_BYTES = 16 << 20

_MATCHES_TYPE = (
    "array<struct<item_id: bigint, shared_shingles: bigint, item_shingles: bigint>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item.

    The columns are ``doc_id``, ``item_id``, ``shared_shingles``, ``item_shingles`` and
    ``containment``, the fraction of the item's distinct shingles that occur anywhere in the text.
    Containment is at least ``threshold``. A passage exactly at the threshold is missed with
    probability at most ``miss_rate``, and a more complete copy far less often. Matches whose
    shingles are scattered across a text may be missed.

    Words are case-insensitive sequences of letters and digits. An item with fewer than
    ``shingle_words`` words matches only a text with exactly those words. Texts and items that are
    null or have no words never match. Duplicate documents are each reported, while items are
    deduplicated. Null IDs are reported as null, and other columns are ignored.
    """
    match_columns = _iter_match_columns(
        benchmark, shingle_words, threshold, miss_rate, block_bytes
    )
    match_dfs = [
        materialize(docs.select("doc_id", inline(matches))) for matches in match_columns
    ]
    containment = col("shared_shingles") / col("item_shingles")
    return reduce(DataFrame.union, match_dfs).withColumn("containment", containment)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would report, leaving all columns unchanged."""
    match_columns = _iter_match_columns(
        benchmark, shingle_words, threshold, miss_rate, block_bytes
    )
    clean_df = docs.filter(size(next(match_columns)) == 0)
    for matches in match_columns:
        # Materialize the remaining rows so a task never holds several block indexes at once.
        clean_df = materialize(clean_df).filter(size(matches) == 0)
    return clean_df


def _iter_match_columns(
    benchmark: DataFrame,
    shingle_words: int,
    threshold: float,
    miss_rate: float,
    block_bytes: int,
) -> Iterator[Column]:
    """Yield a column of per-text matches for each benchmark block. Always yields at least one."""
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("threshold must lie in (0, 1] and miss_rate in (0, 1)")
    spark = benchmark.sparkSession
    items_df = materialize(
        benchmark.select(col("item_id").cast("bigint"), text_or_empty().alias("text"))
        .distinct()
        .withColumn(
            "bytes", octet_length("text") + lit(ITEM_OVERHEAD_BYTES).cast("bigint")
        )
        .withColumn("ticket", xxhash64("item_id", "text"))
    )
    cumulative_df = materialize(
        with_window_columns(items_df, [], ["ticket"], through=RunningSum("bytes"))
    )
    total_bytes = cumulative_df.agg(F.max("through")).first()[0] or 1
    for block in range(math.ceil(total_bytes / block_bytes)):
        in_block = col("through").between(
            block * block_bytes + 1, (block + 1) * block_bytes
        )
        table = cumulative_df.filter(in_block).select("item_id", "text").toArrow()
        item_ids, texts = (column.combine_chunks() for column in table.columns)
        index = ContainmentIndex(texts, shingle_words, threshold, miss_rate)
        broadcast_index = spark.sparkContext.broadcast((index, item_ids))
        yield map_text_batches(
            spark,
            partial(_find_matches, broadcast_index),
            _MATCHES_TYPE,
            text_or_empty(),
        )


def _find_matches(shared: Broadcast, texts: pa.Array) -> pa.Array:
    index, item_ids = shared.value
    text_indices, item_indices, overlaps = (
        np.array(list(index.search(texts)), np.int64).reshape(-1, 3).T
    )
    matches = struct_array(
        item_id=item_ids.take(item_indices),
        shared_shingles=overlaps,
        item_shingles=index.sizes[item_indices],
    )
    return list_array(
        matches, sizes_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    )
