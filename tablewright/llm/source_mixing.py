"""Mix sources to target weights using systematic sampling.

Each source is assigned a target word count, which determines the expected number of copies of each
of its documents. A running sum of expected copies is computed per source and shifted by one random
offset. A document is emitted once for each integer boundary the sum crosses at its row, so its copy
count is its expected value rounded up or down. Documents are sorted by size so that rounding errors
cancel out: each source deviates from its target by less than the size of its longest document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from tablewright.functions.values import finite_or_null
from tablewright.llm.batches import text_or_empty
from tablewright.llm.tables import materialize
from tablewright.llm.words import WORD_PATTERN
from tablewright.operators.joins import join_on, join_group_aggregates
from tablewright.operators.slicing import MIN_SLICE_ROWS_CONF
from tablewright.operators.windows import RowNumber, RunningSum, with_window_columns
from tablewright.session import changed_setting

# Expected copies are summed in fixed point (units of 1 / COPY_SCALE) to be order-independent.
COPY_SCALE = 1 << 24
# Minimum documents per slice when a source's running sum is split across tasks.
MIN_SLICE_ROWS = 1_000

_DOCUMENT_KEYS = ["doc_id", "source", "text_hash"]


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin.

    Sources are ordered by code point, nulls last.
    """
    sources = materialize(docs.select(col("source").cast("string")).distinct())
    numbered = with_window_columns(sources, [], ["source"], number=RowNumber())
    cycle_index = ((col("number") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", get(lit(list(map(float, cycle))), cycle_index).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_words: float | None = None,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row of ``docs`` to sample, without shuffling the text.

    ``total_words`` (default: the word count of ``docs``) is allocated to sources in proportion to
    their ``weight`` in ``weights``. Each target is capped at ``max_copies`` times the source size,
    and the excess is redistributed by weight. Sources without a positive weight get a zero target,
    and duplicate weight entries for a source are summed. Null is treated as a regular source.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` in words, the source's
    ``source_size`` and ``target``, ``copies``, and the sampled word count ``taken``. Null text has
    size 0. Rows with the same id, source and text are sampled together and get the same copy count.
    Other columns are ignored. The result for a seed is independent of input order and partitioning.
    """
    copy_counts = _sample_copy_counts(docs, weights, total_words, max_copies, seed)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return _replicate_rows(copy_counts, col("rows")).select(
        "doc_id", "source", "size", "source_size", "target", "copies", sampled_words
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_words: float | None = None,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` using the same copy counts as ``plan_mix``, preserving all columns."""
    copy_counts = _sample_copy_counts(docs, weights, total_words, max_copies, seed)
    nonzero_counts = materialize(
        copy_counts.filter(col("copies") > 0).select(*_DOCUMENT_KEYS, "copies")
    )
    keyed_docs = docs.select(*_document_key_columns(), struct("*").alias("row"))
    sampled_docs = join_on(keyed_docs, nonzero_counts, _DOCUMENT_KEYS, null_safe=True)
    return _replicate_rows(sampled_docs, col("copies")).select("row.*")


def _sample_copy_counts(
    docs: DataFrame,
    weights: DataFrame,
    total_words: float | None,
    max_copies: int,
    seed: int,
) -> DataFrame:
    """Return each distinct document with its input row count (``rows``) and ``copies`` per row."""
    word_count = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint").alias("size")
    )
    distinct_docs = materialize(
        docs.groupBy(*_document_key_columns(), word_count).agg(count("*").alias("rows"))
    )
    source_size = F.sum(col("size") * col("rows")).alias("source_size")
    targets = _targets(
        distinct_docs.groupBy("source").agg(source_size),
        weights,
        total_words,
        max_copies,
    )
    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0))
    sampling_rates = targets.withColumn(
        "expected", F.round(expected_copies * COPY_SCALE).cast("bigint")
    )
    docs_with_rates = materialize(
        join_group_aggregates(distinct_docs, sampling_rates, ["source"])
    )

    with changed_setting(docs.sparkSession, MIN_SLICE_ROWS_CONF, str(MIN_SLICE_ROWS)):
        running_totals = with_window_columns(
            docs_with_rates,
            ["source"],
            ["size", "doc_id", "text_hash"],
            through=RunningSum("expected"),
        )
    interval_end = col("through") + pmod(xxhash64(lit(seed), "source"), lit(COPY_SCALE))
    copies = _whole_copies(interval_end) - _whole_copies(interval_end - col("expected"))
    return running_totals.withColumn("copies", copies)


def _targets(
    sources: DataFrame, weights: DataFrame, total_words: float | None, max_copies: int
) -> DataFrame:
    """Allocate the word budget by water-filling: each source gets ``min(cap, level * weight)``.

    The level is chosen to exhaust the budget. As it rises, sources reach their caps in order of
    ``cap / weight``. Treating any prefix of that order as capped and dividing the remaining budget
    among the other sources gives a lower bound on the level, which is exact for the correct prefix.
    The level is therefore a maximum over running sums, regardless of the number of sources.
    """
    weight = finite_or_null(col("weight").cast("double"))
    source_weights = (
        weights.filter(weight > 0).groupBy("source").agg(F.sum(weight).alias("weight"))
    )
    weighted_sources = materialize(
        join_on(sources, source_weights, ["source"], "left", null_safe=True)
        .withColumn("cap", col("source_size") * max_copies)
        .withColumn("full_at", col("cap") / col("weight"))
    )
    corpus_words, total_weight = weighted_sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    running_totals = with_window_columns(
        weighted_sources.filter(col("weight").isNotNull()),
        [],
        ["full_at", "source"],
        caps=RunningSum("cap"),
        weights=RunningSum("weight"),
    )
    word_budget = corpus_words if total_words is None else total_words
    remaining_words = lit(word_budget) - (col("caps") - col("cap"))
    remaining_weight = lit(total_weight) - (col("weights") - col("weight"))
    level = (
        running_totals.agg(
            F.max(try_divide(remaining_words, remaining_weight))
        ).first()[0]
        or 0.0
    )
    target = least(col("cap").cast("double"), level * coalesce("weight", lit(0.0)))
    return weighted_sources.select("source", "source_size", target.alias("target"))


def _document_key_columns() -> list[Column]:
    source = col("source").cast("string").alias("source")
    return [col("doc_id"), source, xxhash64(text_or_empty()).alias("text_hash")]


def _whole_copies(scaled_copies: Column) -> Column:
    return call_function("div", scaled_copies, lit(COPY_SCALE))


def _replicate_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row ``num_copies`` (>= 1) times, exploding in two steps to bound array size."""
    chunk_size = 1 << 16
    chunks = df.withColumn(
        "lot", explode(sequence(lit(0), num_copies - 1, lit(chunk_size)))
    )
    last_index = least(num_copies, col("lot") + chunk_size) - 1
    return chunks.withColumn("lot", explode(sequence("lot", last_index))).drop("lot")
