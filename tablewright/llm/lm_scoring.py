"""Text scoring with a hashed maximum-entropy language model trained on the corpus.

Texts are lowercased (ASCII only), split on whitespace and terminated with an end token. A token's
probability is the probability of its ``ClassSoftmax`` output, given n-gram and skip-gram features,
times its probability within that output. Frequent tokens have a dedicated output. The rest are
hashed by suffix into shared outputs and weighted by their smoothed counts.

Counts for the full vocabulary stay in a distributed table. Only a bounded set of the most frequent
tokens (the head) is broadcast. Each text's rare tokens are joined to the table, so frequent tokens
are never join keys and cannot skew the join.
"""

from dataclasses import dataclass, replace
from functools import partial
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from tablewright.llm.arrays import Runs, list_array, sizes_to_offsets, struct_array
from tablewright.llm.batches import (
    Batches,
    map_batches,
    map_text_batches,
    text_or_empty,
    split_text_batches,
)
from tablewright.llm.class_softmax import NUM_OUTPUTS, ClassSoftmax, context_hashes
from tablewright.llm.tables import materialize
from tablewright.llm.words import Words, hash_strings, to_python_strings

# Words never contain whitespace, so none can collide with the end token.
END = "\n"
SMOOTHING = 0.1
SHARED_OUTPUTS = 1024
DEDICATED_OUTPUTS = NUM_OUTPUTS - SHARED_OUTPUTS
SUFFIX_CHARS = 2
MAX_HEAD_TOKEN_BYTES = 64
# Weight deltas are split into this many blocks, each averaged by a single task.
WEIGHT_BLOCKS = 1024


class TokenBatch(NamedTuple):
    """A tokenized batch, with an output index per token and a head count per distinct token."""

    words: Words
    outputs: np.ndarray
    head_counts: np.ndarray


@dataclass(frozen=True)
class HeadVocabulary:
    """Ranks and counts of the most frequent tokens, with a trailing 0 count for all others."""

    ranks: dict[str, int]
    counts: np.ndarray

    def look_up(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the output index and head count of each token."""
        rank_iter = map(self.ranks.get, to_python_strings(vocabulary), repeat(-1))
        ranks = np.fromiter(rank_iter, np.int64, len(vocabulary))
        suffixes = pc.utf8_slice_codeunits(
            vocabulary, -SUFFIX_CHARS
        ).dictionary_encode()
        buckets = (hash_strings(suffixes.dictionary) % SHARED_OUTPUTS).astype(np.int64)
        is_dedicated = (ranks >= 0) & (ranks < DEDICATED_OUTPUTS)
        outputs = np.where(
            is_dedicated,
            ranks,
            DEDICATED_OUTPUTS + buckets[suffixes.indices.to_numpy()],
        )
        return outputs, self.counts[ranks]

    def tokenize(self, texts: pa.Array) -> TokenBatch:
        """Tokenize texts and look up the tokens' output indices and head counts."""
        words = _tokenize(texts)
        outputs, counts = self.look_up(words.vocabulary)
        return TokenBatch(words, outputs[words.ids], counts)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` is the materialized frequency table (``token``, ``uses``)."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    head: Broadcast
    masses: np.ndarray
    """Sum of smoothed token counts per output, including one unknown token each."""
    softmax: ClassSoftmax


def train_language_model(
    docs_df: DataFrame,
    phases: int = 3,
    learning_rate: float = 0.2,
    hash_bits: int = 16,
    head_tokens: int = 1 << 19,
) -> LanguageModel:
    """Train on the full ``text`` of every row, including duplicates. Nulls are treated as empty.

    Texts are hash-partitioned across ``phases``, so each is used once. Within a phase, every task
    starts from the same weights and runs gradient updates on its texts, then the weight deltas are
    averaged. Weights therefore depend slightly on the input partitioning; token counts do not.

    Each feature gets ``2 ** hash_bits`` rows of weights, and at most ``head_tokens`` counts are
    broadcast. An empty input produces a model with an empty vocabulary.
    """
    texts_df = docs_df.select(text_or_empty().alias("text"))
    partial_counts_df = map_batches(
        texts_df, _count_tokens, "token string, uses bigint"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("token").agg(F.sum("uses").alias("uses"))
    )
    # Log-scale buckets (base 1.2) keep the histogram under 250 rows for any corpus.
    histogram_df = counts_df.groupBy(floor(log(1.2, "uses"))).agg(
        F.min("uses").alias("least"),
        count("*").alias("tokens"),
        F.sum("uses").alias("uses"),
    )
    histogram = sorted(histogram_df.collect(), key=lambda row: -row.least)
    n_head_buckets = np.searchsorted(
        np.cumsum([row.tokens for row in histogram]), head_tokens, "right"
    )
    is_frequent = (
        col("uses") >= histogram[n_head_buckets - 1].least
        if n_head_buckets
        else lit(False)
    )
    head = docs_df.sparkSession.sparkContext.broadcast(
        _collect_head_vocabulary(counts_df.filter(is_frequent))
    )

    masses = _compute_output_masses(counts_df, head)
    softmax = ClassSoftmax.untrained(masses, 1 << hash_bits)
    for phase in range(phases):
        phase_df = texts_df.filter(pmod(xxhash64("text"), lit(phases)) == phase)
        softmax = _train_phase(phase_df, head, softmax, learning_rate / (1 + phase))
    totals = [sum(row[name] for row in histogram) for name in ("uses", "tokens")]
    return LanguageModel(counts_df, *totals, head, masses, softmax)


def score_texts(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each ``text``, returning one row per input row, including duplicates.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``unigram_score`` (the
    log10 probability of the full text from smoothed counts alone) and ``score`` (its log10
    probability under the model). Other input columns are ignored. A null or empty text is scored
    as just the end token. Rows with a null ``doc_id`` are scored normally.
    """
    spark = docs_df.sparkSession
    score_batch = partial(
        _compute_partial_scores, model.head, spark.sparkContext.broadcast(model.softmax)
    )
    partial_scores = map_text_batches(
        spark,
        partial(score_batch, np.log10(model.masses)),
        "struct<n_tokens: bigint, log_counts: double, log_factors: double, rare: array<string>>",
        text_or_empty(),
    )
    scored_df = materialize(
        docs_df.select("doc_id", partial_scores.alias("found")).select(
            monotonically_increasing_id().alias("row"), "doc_id", "found.*"
        )
    )
    rare_tokens_df = scored_df.select("row", explode("rare").alias("token"))
    # Rare tokens are scored as unknown by default below, so only known ones need a correction.
    corrections_df = (
        rare_tokens_df.join(model.counts, "token")
        .groupBy("row")
        .agg(
            count("*").alias("n_found"),
            F.sum(log10(col("uses") / SMOOTHING + 1)).alias("log_gains"),
        )
    )
    joined_df = scored_df.withColumn("rare", size("rare")).join(
        corrections_df, "row", "left"
    )
    log_counts = (
        col("log_counts") + col("rare") * np.log10(SMOOTHING) + col("log_gains")
    )
    log_total = np.log10(model.train_tokens + SMOOTHING * (model.distinct_tokens + 1))
    return joined_df.fillna(0, ["n_found", "log_gains"]).select(
        "doc_id",
        "n_tokens",
        (col("n_tokens") - col("rare") + col("n_found")).alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("unigram_score"),
        (log_counts + col("log_factors")).alias("score"),
    )


def _tokenize(texts: pa.Array) -> Words:
    words = Words.of(pc.ascii_lower(texts))
    return Words(
        pa.concat_arrays([words.vocabulary, pa.array([END], words.vocabulary.type)]),
        np.insert(words.ids, words.offsets[1:], len(words.vocabulary)),
        sizes_to_offsets(words.sizes + 1),
    )


def _count_tokens(batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        words = _tokenize(batch["text"])
        yield pa.record_batch(
            {"token": words.vocabulary, "uses": np.bincount(words.ids)}
        )


def _collect_head_vocabulary(frequent_df: DataFrame) -> HeadVocabulary:
    short_tokens = frequent_df.filter(
        octet_length("token") <= MAX_HEAD_TOKEN_BYTES
    ).toArrow()
    ranked = short_tokens.sort_by([("uses", "descending"), ("token", "ascending")])
    ranks = {
        token: rank for rank, token in enumerate(to_python_strings(ranked["token"]))
    }
    return HeadVocabulary(ranks, np.append(ranked["uses"].to_numpy(), 0))


def _compute_output_masses(counts_df: DataFrame, head: Broadcast) -> np.ndarray:
    def sum_partition_masses(batches: Batches) -> Batches:
        masses = np.zeros(NUM_OUTPUTS)
        for batch in batches:
            outputs, _ = head.value.look_up(batch["token"])
            masses += np.bincount(
                outputs, batch["uses"].to_numpy() + SMOOTHING, NUM_OUTPUTS
            )
        yield pa.record_batch({"output": np.arange(NUM_OUTPUTS), "mass": masses})

    masses = np.full(NUM_OUTPUTS, SMOOTHING)
    partial_masses_df = map_batches(
        counts_df, sum_partition_masses, "output bigint, mass double"
    )
    for output, mass in partial_masses_df.groupBy("output").sum("mass").collect():
        masses[output] += mass
    return masses


def _train_phase(
    texts: DataFrame, head: Broadcast, softmax: ClassSoftmax, rate: float
) -> ClassSoftmax:
    softmax_bc = texts.sparkSession.sparkContext.broadcast(softmax)
    compute_deltas = partial(_compute_weight_deltas, head, softmax_bc, rate)
    deltas_df = map_batches(
        texts, compute_deltas, "block bigint, tokens bigint, change binary"
    )
    mean_deltas_df = map_batches(
        deltas_df.repartition("block"),
        _average_weight_deltas,
        "block bigint, change binary",
    )
    weights = softmax.weights.copy()
    blocks = np.array_split(weights.ravel(), WEIGHT_BLOCKS)
    for block, delta in materialize(mean_deltas_df).collect():
        blocks[block] += np.frombuffer(delta, np.float32)
    softmax_bc.destroy()
    return replace(softmax, weights=weights)


def _compute_weight_deltas(
    head: Broadcast, start: Broadcast, rate: float, batches: Batches
) -> Batches:
    """Run one training pass over a partition and yield the weight deltas, one row per block."""
    softmax = replace(start.value, weights=start.value.weights.copy())
    update_counts = np.zeros(len(softmax.weights), np.int64)
    n_tokens = 0
    for batch in split_text_batches(batches):
        words, outputs, _ = head.value.tokenize(batch["text"])
        softmax.ascend(
            context_hashes(outputs, words.sizes), outputs, rate, update_counts
        )
        n_tokens += len(outputs)
    if n_tokens:
        delta = (softmax.weights - start.value.weights).astype(np.float16).ravel()
        blocks = [block.tobytes() for block in np.array_split(delta, WEIGHT_BLOCKS)]
        yield pa.record_batch(
            {
                "block": np.arange(len(blocks)),
                "tokens": [n_tokens] * len(blocks),
                "change": blocks,
            }
        )


def _average_weight_deltas(batches: Batches) -> Batches:
    """Average each block's deltas, weighted by token count, keeping one running sum per block."""
    sums, token_totals = {}, {}
    for batch in batches:
        for block, n_tokens, delta in zip(*batch.to_pydict().values()):
            weighted_delta = np.frombuffer(delta, np.float16).astype(float) * n_tokens
            sums[block] = sums.get(block, 0) + weighted_delta
            token_totals[block] = token_totals.get(block, 0) + n_tokens
    if sums:
        means = [
            (sums[block] / token_totals[block]).astype(np.float32).tobytes()
            for block in sums
        ]
        yield pa.record_batch({"block": list(sums), "change": means})


def _compute_partial_scores(
    head: Broadcast, softmax: Broadcast, log_masses: np.ndarray, texts: pa.Array
) -> pa.Array:
    """Compute each text's score components, excluding the counts of tokens outside the head."""
    words, outputs, counts = head.value.tokenize(texts)
    log_probs = softmax.value.log10_probs(context_hashes(outputs, words.sizes), outputs)
    is_rare = (counts == 0)[words.ids]
    rare_tokens = words.vocabulary.take(words.ids[is_rare])
    return struct_array(
        n_tokens=words.sizes,
        log_counts=words.total(np.where(counts > 0, np.log10(counts + SMOOTHING), 0)),
        log_factors=Runs(log_probs - log_masses[outputs], words.offsets).sums(),
        rare=list_array(rare_tokens, sizes_to_offsets(is_rare)[words.offsets]),
    )
