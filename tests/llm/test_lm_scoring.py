"""Tests for the maximum-entropy language model: normalization, word order and exact token counts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tablewright.llm import queries
from tablewright.llm.class_softmax import NUM_OUTPUTS, ClassSoftmax, context_hashes
from tablewright.llm.lm_scoring import score_texts, train_language_model
from tests.compare import assert_matches_sql, assert_same_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    split_lowercase_words,
    make_edge_case_documents,
    with_conflicting_columns,
)


def test_softmax_sums_to_one_and_initializes_to_output_frequencies():
    rng = np.random.default_rng(0)
    outputs = np.arange(NUM_OUTPUTS)
    masses = rng.uniform(0.1, 50, NUM_OUTPUTS)
    softmax = ClassSoftmax.untrained(masses, 64)
    context = context_hashes(np.array([5, 9, 2]), np.array([3]))[:, [2] * NUM_OUTPUTS]
    assert 10 ** softmax.log10_probs(context, outputs) == pytest.approx(
        masses / masses.sum(), 1e-4
    )
    softmax.weights[:] = rng.normal(size=softmax.weights.shape)
    assert (10 ** softmax.log10_probs(context, outputs)).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_contexts_do_not_cross_document_boundaries():
    batch_hashes = context_hashes(np.array([1, 2, 3, 4, 5]), np.array([2, 3]))
    assert (
        batch_hashes[:, 2:] == context_hashes(np.array([3, 4, 5]), np.array([3]))
    ).all()


def test_model_learns_skip_gram_dependencies(spark):
    rng = random.Random(0)

    def generate_text(shift: int = 0) -> str:
        pair_ids = rng.sample(range(20), 20)
        return " ".join(
            f"a{n} any{rng.randrange(300)} b{(n + shift) % 20}" for n in pair_ids
        )

    model = train_language_model(
        documents(spark, enumerate(generate_text() for _ in range(900)))
    )
    scores = score_texts(
        documents(spark, [(0, generate_text()), (1, generate_text(shift=7))]), model
    )
    unshifted, shifted = scores.orderBy("doc_id").collect()
    assert unshifted.score > shifted.score + 15
    assert unshifted.score > unshifted.unigram_score + 30


@pytest.mark.parametrize("head_tokens", [20, 100_000])
def test_counts_are_exact_regardless_of_broadcast_vocabulary_size(spark, head_tokens):
    counts = Counter(
        t
        for _, text, *_ in EDGE_CASE_DOCUMENTS
        for t in [*split_lowercase_words(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    data = [*EDGE_CASE_DOCUMENTS, (10, "ONE unseen word")]
    expected = []
    for doc_id, text, *_ in data:
        token_counts = [counts[token] for token in [*split_lowercase_words(text), None]]
        score = math.fsum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), score)
        )

    model = train_language_model(
        make_edge_case_documents(spark), 1, hash_bits=8, head_tokens=head_tokens
    )
    assert len(model.head.value.ranks) <= head_tokens
    actual = rows(score_texts(with_conflicting_columns(documents(spark, data)), model))
    assert_same_rows([row[:4] for row in actual], expected)
    assert all(-math.inf < row[4] < 0 for row in actual)


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = train_language_model(documents(spark, []), phases=1)
    assert score_texts(documents(spark, [(1, "a b")]), model).first()[:4] == (
        1,
        3,
        0,
        0.0,
    )
    assert score_texts(documents(spark, []), model).isEmpty()


def test_scores_query_outperforms_unigram_baseline_on_held_out_documents(
    spark, medium_dir
):
    scores = queries.language_model_scores(spark, medium_dir)
    assert_matches_sql(scores.drop("score"), queries.UNIGRAM_SCORES_SQL, medium_dir)
    held_out_totals = (
        scores.filter("held_out").groupBy().sum("score", "base_score", "n_tokens")
    )
    score, base_score, n_tokens = held_out_totals.first()
    assert score - base_score > 0.2 * n_tokens
