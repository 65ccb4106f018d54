"""Tests for language identification, using brute-force segmentation and held-out documents."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import count, count_if, expr

from tablewright.llm import queries
from tablewright.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_languages,
)
from tablewright.llm.piece_lattice import Lattice, PieceVocabulary
from tablewright.llm.tables import DOCUMENTS
from tablewright.sources.data_folder import load_table
from tests.compare import assert_same_rows, get_physical_plan, rows
from tests.llm.corpus import documents, make_edge_case_documents


def enumerate_segmentations(data: bytes, pieces: list[bytes]) -> list[list[int]]:
    if not data:
        return [[]]
    prefix_matches = [
        (n, len(piece)) for n, piece in enumerate(pieces) if data.startswith(piece)
    ]
    return [
        [n, *rest]
        for n, size in prefix_matches
        for rest in enumerate_segmentations(data[size:], pieces)
    ]


def test_lattice_sums_over_all_segmentations():
    vocabulary = PieceVocabulary([" a", "ab", "ba", " aba", "bé", "abab", "b a"])
    words = ["ababab", "b", "abé", "a"]
    log_probs = -np.random.default_rng(0).uniform(1, 5, (len(vocabulary.pieces), 2))
    log_likelihoods = []
    expected_counts = np.zeros(len(vocabulary.pieces))
    for word in words:
        paths = enumerate_segmentations(f" {word}".encode(), vocabulary.pieces)
        path_probs = np.array([np.exp(log_probs[path].sum(axis=0)) for path in paths])
        log_likelihoods.append(np.log(path_probs.sum(axis=0)))
        for path, posterior in zip(paths, path_probs[:, 0] / path_probs[:, 0].sum()):
            np.add.at(expected_counts, path, posterior)

    lattice = Lattice(vocabulary, words)
    assert lattice.log_likelihoods(log_probs) == pytest.approx(
        np.array(log_likelihoods)
    )
    posteriors = lattice.edge_posteriors(log_probs[lattice.pieces, 0])
    assert np.bincount(
        lattice.pieces, posteriors, len(expected_counts)
    ) == pytest.approx(expected_counts)


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    predictions_df = queries.predicted_languages(spark, medium_dir)
    assert "Exchange" not in get_physical_plan(predictions_df)
    held_out_df = predictions_df.join(
        load_table(spark, medium_dir, DOCUMENTS), "doc_id"
    ).filter("held_out")
    total, correct = held_out_df.agg(
        count("*"), count_if(expr("lang = lang_pred"))
    ).first()
    assert total > 200 and correct >= 0.99 * total


def test_scores_full_text_and_filters_low_confidence_documents(spark):
    training_data = [
        (1, "the thing with which " * 5, "en"),
        (2, "der zug über schön " * 5, "de"),
    ]
    models = train_languages(documents(spark, training_data), iterations=1)
    texts = ["THE THING!", "the thing " * 3000 + "schön über " * 9000, "東京", "42"]
    docs = documents(spark, enumerate(texts))
    predictions = rows(
        identify_languages(docs, models).orderBy("doc_id").select("lang_pred", "score")
    )
    assert [lang for lang, _ in predictions] == ["en", "de", "en", "und"]
    assert [score for _, score in predictions] == pytest.approx([1, 1, 0, 0], abs=0.05)
    assert_same_rows(filter_by_language_score(docs, models), docs.filter("doc_id < 2"))


@pytest.mark.parametrize("others", [[], [(2, "der zug", "de")]])
def test_filters_unseen_scripts_despite_dominant_training_language(spark, others):
    models = train_languages(
        documents(spark, [(1, "the thing with which " * 50, "en"), *others])
    )
    texts = [
        "the thing with which the 東京 thing",
        "東京の天気",
        "вода вернулась в гавань",
    ]
    docs = documents(spark, enumerate(texts))
    assert_same_rows(filter_by_language_score(docs, models), docs.filter("doc_id = 0"))


def test_handles_edge_case_documents(spark):
    docs = make_edge_case_documents(spark)
    predictions = identify_languages(
        docs, train_languages(docs, iterations=1)
    ).collect()
    assert len(predictions) == docs.count()
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        1,
        2,
        3,
        -7,
    }
    assert all(math.isfinite(row.score) and 0 <= row.score <= 1 for row in predictions)


def test_predicts_undetermined_without_labelled_training_data(spark):
    docs = documents(spark, [(1, "some words", None)])
    models = train_languages(docs)
    assert rows(identify_languages(docs, models).select("lang_pred", "score")) == [
        ("und", 0.0)
    ]
    assert filter_by_language_score(docs.limit(0), models).isEmpty()
