"""Language identification using unigram models over a shared public subword vocabulary.

Each language has its own probability for every piece. The forward algorithm sums a text's
likelihood over all segmentations, so no language is penalised by a tokenization that suits
another. Pieces never cross word boundaries, so the likelihood factorises over words, each distinct
word is scored once, and training needs only a table of word counts.
"""

from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablewright.llm.arrays import chunk_by_weight, struct_array
from tablewright.llm.batches import (
    Batches,
    map_batches,
    map_text_batches,
    text_or_empty,
    split_text_batches,
)
from tablewright.llm.piece_lattice import Lattice, PieceVocabulary
from tablewright.llm.tables import read_tokenizer_file, stored_briefly
from tablewright.llm.words import WordCache, Words, normalize_text, to_python_strings

UNDETERMINED = "und"
DEFAULT_VOCABULARY = "piece_bpe_32k.model"

# Limits the size of the broadcast model, which takes four bytes per piece per language.
MAX_LANGUAGES = 1_000
# Text in scripts without spaces is split into words of at most this many characters.
MAX_WORD_CHARS = 200
# Weight of the uniform distribution mixed into each model, so unseen scripts favour no language.
UNIFORM_SMOOTHING_WEIGHT = 0.01
# Prior odds that a text is in a script that no trained language uses.
UNSEEN_SCRIPT_ODDS = 0.01
# Size limit for a single lattice, in characters times languages.
MAX_LATTICE_CELLS = 200_000
WORD_CACHE_BYTES = 96 << 20


@dataclass(frozen=True)
class LanguageModels:
    """Trained unigram models, with ``log_probs[piece, language]`` and each language's log prior."""

    vocabulary: PieceVocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray


def train_languages(
    labelled_df: DataFrame, vocabulary_path: str | None = None, iterations: int = 3
) -> LanguageModels:
    """Fit piece probabilities on all ``text`` and ``lang`` data using expectation maximisation.

    ``vocabulary_path`` points to a SentencePiece model. Rows with a null ``lang`` or no letters
    are ignored, and duplicate rows count each time. If no rows are usable, the result contains no
    languages. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    model_proto = read_tokenizer_file(vocabulary_path, DEFAULT_VOCABULARY)
    vocabulary = PieceVocabulary.from_sentencepiece(model_proto)
    texts_df = labelled_df.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), text_or_empty().alias("text")
    )
    partial_counts_df = map_batches(
        texts_df, _count_words, "lang string, word string, uses bigint"
    )
    with stored_briefly(_sum_counts(partial_counts_df, "lang", "word")) as counts_df:
        totals = (
            _sum_counts(counts_df, "lang")
            .orderBy("lang")
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
        n_words = np.array([row.uses for row in totals], float)
        uniform_log_probs = _smoothed_log_probs(
            np.ones((len(vocabulary.pieces), len(totals)))
        )
        build_models = partial(
            LanguageModels,
            vocabulary,
            [row.lang for row in totals],
            np.log(n_words / n_words.sum()),
        )
        models = build_models(uniform_log_probs)
        for _ in range(iterations if totals else 0):
            models = build_models(
                _smoothed_log_probs(_expected_piece_counts(counts_df, models))
            )
    return models


def identify_languages(docs_df: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and its posterior ``score``.

    Null texts and texts without letters get ``und`` and a score of 0, as do all texts if no
    languages were trained. A text mostly in an unseen script scores near 0, regardless of the
    predicted language's prior. Ties resolve to the first language in code point order. Rows are
    scored independently, including duplicates, with no shuffle. Existing ``lang_pred`` and
    ``score`` columns are overwritten; all other columns pass through.
    """
    prediction = _build_prediction_column(docs_df.sparkSession, models)
    return docs_df.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs_df: DataFrame, models: LanguageModels, min_score: float = 0.9
) -> DataFrame:
    """Return rows, unchanged, whose language is identified with a score of at least ``min_score``."""
    prediction = _build_prediction_column(docs_df.sparkSession, models)
    return docs_df.filter(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _build_prediction_column(spark: SparkSession, models: LanguageModels) -> Column:
    models_bc = spark.sparkContext.broadcast(_add_unseen_script_model(models))
    predict = partial(
        _predict,
        models_bc,
        WordCache(partial(_score_words, models_bc), WORD_CACHE_BYTES),
    )
    return map_text_batches(
        spark, predict, "struct<lang: string, score: double>", text_or_empty()
    )


def _add_unseen_script_model(models: LanguageModels) -> LanguageModels:
    """Append a background model that favours pieces containing bytes no trained language uses."""
    pieces = models.vocabulary.pieces
    is_used = (
        models.log_probs > np.log(2 * UNIFORM_SMOOTHING_WEIGHT / len(pieces))
    ).any(axis=1)
    used_bytes = set(b"".join(compress(pieces, is_used)))
    pseudo_counts = np.array(
        [not used_bytes.issuperset(piece) for piece in pieces], float
    )
    # Few of these pieces start a word, so the standalone leading space needs a high probability.
    pseudo_counts[pieces.index(b" ")] = pseudo_counts.sum() / 4
    return LanguageModels(
        models.vocabulary,
        [*models.languages, UNDETERMINED],
        np.append(models.log_priors, np.log(UNSEEN_SCRIPT_ODDS)),
        np.column_stack([models.log_probs, _smoothed_log_probs(pseudo_counts)]),
    )


def _predict(shared: Broadcast, word_scores: WordCache, texts: pa.Array) -> pa.Array:
    models = shared.value
    words = _extract_alphabetic_words(texts)
    n_trained = len(models.languages) - 1
    predicted_ids = np.full(len(texts), n_trained)
    scores = np.zeros(len(texts))
    if n_trained:
        word_log_probs = np.frombuffer(
            b"".join(word_scores(words.vocabulary)), np.float32
        )
        log_probs_by_lang = word_log_probs.reshape(-1, len(models.languages)).T
        log_joint = np.column_stack(
            [words.total(row.astype(float)) for row in log_probs_by_lang]
        )
        has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        log_joint = log_joint[has_letter] + models.log_priors
        predicted_ids[has_letter] = log_joint[:, :n_trained].argmax(axis=1)
        odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        scores[has_letter] = odds[:, :n_trained].max(axis=1) / odds.sum(axis=1)
    return struct_array(
        lang=pa.array(models.languages).take(predicted_ids), score=scores
    )


def _score_words(shared: Broadcast, words: list[str]) -> list[bytes]:
    models, scores = shared.value, []
    for chunk in _chunk_words_for_lattice(words, len(models.languages)):
        log_likelihoods = Lattice(models.vocabulary, words[chunk]).log_likelihoods(
            models.log_probs
        )
        scores += map(np.ndarray.tobytes, log_likelihoods)
    return scores


def _expected_piece_counts(counts_df: DataFrame, models: LanguageModels) -> np.ndarray:
    """Compute each language's expected piece counts over all segmentations of its words."""
    models_bc = counts_df.sparkSession.sparkContext.broadcast(models)
    partial_counts_df = map_batches(
        counts_df, partial(_run_e_step, models_bc), "cell bigint, uses double"
    )
    totals = _sum_counts(partial_counts_df, "cell").toArrow()
    models_bc.destroy()
    expected_counts = np.zeros(models.log_probs.shape)
    expected_counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return expected_counts


def _run_e_step(shared: Broadcast, batches: Batches) -> Batches:
    models = shared.value
    expected_counts = np.zeros(models.log_probs.size)
    for batch in batches:
        words = to_python_strings(batch["word"])
        word_counts = batch["uses"].to_numpy()
        language_ids = pc.index_in(batch["lang"], pa.array(models.languages)).to_numpy()
        for chunk in _chunk_words_for_lattice(words, 1):
            lattice = Lattice(models.vocabulary, words[chunk])
            flat_indices = (
                lattice.pieces * len(models.languages)
                + language_ids[chunk][lattice.words]
            )
            posteriors = lattice.edge_posteriors(models.log_probs.ravel()[flat_indices])
            np.add.at(
                expected_counts,
                flat_indices,
                posteriors * word_counts[chunk][lattice.words],
            )
    nonzero_indices = np.flatnonzero(expected_counts)
    yield pa.record_batch(
        {"cell": nonzero_indices, "uses": expected_counts[nonzero_indices]}
    )


def _count_words(batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        for language in batch["lang"].unique():
            words = _extract_alphabetic_words(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            labels = pa.repeat(language, len(words.vocabulary))
            word_counts = np.bincount(words.ids)
            yield pa.record_batch(
                {"lang": labels, "word": words.vocabulary, "uses": word_counts}
            )


def _extract_alphabetic_words(texts: pa.Array) -> Words:
    normalized = normalize_text(texts, keep_digits=False)
    words = Words.of(normalized)
    if pc.utf8_length(words.vocabulary).to_numpy().max(initial=0) <= MAX_WORD_CHARS:
        return words
    return Words.of(
        pc.replace_substring_regex(normalized, f"[^ ]{{{MAX_WORD_CHARS}}}", r"\0 ")
    )


def _chunk_words_for_lattice(words: list[str], n_languages: int) -> list[slice]:
    return list(
        chunk_by_weight(
            np.fromiter(map(len, words), np.int64) + 1, MAX_LATTICE_CELLS // n_languages
        )
    )


def _smoothed_log_probs(piece_counts: np.ndarray) -> np.ndarray:
    probs = piece_counts / piece_counts.sum(axis=0)
    return np.log(
        (1 - UNIFORM_SMOOTHING_WEIGHT) * probs + UNIFORM_SMOOTHING_WEIGHT / len(probs)
    ).astype(np.float32)


def _sum_counts(counts_df: DataFrame, *group_cols: str) -> DataFrame:
    return counts_df.groupBy(*group_cols).agg(F.sum("uses").alias("uses"))
