"""Quality rules that are evaluated once and recorded as bitmasks in a ledger table.

Scanning the text is the expensive part of filtering, so it happens only once. The ledger stores
each document's metrics and one failure bit per rule. A policy is a versioned mask over those bits,
so applying a different policy or running rule ablations needs only the ledger.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, expr, lit, raise_error, when

from tablewright.functions.columns import explode_rows
from tablewright.functions.numbers import total
from tablewright.llm.arrays import (
    Runs,
    factorize,
    sizes_to_parent_indices,
    struct_array,
)
from tablewright.llm.batches import map_text_batches, text_or_empty
from tablewright.llm.words import WORD_PATTERN, Words

SYMBOLS = "#*$%&|<>"

QUALITY_METRICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": f"characters among {SYMBOLS}",
    "n_letter_words": "words that hold a letter",
    "n_upper_words": "words whose letters are all capitals",
    "n_top_word": "uses of the most frequent word",
    "n_repeat_words": "words inside three-word windows that occur more than once",
    "n_lines": "lines that hold a word",
    "n_dup_lines": "such lines that equal an earlier one",
    "n_bullet_lines": "lines that begin with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
}


class Rule(NamedTuple):
    """A Spark SQL predicate over ``QUALITY_METRICS``. Stored ledgers require a stable ``bit``."""

    bit: int
    name: str
    fails_when: str


RULES = (
    Rule(0, "too_few_words", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "many_symbols", "100 * n_symbols > 20 * n_words"),
    Rule(3, "repeated_lines", "n_dup_lines >= 3 AND 100 * n_dup_lines > 30 * n_lines"),
    Rule(4, "short_words", "word_chars < 3 * n_words"),
    Rule(5, "long_words", "word_chars > 12 * n_words"),
    Rule(6, "few_letter_words", "100 * n_letter_words < 70 * n_words"),
    Rule(7, "shouting", "100 * n_upper_words > 50 * n_words"),
    Rule(8, "one_word_dominates", "100 * n_top_word > 30 * n_words"),
    Rule(9, "only_bullets", "n_lines >= 3 AND 100 * n_bullet_lines > 90 * n_lines"),
    Rule(
        10,
        "cut_off_lines",
        "n_ellipsis_lines >= 3 AND 100 * n_ellipsis_lines > 30 * n_lines",
    ),
)


class Policy(NamedTuple):
    """Rejects a document that fails any ``fatal`` rule or more than ``tolerated`` warning rules."""

    version: int
    fatal: int
    warnings: int = 0
    tolerated: int = 0

    def keeps(self, failed_bits: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        n_warnings = bit_count(failed_bits.bitwiseAND(self.warnings))
        return (failed_bits.bitwiseAND(self.fatal) == 0) & (
            n_warnings <= self.tolerated
        )


def build_rule_mask(*names: str, rules: Sequence[Rule] = RULES) -> int:
    """Return the bitmask for the named rules."""
    bit_by_name = {rule.name: rule.bit for rule in rules}
    return sum({1 << bit_by_name[name] for name in names})


BASE_POLICY = Policy(1, build_rule_mask("too_few_words", "repeated_phrases"))
PROSE_POLICY = Policy(
    2,
    BASE_POLICY.fatal
    | build_rule_mask(
        "many_symbols",
        "repeated_lines",
        "few_letter_words",
        "shouting",
        "one_word_dominates",
    ),
    warnings=build_rule_mask(
        "short_words", "long_words", "only_bullets", "cut_off_lines"
    ),
    tolerated=1,
)
POLICIES = {policy.version: policy for policy in (BASE_POLICY, PROSE_POLICY)}


def build_ledger(docs_df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id``, quality metrics for the full ``text`` and two bitmasks per input row.

    ``failed_bits`` marks the rules that the text fails, and ``checked_bits`` marks all evaluated
    rules. All metrics are 0 for null or empty text, and a value exactly at a threshold passes.
    Duplicate rows and null IDs are processed normally, and other columns are ignored.
    """
    bits = {rule.bit for rule in rules}
    if len(bits) < len(rules) or not bits <= set(range(63)):
        raise ValueError("Every rule needs a bit of its own, from 0 to 62")
    schema = ", ".join(f"{name} bigint" for name in QUALITY_METRICS)
    metrics = map_text_batches(
        docs_df.sparkSession, _compute_metrics, schema, text_or_empty()
    )
    failures = [
        when(expr(rule.fails_when), 1 << rule.bit).otherwise(0) for rule in rules
    ]
    return (
        docs_df.select("doc_id", metrics.alias("measured"))
        .select("doc_id", "measured.*")
        .withColumn(
            "failed_bits", reduce(Column.bitwiseOR, failures, lit(0).cast("bigint"))
        )
        .withColumn("checked_bits", lit(sum(1 << bit for bit in bits)).cast("bigint"))
    )


def apply_policy(ledger_df: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Add ``kept`` and ``policy_version``. Fails if the ledger lacks a rule the policy requires."""
    is_kept = policy.keeps(_validated_failed_bits(policy))
    return ledger_df.withColumns(
        {"kept": is_kept, "policy_version": lit(policy.version)}
    )


def rule_ablations(
    ledger_df: DataFrame, policy: Policy = PROSE_POLICY, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Report each rule's failure count and the documents and words recovered by disabling it.

    The ledger is first aggregated to one row per failure bitmask. An empty ledger produces zeros.
    """
    mask_counts_df = ledger_df.groupBy(
        _validated_failed_bits(policy).alias("bits")
    ).agg(count("*").alias("docs"), F.sum("n_words").alias("words"))
    bits = col("bits")

    def build_ablation_row(rule: Rule) -> dict:
        is_regained = policy.keeps(bits.bitwiseAND(~(1 << rule.bit))) & ~policy.keeps(
            bits
        )
        return {
            "rule": rule.name,
            "n_failed": total(when(bits.bitwiseAND(1 << rule.bit) != 0, col("docs"))),
            "docs_regained": total(when(is_regained, col("docs"))),
            "words_regained": total(when(is_regained, col("words"))),
        }

    return mask_counts_df.select(explode_rows(map(build_ablation_row, rules)))


def _validated_failed_bits(policy: Policy) -> Column:
    required_bits = policy.fatal | policy.warnings
    error = raise_error(lit(f"The ledger lacks a rule of policy {policy.version}"))
    is_complete = col("checked_bits").bitwiseAND(required_bits) == required_bits
    return when(is_complete, col("failed_bits")).otherwise(error)


def _compute_metrics(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    vocabulary = words.vocabulary
    metrics = {
        "n_words": words.sizes,
        "word_chars": words.total(pc.utf8_length(vocabulary)),
        "n_symbols": words.total(pc.count_substring_regex(vocabulary, f"[{SYMBOLS}]")),
        "n_letter_words": words.total(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_upper_words": words.total(pc.utf8_is_upper(vocabulary)),
        **_compute_repetition_metrics(words),
        **_compute_line_metrics(texts),
    }
    return struct_array(
        **{name: metrics[name].astype(np.int64) for name in QUALITY_METRICS}
    )


def _compute_repetition_metrics(words: Words) -> dict[str, np.ndarray]:
    """Compute each text's top word frequency and the number of words in repeated trigrams.

    Trigram IDs are built one word at a time and scoped to their text, so matching is exact.
    """
    doc_indices = sizes_to_parent_indices(words.sizes)
    radix = len(words.vocabulary)
    unigrams = factorize(doc_indices * radix + words.ids)
    bigrams = factorize(unigrams[:-1] * radix + words.ids[1:])
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    trigrams = factorize(bigrams[starts] * radix + words.ids[starts + 2])
    repeated_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    is_covered = np.zeros(len(doc_indices), bool)
    is_covered[repeated_starts[:, None] + np.arange(3)] = True
    top_word_counts = np.zeros(len(words.sizes), np.int64)
    np.maximum.at(top_word_counts, doc_indices, np.bincount(unigrams)[unigrams])
    return {
        "n_top_word": top_word_counts,
        "n_repeat_words": Runs(is_covered, words.offsets).sums(),
    }


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    doc_lines = pc.split_pattern(texts, "\n")
    lines = doc_lines.flatten().dictionary_encode()
    doc_indices = doc_lines.value_parent_indices().to_numpy()
    line_ids = lines.indices.to_numpy()

    def match_lines(pattern: str) -> np.ndarray:
        return np.asarray(pc.match_substring_regex(lines.dictionary, pattern))[line_ids]

    has_word = match_lines(WORD_PATTERN)
    is_duplicate = np.ones(len(line_ids), bool)
    is_duplicate[
        np.unique(doc_indices * len(line_ids) + line_ids, return_index=True)[1]
    ] = False
    masks = {
        "n_lines": has_word,
        "n_dup_lines": has_word & is_duplicate,
        "n_bullet_lines": match_lines(r"^\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": match_lines(r"(\.\.\.|…)\s*$"),
    }
    return {
        name: np.bincount(doc_indices[mask], minlength=len(texts))
        for name, mask in masks.items()
    }
