"""Tests for quality ledger metrics and rule ablations, checked against plain Python references."""

import random
from collections import Counter

import pytest

from tablewright.llm import queries
from tablewright.llm.quality_ledger import (
    BASE_POLICY,
    PROSE_POLICY,
    RULES,
    apply_policy,
    build_ledger,
    build_rule_mask,
    rule_ablations,
)
from tests.compare import assert_matches_sql, assert_same_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.tables import table

CLEAN_WORDS = generate_words(random.Random(0), 60)


def measured(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    rng, fragments = random.Random(1), [
        "a",
        "A",
        "é#",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    data = [*EDGE_CASE_DOCUMENTS, *enumerate(texts, start=100)]
    ledger = build_ledger(with_conflicting_columns(documents(spark, data)))
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assert_same_rows(
        ledger.select(*columns), [(row[0], *measured(row[1])) for row in data]
    )


def test_rule_failures_set_bits_and_determine_policy_verdicts(spark):
    cases = [
        (" ".join(CLEAN_WORDS[:50]), [], True),
        (" ".join(CLEAN_WORDS[:49]), ["too_few_words"], False),
        (" ".join(CLEAN_WORDS * 2), ["repeated_phrases"], False),
        ("$ ".join(CLEAN_WORDS), ["many_symbols"], False),
        (" ".join(CLEAN_WORDS) + "\nagain" * 4, ["repeated_lines"], False),
        (" ".join(CLEAN_WORDS).upper(), ["shouting"], False),
        (" 1234 ".join(CLEAN_WORDS), ["few_letter_words", "one_word_dominates"], False),
        ("...\n".join(CLEAN_WORDS), ["cut_off_lines"], True),
        ("lengthened...\n".join(CLEAN_WORDS), ["cut_off_lines", "long_words"], False),
    ]
    ledger = build_ledger(
        documents(spark, enumerate(text for text, *_ in cases))
    ).orderBy("doc_id")
    expected = [
        (build_rule_mask(*failed_rules), kept) for _, failed_rules, kept in cases
    ]
    assert rows(apply_policy(ledger).select("failed_bits", "kept")) == expected
    rejected_df = apply_policy(ledger, BASE_POLICY).filter("NOT kept")
    assert rows(rejected_df.select("doc_id")) == [(1,), (2,)]


def test_ablations_match_leave_one_rule_out_reference(spark):
    rng = random.Random(2)
    failure_masks = [
        sum(1 << rule.bit for rule in RULES if rng.random() < 0.15) for _ in range(200)
    ]
    schema = "failed_bits bigint, n_words bigint, checked_bits bigint"
    ledger = table(spark, schema, [(bits, 7, 2**11 - 1) for bits in failure_masks])

    def passes_policy(bits: int) -> bool:
        return (
            not bits & PROSE_POLICY.fatal
            and (bits & PROSE_POLICY.warnings).bit_count() <= 1
        )

    expected = []
    for bit, name, _ in RULES:
        n_recovered = sum(
            passes_policy(bits & ~(1 << bit)) - passes_policy(bits)
            for bits in failure_masks
        )
        expected.append(
            (
                name,
                sum(bits >> bit & 1 for bits in failure_masks),
                n_recovered,
                7 * n_recovered,
            )
        )
    assert_same_rows(rule_ablations(ledger), expected)
    assert_same_rows(
        rule_ablations(ledger.limit(0)), [(rule.name, 0, 0, 0) for rule in RULES]
    )


def test_raises_on_unchecked_rules_and_duplicate_rule_bits(spark):
    docs = documents(spark, [(1, "a")])
    with pytest.raises(Exception, match="lacks a rule of policy 2"):
        apply_policy(build_ledger(docs, RULES[:2])).collect()
    with pytest.raises(ValueError, match="bit of its own"):
        build_ledger(docs, [RULES[0], RULES[0]])
    assert apply_policy(build_ledger(docs.limit(0))).isEmpty()


def test_quality_verdicts_query_matches_sql_and_labels(spark, medium_dir):
    verdicts_df = queries.quality_verdicts(spark, medium_dir)
    assert_matches_sql(
        verdicts_df[verdicts_df.columns[:7]],
        queries.QUALITY_MEASUREMENTS_SQL,
        medium_dir,
    )
    labelled_df = verdicts_df.join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    )
    base_passed_df = labelled_df.filter("NOT base_failed")
    assert (
        base_passed_df.filter("kept = (quality = 1)").count()
        >= 0.99 * base_passed_df.count()
    )
