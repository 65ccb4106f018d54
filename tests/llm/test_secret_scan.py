"""Tests for secret scanning. All credentials are fake."""

import hashlib
import random
import string

import pytest

from tablewright.llm import queries
from tablewright.llm.secret_scan import (
    SecretScanner,
    build_identifier_dictionary,
    scan_secrets,
)
from tablewright.llm.tables import DOCUMENTS
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    make_edge_case_documents,
)
from tests.tables import write_parquet

HEX_DIGEST = hashlib.sha1(b"made up").hexdigest()
RANDOM_TOKEN = "q7Zt1LmW9xPa4RvB8sKd2Hn0"


def get_findings(text: str) -> list[tuple[str, str]]:
    findings = SecretScanner(build_identifier_dictionary([]), 0.85).scan(text)
    return [(finding.kind, text[finding.start : finding.end]) for finding in findings]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("🎧 \"API_Key\" : 'aaaaaaaa'", [("assign", "aaaaaaaa")]),
        ("password=seven77 passwd\t=12345678", []),
        ("token=secret: aaaaaaaa", []),
        ("to\N{KELVIN SIGN}en=aaaaaaaa", []),
        ("AKIA" + "A" * 11 + " xAKIA" + "B" * 12, [("access", "AKIA" + "B" * 12)]),
        (f"{HEX_DIGEST[:31]} x{HEX_DIGEST}G", [("hex", HEX_DIGEST)]),
        (f'token = "{HEX_DIGEST}"', [("assign", HEX_DIGEST), ("hex", HEX_DIGEST)]),
    ],
)
def test_patterns_match_leftmost_and_short_matches_are_dropped(text, expected):
    assert get_findings(text) == expected


@pytest.mark.parametrize(
    "template",
    [
        "Authorization: Bearer {0}",
        "signingKey({0})",
        "db://app:{0}@host",
        "PWD {0}, again: {0}",
    ],
)
def test_flags_random_token_in_credential_context_as_novel(template):
    assert get_findings(template.format(RANDOM_TOKEN))[0] == ("novel", RANDOM_TOKEN)


@pytest.mark.parametrize(
    "text",
    [
        f"the monkey and the author {RANDOM_TOKEN}",
        "auth = getAuthenticationProviderFactory",
        "key: YOUR_API_KEY_HERE_123",
        "def frobnicateWidgetQueue(): ...\nkey = frobnicateWidgetQueueV2",
        "key AAAAAAAAAAAA1111111111, session 2024-01-05T10:22:33Z",
    ],
)
def test_ignores_identifiers_placeholders_and_tokens_without_credential_context(text):
    assert get_findings(text) == []


def test_detects_every_line_of_multiline_key():
    rng = random.Random(1)
    lines = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=64))
        for _ in range(20)
    ]
    text = "\n".join(["---- made-up key ----", *lines])
    assert get_findings(text) == [("novel", line) for line in lines]


def test_corpus_vocabulary_suppresses_identifier_false_positives(spark):
    docs = documents(
        spark, [(1, "key: Weltanschauung2Zeitgeist"), (2, "weltanschauung " * 9)]
    )
    assert scan_secrets(docs.limit(1)).first().secrets
    assert rows(scan_secrets(docs).select("secrets")) == [([],), ([],)]


def test_edge_case_documents_have_no_findings_and_preserve_columns(spark):
    docs = make_edge_case_documents(spark)
    scanned_df = scan_secrets(docs)
    assert scanned_df.columns == docs.columns
    assert_same_rows(
        scanned_df.select("doc_id", "secrets"),
        [(row[0], []) for row in EDGE_CASE_DOCUMENTS],
    )
    assert scan_secrets(docs.limit(0)).isEmpty()


def test_secret_spans_query_reports_spans_at_end_of_long_text(spark, tmp_path):
    text = f"é{LONG_TEXT} token={HEX_DIGEST} bearer {RANDOM_TOKEN}"
    offset = len(LONG_TEXT) + 8
    write_parquet(tmp_path / "documents.parquet", DOCUMENTS, [(1, text)])
    base_spans = (
        f"assign:{offset - len('token=')}:{offset + 40},hex:{offset}:{offset + 40}"
    )
    digest = hashlib.sha256(base_spans.encode()).hexdigest()
    spans = f"{base_spans},novel:{offset + 48}:{offset + 72}"
    assert queries.secret_spans(spark, str(tmp_path)).first()[:6] == (
        1,
        1,
        0,
        1,
        digest,
        spans,
    )


def test_findings_include_value_span_and_match_start(spark):
    docs = documents(spark, [(1, f"my token = '{HEX_DIGEST}' bearer {RANDOM_TOKEN}")])
    spans = [
        (s.kind, s.match_start, s.start, s.end)
        for s in scan_secrets(docs).first().secrets
    ]
    assert spans == [("assign", 3, 12, 52), ("hex", 12, 12, 52), ("novel", 61, 61, 85)]


def test_secret_spans_query_starts_assignment_spans_at_keyword(spark, tmp_path):
    # These credentials are fake.
    cases = [
        (None, (0, 0, 0), ""),
        ("password=seven77", (0, 0, 0), ""),
        ("password=eight888", (1, 0, 0), "assign:0:17"),
        ("🎧 \"API_Key\" : 'aaaaaaaa'", (1, 0, 0), "assign:3:23"),
        ("my_secret=AKIA" + "B" * 12, (1, 1, 0), "assign:3:26,access:10:26"),
        (
            f"{HEX_DIGEST}apikey=aaaaaaaa passwd:bbbbbbbb",
            (2, 0, 1),
            "hex:0:41,assign:40:55,assign:56:71",
        ),
    ]
    data = [(doc_id, text) for doc_id, (text, _, _) in enumerate(cases)]
    write_parquet(tmp_path / "documents.parquet", DOCUMENTS, data)
    expected = [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (_, counts, spans) in enumerate(cases)
    ]
    actual = rows(queries.secret_spans(spark, str(tmp_path)))
    assert_same_rows([row[:6] for row in actual], expected)
