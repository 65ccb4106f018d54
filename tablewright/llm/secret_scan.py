"""Detect credentials in text using regex patterns and a compression-based novelty score.

Generated secrets compress poorly, whereas variable names and placeholders consist of words that
occur elsewhere. Each long string following a sensitive keyword is therefore compressed twice with
zstandard: once with the surrounding text as the dictionary, and once with an identifier dictionary.
It is reported if the smaller compressed size is still close to that of a random string.
"""

import random
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tablewright.llm.batches import (
    Batches,
    map_batches,
    map_text_batches,
    text_or_empty,
    split_text_batches,
)
from tablewright.llm.tables import materialize
from tablewright.llm.words import Words, normalize_text

# Maps each kind to (regex, capture group containing the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
NOVEL = "novel"
KINDS = [*SECRET_PATTERNS, NOVEL]

# Keywords that typically precede a credential, and service-specific token prefixes.
SENSITIVE_WORDS = (
    "password|passwd|passphrase|pass|pwd|secret|token|apikey|key|authorization|auth|bearer"
    "|credential|signature|session|cookie|salt"
)
TOKEN_PREFIXES = "gh[opsu]_|github_pat_|glpat-|xox[abp]-|sk[-_]|AIza|eyJ"
URL_CREDENTIALS_PREFIX = r"://[\w.-]+:"

# Identifiers and placeholders that code and documentation commonly use in place of a secret.
COMMON_IDENTIFIERS = """
    abcdefghijklmnopqrstuvwxyz 01234567890 0123456789abcdef access account admin api application
    authentication authorization bearer change changeme client config configuration connection
    context create credentials current database default development dummy encryption environ
    environment example factory file from generate getenv handler header here identifier insert
    key length load manager name options os.environ.get password path placeholder private
    process.env production provider public read redacted refresh replace request response sample
    secret server service session settings signing storage string test token user username value
    variable with your
""".split()

CONTEXT_CHARS = 512
MAX_GAP_CHARS = 40
COMPRESSION_PARAMS = zstandard.ZstdCompressionParameters(
    strategy=zstandard.STRATEGY_BTOPT,
    min_match=3,
    window_log=20,
    hash_log=16,
    chain_log=17,
)
FINDINGS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, novelty: double, match_start: bigint>>"

_COMPILED_PATTERNS = {
    kind: (re.compile(p, re.ASCII), *rest)
    for kind, (p, *rest) in SECRET_PATTERNS.items()
}
_CUE = re.compile(
    rf"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))(?i:(?:{SENSITIVE_WORDS})s?)(?![a-z]|(?<=[A-Z])[A-Z])"
    rf"|\b(?={TOKEN_PREFIXES})|{URL_CREDENTIALS_PREFIX}(?=[^\s/@]+@)",
    re.ASCII,
)
_CANDIDATE = re.compile(
    r"[A-Za-z0-9+/][\w+/.~!#$%^&*-]{10,}[A-Za-z0-9+/]={0,2}", re.ASCII
)
# Matches lowercase, capitalized or uppercase words, numbers and dates.
_PLAIN_WORD = re.compile(r"[A-Z]?[^A-Z0-9]*|[^a-z0-9]*|[^A-Za-z]*(?:T[^A-Za-z]*Z?)?")
# Texts that do not match this pattern cannot contain a finding and are safe to skip.
_PREFILTER_PATTERN = rf"(?i:{SENSITIVE_WORDS})|{TOKEN_PREFIXES}|{URL_CREDENTIALS_PREFIX}|AKIA|[0-9a-f]{{32}}"


class Finding(NamedTuple):
    """A secret detected at ``text[start:end]``. ``novelty`` is near 1 for random-looking values.

    The full match is ``text[match_start:end]``, which for an assignment begins at its keyword.
    """

    kind: str
    start: int
    end: int
    novelty: float
    match_start: int


class SecretScanner:
    """Scans individual texts for secrets, scoring candidates against an identifier dictionary."""

    def __init__(self, identifiers: bytes, min_novelty: float):
        self._identifiers = _build_dictionary_compressor(identifiers)
        self._min_novelty = min_novelty

    def scan(self, text: str) -> list[Finding]:
        """Return all findings, sorted by ``match_start`` with ties in ``KINDS`` order."""
        findings = [
            Finding(
                kind,
                *match.span(group),
                self.novelty(text, *match.span(group)),
                match.start(),
            )
            for kind, (pattern, group, min_length) in _COMPILED_PATTERNS.items()
            for match in pattern.finditer(text)
            if len(match[group]) >= min_length
        ]
        is_covered = np.zeros(len(text), bool)
        for finding in findings:
            is_covered[finding.start : finding.end] = True
        findings += [
            f for f in self._novel(text) if not is_covered[f.start : f.end].all()
        ]
        return sorted(findings, key=lambda finding: finding.match_start)

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the ratio of a span's marginal compressed size to that of a random string.

        Uses whichever of the context and identifier dictionaries compresses the span better.
        """
        value = text[start:end]
        context = (
            text[max(0, start - CONTEXT_CHARS) : start]
            + text[end : end + CONTEXT_CHARS]
        )
        # Remove the value from its context so a repeated secret is not compressed against itself.
        context_compressor = _build_dictionary_compressor(
            context.replace(value, " ").encode()
        )
        is_hex = not value.strip(string.hexdigits)
        alphabet = (
            string.hexdigits[:16] if is_hex else string.ascii_lowercase + string.digits
        )
        random_baseline = "".join(random.Random(0).choices(alphabet, k=len(value)))
        normalized_value = re.sub("[-.]", "_", value.lower())
        compressed_size = min(
            _marginal_compressed_size(context_compressor, value),
            _marginal_compressed_size(self._identifiers, normalized_value),
        )
        return compressed_size / _marginal_compressed_size(
            self._identifiers, random_baseline
        )

    def _novel(self, text: str) -> Iterator[Finding]:
        cue_ends = [match.end() for match in _CUE.finditer(text)][::-1]
        window_end = -1
        for match in _CANDIDATE.finditer(text) if cue_ends else ():
            start, end = match.span()
            while cue_ends and cue_ends[-1] <= start:
                window_end = max(window_end, cue_ends.pop() + MAX_GAP_CHARS)
            if start > window_end or _PLAIN_WORD.fullmatch(match[0]):
                continue
            if (novelty := self.novelty(text, start, end)) >= self._min_novelty:
                yield Finding(NOVEL, start, end, novelty, start)
                # Extend the window past a line break to catch keys that span multiple lines.
                window_end = max(window_end, end + len("\r\n"))


def learn_identifiers(docs: DataFrame, max_words: int = 8_000) -> bytes:
    """Build a dictionary from common identifiers and the most frequent words in ``text``.

    Only words of 4 to 16 letters are counted, which keeps out frequently duplicated keys.
    """
    texts = docs.select(text_or_empty().alias("text"))
    partial_counts = map_batches(texts, _count_words, "word string, uses bigint")
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    )
    # At most a million words can meet this frequency threshold, which bounds the top-k input.
    is_frequent = col("uses") * 1_000_000 >= counts.agg(F.sum("uses")).scalar()
    frequent_words = counts.filter(is_frequent & (col("uses") > 1)).orderBy(
        desc("uses"), "word"
    )
    return build_identifier_dictionary(
        [row.word for row in frequent_words.limit(max_words).collect()]
    )


def build_identifier_dictionary(words: list[str]) -> bytes:
    """Build raw zstandard dictionary content from words sorted by descending frequency.

    The order is reversed because matches near the end of the dictionary are cheapest to encode.
    """
    return "_".join([*reversed(words), *COMMON_IDENTIFIERS, ""]).encode()


def scan_secrets(
    docs: DataFrame, identifiers: bytes | None = None, min_novelty: float = 0.85
) -> DataFrame:
    """Add a ``secrets`` column with the kind, span, novelty and match start of secrets in ``text``.

    Spans cover the secret value as zero-based, end-exclusive code point offsets. ``match_start`` is
    the offset of an assignment's keyword, and equals ``start`` for the other kinds. Matches of
    ``SECRET_PATTERNS`` are always reported; other candidates must score at least ``min_novelty``.
    If ``identifiers`` is omitted, the dictionary is learned from ``docs``.

    Rows are scanned independently, without deduplication or a shuffle. Null and empty texts produce
    an empty array. Other columns are preserved, but an existing ``secrets`` column is replaced.
    """
    dictionary = learn_identifiers(docs) if identifiers is None else identifiers

    def scan_batch(texts: pa.Array) -> pa.Array:
        scanner = SecretScanner(dictionary, min_novelty)
        findings = [[]] * len(texts)
        for row_index in np.flatnonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ):
            findings[row_index] = scanner.scan(texts[row_index].as_py())
        field_types = [pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.int64()]
        return pa.array(
            findings, pa.list_(pa.struct(zip(Finding._fields, field_types)))
        )

    secrets = map_text_batches(
        docs.sparkSession, scan_batch, FINDINGS_TYPE, text_or_empty()
    )
    return docs.withColumn("secrets", secrets)


def _count_words(batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        words = Words.of(normalize_text(batch["text"], keep_digits=True))
        counts = pa.record_batch(
            {"word": words.vocabulary, "uses": np.bincount(words.ids)}
        )
        yield counts.filter(pc.match_substring_regex(words.vocabulary, "^[a-z]{4,16}$"))


def _build_dictionary_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=COMPRESSION_PARAMS)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=COMPRESSION_PARAMS
    )


def _marginal_compressed_size(compressor: zstandard.ZstdCompressor, value: str) -> int:
    # Add compressible padding: zstandard stores short inputs raw, which would hide small savings.
    padding = bytes(256)
    return len(compressor.compress(padding + value.encode() + padding)) - len(
        compressor.compress(padding)
    )
