"""Small synthetic corpora for tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.tables import table

LONG_TEXT = " ".join(f"w{n * n % 7919} und{n % 13}" for n in range(40_000))

EDGE_CASE_DOCUMENTS = [
    (1, None, "en", "web"),
    (2, "", "en", "web"),
    (3, " \t\r\n\x0b\x0c", None, None),
    (4, "One", "en", None),
    (5, "Ünï côde 🎧 İΣ á \x00\x1c <|endoftext|> it's", "de", "Web"),
    (6, "the same row twice over again", "en", "web"),
    (6, "the same row twice over again", "en", "web"),
    (None, "a row without an id", "en", "books"),
    (-7, "1234 !!!", "en", "books"),
    (8, LONG_TEXT, "de", "books"),
    (9, "x" * 100_000, "en", ""),
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row found measured secrets score lang_pred size copies weight target text_hash digest node
    first_id sketch origin start item_id kept n_words lot end segment _slice _right_key_0
""".split()


def documents(spark: SparkSession, data) -> DataFrame:
    """Build a DataFrame of ``(doc_id, text, lang, source)``. Trailing fields may be omitted."""
    return table(
        spark, "doc_id bigint, text string, lang string, source string", data
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns to verify that operators handle column name collisions."""
    return df.withColumns(
        {n: lit("other") for n in CONFLICTING_COLUMN_NAMES if n not in df.columns}
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of ``EDGE_CASE_DOCUMENTS`` with conflicting columns added."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return [word.encode().lower().decode() for word in split_words(text)]


def generate_words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghij"
) -> list[str]:
    """Generate ``num_words`` random words."""
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(num_words)
    ]
