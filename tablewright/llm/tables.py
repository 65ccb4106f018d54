"""Corpus table schemas and helpers for materializing large intermediate results."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame

from tablewright.filesystem import temporary_folder
from tablewright.scratch import scratch_path
from tablewright.session import changed_setting
from tablewright.sources.schemas import TableSchema

DOCUMENTS = TableSchema(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
PAGES = TableSchema("pages", {"page_id": "bigint", "url": "string", "html": "string"})
BENCHMARK = TableSchema("benchmark", {"item_id": "bigint", "text": "string"})
CONVERSATIONS = TableSchema(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the cluster's shared scratch directory and read it back.

    Its shuffle files are deleted immediately, since no downstream step needs them. A pipeline's
    peak shuffle disk usage is then that of its largest shuffle rather than the sum of all of them.
    """
    return _materialize_at(df, scratch_path(df.sparkSession, "stage.parquet"))


@contextmanager
def stored_briefly(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on context exit. Intended for large tables."""
    with temporary_folder(
        df.sparkSession, scratch_path(df.sparkSession, "brief")
    ) as temp_dir:
        yield _materialize_at(df, temp_dir)


def read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, defaulting to ``default_name`` in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


def _materialize_at(df: DataFrame, path: str) -> DataFrame:
    with changed_setting(df.sparkSession, SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
