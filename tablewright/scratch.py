"""Intermediate tables written to the cluster's shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tablewright.filesystem import join_path, create_temp_dir, temporary_folder

_run_dirs: dict[str, str] = {}
_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path ending in ``name`` that is accessible to all executors.

    The path is in a per-run directory under ``spark.checkpoint.dir``. It is deleted when the
    enclosing ``scratch_scope`` exits or, outside a scope, when the application ends.
    """
    return _unique_path(_scope_dir.get() or _get_run_dir(spark), name)


def app_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a scratch path that is kept until the application ends, regardless of scope."""
    return _unique_path(_get_run_dir(spark), name)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit.

    This stops them from accumulating in a streaming job or long-running service. DataFrames built
    inside the block must not be used after it exits.
    """
    with temporary_folder(spark, _get_run_dir(spark)) as temp_dir:
        token = _scope_dir.set(temp_dir)
        try:
            yield
        finally:
            _scope_dir.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and return a DataFrame that reads it back.

    This truncates the lineage and gives Spark accurate size statistics, so a later join broadcasts
    the result only if it is under the broadcast threshold.
    """
    path = scratch_path(df.sparkSession, "stage.parquet")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_in_order(df: DataFrame) -> DataFrame:
    """Checkpoint a sorted ``df``. Unlike a Parquet scan, this preserves row order."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(app_scratch_path(df.sparkSession, "checkpoints"))
    return df.checkpoint()


def _unique_path(parent_dir: str, name: str) -> str:
    return join_path(parent_dir, f"{uuid.uuid4().hex[:12]}-{name}")


def _get_run_dir(spark: SparkSession) -> str:
    shared_dir = _get_shared_dir(spark)
    if shared_dir not in _run_dirs:
        _run_dirs[shared_dir] = create_temp_dir(spark, shared_dir, "tablewright")
    return _run_dirs[shared_dir]


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"
