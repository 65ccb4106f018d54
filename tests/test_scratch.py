"""Tests for the storage location and cleanup of scratch tables."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tablewright.parallel import run_concurrently
from tablewright.scratch import materialize, scratch_path, scratch_scope


def get_input_files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_scratch_tables_are_written_to_checkpoint_dir(spark, checkpoint_dir):
    assert all(
        checkpoint_dir in file.parents
        for file in get_input_files(materialize(spark.range(9)))
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(spark, "stage.parquet")


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with pytest.raises(InterruptedError), scratch_scope(spark):
        (threaded_df,) = run_concurrently(spark, lambda: materialize(spark.range(4)))
        scoped_files = get_input_files(threaded_df) + get_input_files(
            materialize(spark.range(5))
        )
        assert all(file.exists() for file in scoped_files)
        raise InterruptedError
    assert not any(file.exists() for file in scoped_files)
    assert outer_df.count() == 3
