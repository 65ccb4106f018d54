"""Helpers for running the library's Python code on executors."""

import io
import re
import zipfile
from functools import cache
from pathlib import Path

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from tablewright.filesystem import write_bytes_atomic
from tablewright.scratch import app_scratch_path


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path for use on an executor."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this library as a zip so executors can import it without installing it."""
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        # Running from an archive that spark-submit has already distributed.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = app_scratch_path(spark, f"{package_dir.name}.zip")
    write_bytes_atomic(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
