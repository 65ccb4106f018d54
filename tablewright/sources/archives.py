"""Raw record archives, stored as UTF-8 JSON Lines that preserve each body exactly."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, from_json, left, lit, raise_error, when

from tablewright.functions.columns import with_pushdown_barrier, typed_null
from tablewright.sources.files import is_write_complete, load
from tablewright.sources.schemas import LANDED_RECORDS

# Every line starts with this field, which distinguishes an archive from plain JSON documents.
ARCHIVE_MARKER = "archived_record"

_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def write_archive(df: DataFrame, path: str) -> None:
    """Archive records using the ``LANDED_RECORDS`` schema, filling missing columns with null."""
    columns = [
        col(name) if name in df.columns else typed_null(dtype).alias(name)
        for name, dtype in LANDED_RECORDS.columns.items()
    ]
    writer = df.select(lit(True).alias(ARCHIVE_MARKER), *columns).write.options(
        **_OPTIONS
    )
    writer.json(str(path), mode="overwrite", ignoreNullFields=False)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read archived records, failing on any line that is malformed or lacks the archive marker."""
    line = col("value")
    error_message = concat(
        lit(f"Not an archived record in {path}: "), left(line, lit(200))
    )
    record = when(is_archived(line), unpack(line)).otherwise(raise_error(error_message))
    lines_df = load(spark.read.format("text"), path)
    if not (lines_df.inputFiles() or is_write_complete(spark, path)):
        raise FileNotFoundError(f"The archive {path} was never finished")
    return lines_df.select(with_pushdown_barrier(record).alias("record")).select(
        "record.*"
    )


def is_archived(line: Column) -> Column:
    """Check whether a line starts with the marker written by ``write_archive``."""
    return line.startswith(f'{{"{ARCHIVE_MARKER}":true,')


def unpack(line: Column) -> Column:
    """Parse an archived line into a record struct."""
    return from_json(line, LANDED_RECORDS.ddl, {**_OPTIONS, "mode": "FAILFAST"})
