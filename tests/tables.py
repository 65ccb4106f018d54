"""Helpers for building small test DataFrames and files from Python data."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.sources.schemas import TableSchema


def table(spark: SparkSession, schema: str | TableSchema, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    spark_schema = _to_struct_type(schema)
    return spark.createDataFrame(_to_arrow_table(spark_schema, rows), spark_schema)


def write_parquet(path: Path, schema: str | TableSchema, rows) -> str:
    """Write tuple or dict rows to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(_to_struct_type(schema), rows), path)
    return str(path)


def write_text(path: Path, text: str) -> str:
    """Write a UTF-8 file without newline translation and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def _to_struct_type(schema: str | TableSchema) -> StructType:
    return StructType.fromDDL(schema if isinstance(schema, str) else schema.ddl)


def _to_arrow_table(schema: StructType, rows) -> pa.Table:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))
