"""Read a data directory with one ``<table>.parquet`` per input, matching its declared schema."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.filesystem import join_path
from tablewright.sources.files import load
from tablewright.sources.schemas import TableSchema


def table_path(data_dir: str, schema: TableSchema) -> str:
    """Return the Parquet path of a table in the data directory."""
    return join_path(data_dir, f"{schema.name}.parquet")


def load_table(spark: SparkSession, data_dir: str, schema: TableSchema) -> DataFrame:
    """Load a table lazily with its declared schema. No file is opened until an action runs."""
    return load(
        spark.read.format("parquet").schema(schema.ddl), table_path(data_dir, schema)
    )
