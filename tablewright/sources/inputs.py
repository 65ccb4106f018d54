"""Read job inputs, validate them against their schemas and cast them to the declared types."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    input_file_block_start,
    input_file_name,
    left,
    length,
    monotonically_increasing_id,
    when,
)

from tablewright.functions.columns import column
from tablewright.functions.csv_records import MISSING_TOKENS
from tablewright.operators.cleaning import cast_columns
from tablewright.operators.joins import join_group_aggregates
from tablewright.operators.windows import RunningSum, with_window_columns
from tablewright.parallel import run_concurrently
from tablewright.scratch import materialize
from tablewright.sources.files import file_format, read_file, read_schema_only
from tablewright.sources.schemas import TableSchema

# Missing-value tokens found in exports from spreadsheets, databases and DataFrame libraries.
EXTENDED_MISSING_TOKENS = (
    *MISSING_TOKENS,
    "nan",
    "NULL",
    "None",
    "n/a",
    "#N/A",
    "<NA>",
)


class SchemaError(ValueError):
    """Raised when an input does not match its declared schema."""


def read_table(spark: SparkSession, path: str, schema: TableSchema) -> DataFrame:
    """Lazily read a CSV or Parquet input and apply ``conform_to_schema``."""
    return conform_to_schema(read_file(spark, path, schema.multiline), schema)


def read_input(
    spark: SparkSession, path: str, schema: TableSchema, position: str | None = None
) -> DataFrame:
    """Read an input like ``read_table``, for jobs that scan it several times.

    CSV is parsed once into scratch Parquet, so an invalid value fails the job before any output is
    overwritten. If the input lacks the column named by ``position``, it is added as a row number
    in file order.
    """
    raw_df = read_file(spark, path, schema.multiline)
    if position and position not in _match_headers(raw_df.columns, schema):
        subset = schema.only(*[name for name in schema.columns if name != position])
        return with_file_position(conform_to_schema(raw_df, subset), position).select(
            *schema.columns
        )
    df = conform_to_schema(raw_df, schema)
    return materialize(df) if file_format(path) == "csv" else df


def read_inputs(
    spark: SparkSession, *inputs: tuple[str, TableSchema]
) -> list[DataFrame]:
    """Run ``read_input`` concurrently for each ``(path, schema)`` pair."""
    return run_concurrently(
        spark, *[partial(read_input, spark, *pair) for pair in inputs]
    )


def read_strict(spark: SparkSession, path: str, schema: TableSchema) -> DataFrame:
    """Read an input, requiring exactly the declared columns and types."""
    actual = read_schema_only(spark, path)
    # CSV has no types to compare, so they are enforced by casting each value on read.
    expected = schema.as_text() if file_format(path) == "csv" else schema
    if mismatched := {
        name for name, _ in set(actual.dtypes) ^ set(expected.columns.items())
    }:
        raise SchemaError(
            f"{path} differs from {schema.name} in {', '.join(sorted(mismatched))}"
        )
    return read_input(spark, path, schema)


def conform_to_schema(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Select the declared columns by case-insensitive name or alias and cast them to their types.

    Extra columns are dropped and missing columns raise ``SchemaError``. When casting strings,
    missing-value tokens become null and all other values must be valid for the target type.
    Columns declared as strings are not normalized.
    """
    headers = require_headers(df.columns, schema)
    source_types = dict(df.dtypes)
    selected_cols = []
    for name, declared_type in schema.columns.items():
        value = column(headers[name])
        if source_types[headers[name]] == "string" and declared_type != "string":
            value = _normalize_for_cast(value, declared_type)
        selected_cols.append(value.alias(name))
    return cast_columns(df.select(*selected_cols), schema.columns)


def with_file_position(
    df: DataFrame, name: str, file_col: Column | None = None
) -> DataFrame:
    """Add a 1-based row number to a file scan, ordered by file name and position within the file.

    Rows are materialized once and numbered using per-block offsets, which avoids shuffling them.
    For rows not produced by Spark's file readers, ``file_col`` identifies the source file; each
    file must have been read by a single task.
    """
    keys = {"_file": input_file_name(), "_block": input_file_block_start()}
    if file_col is not None:
        keys = {"_file": file_col}
    indexed_df = materialize(
        df.withColumns({**keys, name: monotonically_increasing_id()})
    )
    blocks = indexed_df.groupBy(*keys).agg(
        count("*").alias("rows"), F.max(name).alias("last_id")
    )
    totals = with_window_columns(
        materialize(blocks), [], list(keys), through=RunningSum("rows")
    )
    offsets = totals.select(*keys, (col("through") - col("last_id")).alias("_offset"))
    joined_df = join_group_aggregates(indexed_df, offsets, list(keys))
    return joined_df.withColumn(name, col(name) + col("_offset")).drop(*keys, "_offset")


def require_headers(headers: Sequence[str], schema: TableSchema) -> dict[str, str]:
    """Map each declared column to its source header, raising ``SchemaError`` if any is missing."""
    matched = _match_headers(headers, schema)
    if missing := [name for name in schema.columns if name not in matched]:
        raise SchemaError(f"Input {schema.name} lacks the columns {', '.join(missing)}")
    return matched


def _match_headers(headers: Sequence[str], schema: TableSchema) -> dict[str, str]:
    """Map each declared column present in the input to its source header."""
    header_lookup = {header.lower(): header for header in headers}
    aliases = {**schema.aliases, **{name.lower(): name for name in schema.columns}}
    return {
        name: header_lookup[alias]
        for alias, name in aliases.items()
        if alias in header_lookup
    }


def _normalize_for_cast(text: Column, declared_type: str) -> Column:
    value = text
    if declared_type == "bigint":
        # Many tools export integers as floats (e.g. 5.0) when the column contains nulls.
        value = when(text.endswith(".0"), left(text, length(text) - 2)).otherwise(text)
    return when(~text.isin(*EXTENDED_MISSING_TOKENS), value)
