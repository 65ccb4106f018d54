"""Read feeds as DataFrames of raw records, so that a malformed record never fails a whole file.

Every record has at least ``record_id`` and ``body``, whether it is read from the landing table or
directly from the source files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    input_file_name,
    lower,
    min_by,
    struct,
    transform,
    when,
)

from tablewright.filesystem import get_extension
from tablewright.functions.columns import column, with_pushdown_barrier, typed_null
from tablewright.functions.csv_records import (
    MISSING_TOKENS,
    is_csv_record,
    join_csv_record,
    split_csv_record,
    unquote,
)
from tablewright.functions.nested import is_json_object
from tablewright.functions.values import sentinel_to_null
from tablewright.operators.cleaning import ValidationResult, screen
from tablewright.scratch import materialize
from tablewright.sources.archives import is_archived, unpack
from tablewright.sources.data_folder import load_table
from tablewright.sources.files import file_format, load, read_file, read_schema_only
from tablewright.sources.inputs import (
    SchemaError,
    conform_to_schema,
    read_table,
    require_headers,
    with_file_position,
)
from tablewright.sources.json_files import read_json_elements
from tablewright.sources.schemas import LANDED_RECORDS, TableSchema


def json_rejection_reason(body: Column) -> Column:
    """Return the rejection reason for ``body``, or null if it is a single JSON object."""
    return _empty_body_reason(body).when(~is_json_object(body), "not_json_object")


def csv_rejection_reason(body: Column, schema: TableSchema) -> Column:
    """Return the rejection reason for ``body``, or null if it is valid CSV for the schema."""
    num_fields = len(schema.columns)
    numeric_indices = [
        i for i, dtype in enumerate(schema.columns.values()) if dtype != "string"
    ]
    return (
        _empty_body_reason(body)
        .when(is_csv_record(body, num_fields, numeric_indices), typed_null("string"))
        .when(is_csv_record(body, num_fields), "bad_number")
        .otherwise("bad_fields")
    )


def parse_csv_feed(records: DataFrame, schema: TableSchema) -> ValidationResult:
    """Validate the records of a CSV feed and parse the accepted ones into typed columns."""
    accepted, rejected = screen(records, csv_rejection_reason(col("body"), schema))
    return ValidationResult(split_fields(accepted, schema), rejected)


def split_fields(records: DataFrame, schema: TableSchema) -> DataFrame:
    """Replace a well-formed CSV ``body`` with typed columns, converting missing values to null."""
    passthrough_cols = [name for name in records.columns if name != "body"]
    split_df = records.withColumn(
        "_fields", with_pushdown_barrier(split_csv_record(col("body")))
    )
    fields = [
        sentinel_to_null(unquote(split_df["_fields"][i]), *MISSING_TOKENS)
        .cast(dtype)
        .alias(name)
        for i, (name, dtype) in enumerate(schema.columns.items())
    ]
    return split_df.select(*passthrough_cols, *fields)


def load_feed(spark: SparkSession, data_dir: str, feed_name: str) -> DataFrame:
    """Load the landed records of one feed from a data directory."""
    return load_table(spark, data_dir, LANDED_RECORDS).filter(col("feed") == feed_name)


def read_csv_feed(
    spark: SparkSession, path: str, schema: TableSchema
) -> ValidationResult:
    """Read and parse a CSV feed from landed records or from a table with the feed's columns.

    Each line of a CSV file is one record. Lines are validated and rejected in their raw form, so
    an unbalanced quote affects only its own line.
    """
    header_df = read_schema_only(spark, path)
    if "body" in header_df.columns:
        records = read_table(spark, path, LANDED_RECORDS).filter(
            col("feed") == schema.name
        )
        return parse_csv_feed(records, schema)
    if file_format(path) == "parquet":
        return parse_csv_feed(_to_csv_records(read_file(spark, path), schema), schema)

    renames = {
        header: name
        for name, header in require_headers(header_df.columns, schema).items()
    }
    fields = [
        renames.get(header, f"_other_{i}") for i, header in enumerate(header_df.columns)
    ]
    file_schema = TableSchema(
        schema.name, {c: schema.columns.get(c, "string") for c in fields}
    )
    accepted, rejected = parse_csv_feed(_read_csv_data_lines(spark, path), file_schema)
    return ValidationResult(
        accepted.select("record_id", *map(column, schema.columns)), rejected
    )


def read_json_feed(spark: SparkSession, path: str, feed_name: str) -> DataFrame:
    """Read a JSON feed from landed records, an archive or source files.

    A ``.json`` file contains an array of records or a single record and is streamed by one task.
    A ``.jsonl`` file contains one record per line and is split across tasks.
    """
    extension = get_extension(path)
    if extension == "json":
        return read_json_elements(spark, path)
    if extension != "jsonl":
        return read_table(spark, path, LANDED_RECORDS).filter(col("feed") == feed_name)

    lines = with_file_position(
        load(spark.read.format("text"), path).toDF("body"), "record_id"
    )
    line = col("body")
    raw_fields = [
        (lines[name] if name in lines.columns else typed_null(dtype)).alias(name)
        for name, dtype in LANDED_RECORDS.columns.items()
    ]
    record = when(is_archived(line), unpack(line)).otherwise(struct(*raw_fields))
    return lines.select(with_pushdown_barrier(record).alias("record")).select(
        "record.*"
    )


def _read_csv_data_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV lines, skipping headers and empty lines. All files must have the same header."""
    raw_df = load(spark.read.format("text"), path).filter(col("value") != "")
    lines = with_file_position(
        raw_df.select("value", input_file_name().alias("file")), "line"
    )
    first_line_aggs = F.min("line").alias("line"), min_by("value", "line").alias("top")
    header_lines = materialize(lines.groupBy("file").agg(*first_line_aggs))
    header_names = transform(split_csv_record(lower("top")), unquote)
    if header_lines.select(header_names).distinct().count() > 1:
        raise SchemaError(f"The files of {path} have different headers")
    records = lines.join(header_lines, "line", "left_anti")
    return records.select(
        (col("line") - 1).alias("record_id"), col("value").alias("body")
    )


def _to_csv_records(df: DataFrame, schema: TableSchema) -> DataFrame:
    # Spark formats large and small doubles in scientific notation, which the feed format forbids.
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    decimal_df = df.withColumns(
        {c: column(c).try_cast("decimal(38,20)") for c in float_cols}
    )
    text_schema = schema.as_text().with_columns(record_id="bigint")
    rows = conform_to_schema(with_file_position(decimal_df, "record_id"), text_schema)
    return rows.select(
        "record_id", join_csv_record(list(map(column, schema.columns))).alias("body")
    )


def _empty_body_reason(body: Column) -> Column:
    return when(body.isNull() | (body == ""), "no_body")
