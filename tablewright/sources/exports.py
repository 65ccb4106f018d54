"""Write job outputs, convert between file formats and validate the written data."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tablewright.filesystem import join_path, is_subpath
from tablewright.functions.columns import column, explode_rows
from tablewright.functions.numbers import total
from tablewright.operators.shaping import create_literal_df
from tablewright.parallel import run_concurrently
from tablewright.sources.files import (
    file_format,
    is_write_complete,
    read_file,
    write_table,
)
from tablewright.sources.inputs import read_table
from tablewright.sources.schemas import TableSchema


def write_outputs(
    spark: SparkSession, output_dir: str, outputs: Mapping[str, DataFrame]
) -> None:
    """Write DataFrames concurrently to relative paths, choosing each format by file extension."""
    writes = [
        partial(write_table, df, join_path(output_dir, name))
        for name, df in outputs.items()
    ]
    run_concurrently(spark, *writes)


def export_reports(
    spark: SparkSession,
    output_dir: str,
    reports: Mapping[str, DataFrame | str],
    control_columns: Sequence[str] = (),
) -> DataFrame:
    """Write each report (a DataFrame or a Spark SQL query) to ``<name>.csv``.

    Returns ``report, row_count, column_count, control_total``, measured during the writes. The
    control total is the sum of the first of ``control_columns`` present in the report. Control
    columns should have exact numeric types.
    """
    observed_dfs, observations = {}, {}
    for name, report in reports.items():
        df = spark.sql(report) if isinstance(report, str) else report
        control_col = next(
            (column(c) for c in control_columns if c in df.columns), lit(0)
        )
        observations[name] = Observation()
        observed_dfs[name] = df.observe(
            observations[name],
            count("*").alias("rows"),
            total(control_col).alias("control"),
        )
    write_outputs(
        spark, output_dir, {f"{name}.csv": df for name, df in observed_dfs.items()}
    )

    summary = explode_rows(
        {
            "report": name,
            "row_count": lit(observation.get["rows"]).cast("bigint"),
            "column_count": lit(len(observed_dfs[name].columns)).cast("bigint"),
            "control_total": lit(observation.get["control"]) + lit(0).cast("bigint"),
        }
        for name, observation in observations.items()
    )
    return create_literal_df(spark, summary)


def convert(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    schema: TableSchema | None = None,
) -> None:
    """Convert a table between CSV and Parquet. Without a schema, CSV columns remain strings."""
    file_format(output_path)
    if is_subpath(spark, input_path, output_path):
        raise ValueError(
            f"Replacing {output_path} would destroy the input {input_path}"
        )
    df = (
        read_table(spark, input_path, schema)
        if schema
        else read_file(spark, input_path)
    )
    write_table(df, output_path)


def check_output(source: DataFrame, path: str) -> DataFrame:
    """Reconcile a written output with its source DataFrame and return a one-row summary.

    The check passes if the row counts and headers match. A missing or incomplete output fails.
    """
    spark = source.sparkSession
    is_complete = is_write_complete(spark, path)
    output_df = read_file(spark, path) if is_complete else spark.range(0).drop("id")

    float_cols = {name for name, dtype in source.dtypes if dtype in ("float", "double")}
    null_count = lit(0).cast("bigint")
    for name in output_df.columns:
        text = coalesce(column(name).cast("string"), lit(""))
        null_count += count_if(text.isin(["", "NaN"] if name in float_cols else [""]))

    metrics_df = output_df.agg(
        count("*").alias("read_rows"), null_count.alias("null_cells")
    )
    headers_match = lit(is_complete and output_df.columns == source.columns)
    return metrics_df.select(
        source.agg(count("*")).scalar().alias("source_rows"),
        "read_rows",
        lit(len(output_df.columns)).cast("bigint").alias("column_count"),
        lit(",".join(output_df.columns)).alias("header"),
        "null_cells",
    ).withColumn("passed", headers_match & (col("source_rows") == col("read_rows")))
