"""Profile a table with an unknown schema before defining cleaning rules."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.profiling import (
    count_duplicates,
    describe_categorical,
    profile_columns,
)
from tablewright.operators.statistics import describe_numeric, histogram
from tablewright.scratch import materialize
from tablewright.sources.exports import export_reports
from tablewright.sources.files import file_format, read_file
from tablewright.sources.inference import read_csv_inferred


def run_profile(
    spark: SparkSession, input_path: str, output_dir: str, bins: int = 100
) -> DataFrame:
    """Profile the column types, nulls, duplicates and distributions of a CSV or Parquet table."""
    if file_format(input_path) == "csv":
        df = materialize(read_csv_inferred(spark, input_path))
    else:
        df = read_file(spark, input_path)
    reports = {
        "columns": profile_columns(df),
        "duplicates": count_duplicates(df),
        "numbers": describe_numeric(df),
        "histograms": histogram(df, bins=bins).orderBy("column_name", "bin"),
        "categories": describe_categorical(df),
    }
    return export_reports(spark, output_dir, reports).select("report", "row_count")
