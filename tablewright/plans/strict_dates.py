"""Load tables with strict date validation: a single invalid date fails the whole load.

Nulls and empty strings are treated as missing dates and load as null. Whitespace is not trimmed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, nullif, when

from tablewright.filesystem import is_subpath
from tablewright.functions.columns import column
from tablewright.functions.dates import parse_date
from tablewright.functions.values import require_parsed
from tablewright.operators.cleaning import screen
from tablewright.sources.files import read_file, rejected_path, save_parquet


class InvalidDateError(ValueError):
    """Raised when a date column's value, ``text``, is not a valid date in the declared format."""

    def __init__(self, date_column: str, date_format: str, text: str):
        super().__init__(f"{date_column} is no {date_format} date: {text}")
        self.text = text


def load_strictly(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    date_column: str,
    date_format: str,
) -> DataFrame:
    """Parse the date column and write Parquet, raising before the write if any date is invalid."""
    df = _read_input(spark, input_path, output_path)
    # Validate before writing so that a rejected load leaves the previous run's output intact.
    if (
        invalid_row := df.filter(_is_invalid_date(date_column, date_format))
        .select(column(date_column))
        .first()
    ):
        raise InvalidDateError(date_column, date_format, invalid_row[0])
    return save_parquet(with_strict_dates(df, date_column, date_format), output_path)


def load_or_quarantine(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    date_column: str,
    date_format: str,
) -> DataFrame:
    """Attempt a strict load; if date validation fails, quarantine invalid rows and load the rest.

    Returns a one-row summary with the validation outcome, any offending value and load statistics.
    """
    df = _read_input(spark, input_path, output_path)
    offending_text = None
    valid_df, invalid_df = screen(
        df, when(_is_invalid_date(date_column, date_format), "bad_date")
    )
    try:
        loaded_df = load_strictly(
            spark, input_path, output_path, date_column, date_format
        )
    except InvalidDateError as error:
        offending_text = error.text
        loaded_df = save_parquet(
            with_strict_dates(valid_df, date_column, date_format), output_path
        )
    quarantined_df = save_parquet(invalid_df, rejected_path(output_path))
    parsed_date = column(date_column)
    return loaded_df.agg(
        lit(offending_text is not None).alias("refused"),
        lit(offending_text).cast("string").alias("offending_text"),
        quarantined_df.agg(count("*")).scalar().alias("bad_rows"),
        count("*").alias("loaded_rows"),
        count_if(parsed_date.isNull()).alias("missing_dates"),
        F.min(parsed_date).alias("first_date"),
        F.max(parsed_date).alias("last_date"),
    )


def with_strict_dates(df: DataFrame, date_column: str, date_format: str) -> DataFrame:
    """Parse ``date_column`` as a date. An invalid value fails the Spark job that evaluates it."""
    text = _null_if_empty(date_column)
    error_message = f"{date_column} is no {date_format} date"
    return df.withColumn(
        date_column, require_parsed(parse_date(text, date_format), text, error_message)
    )


def _read_input(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    if is_subpath(spark, input_path, output_path):
        raise ValueError(
            f"Replacing {output_path} would destroy the input {input_path}"
        )
    return read_file(spark, input_path)


def _null_if_empty(date_column: str) -> Column:
    return nullif(column(date_column).cast("string"), lit(""))


def _is_invalid_date(date_column: str, date_format: str) -> Column:
    text = _null_if_empty(date_column)
    return text.isNotNull() & parse_date(text, date_format).isNull()
