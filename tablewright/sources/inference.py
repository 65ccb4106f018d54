"""Infer types for string columns without sampling, so a single value can change the result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, posexplode, when

from tablewright.functions.columns import column
from tablewright.functions.csv_records import (
    MISSING_TOKENS,
    is_plain_decimal,
    is_plain_integer,
)
from tablewright.functions.dates import parse_iso_date
from tablewright.functions.text import is_full_match
from tablewright.functions.values import finite_or_null, sentinel_to_null
from tablewright.operators.cleaning import cast_columns
from tablewright.sources.files import read_file
from tablewright.sources.inputs import EXTENDED_MISSING_TOKENS

_TIMESTAMP = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
)

# A leading zero indicates a code, such as a postcode, and would be lost in a numeric cast.
_INTEGER = "(?:0|[1-9][0-9]*+)"
_NUMBER = rf"[-+]?(?:{_INTEGER}(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][-+]?[0-9]++)?"
_LARGEST_EXACT_DOUBLE = 2**53

# The narrowest Spark type for each combination of value types. All others fall back to string.
_COLUMN_TYPES = {
    frozenset({"integer"}): "bigint",
    frozenset({"long_integer"}): "bigint",
    frozenset({"integer", "long_integer"}): "bigint",
    frozenset({"decimal"}): "double",
    frozenset({"integer", "decimal"}): "double",
    frozenset({"boolean"}): "boolean",
    frozenset({"date"}): "date",
    frozenset({"timestamp"}): "timestamp_ntz",
    frozenset({"date", "timestamp"}): "timestamp_ntz",
}


def count_value_types(df: DataFrame, strict: bool = False) -> dict[str, dict[str, int]]:
    """Count the values in each string column by inferred type.

    With ``strict``, values are matched against the feed format and classified as ``missing``,
    ``integer``, ``decimal`` or ``text``. Otherwise, signs, exponents and more missing-value tokens
    are accepted, and ``boolean``, ``date`` and ``timestamp`` are also detected. A ``long_integer``
    fits in a bigint but may lose precision as a double; larger integers count as ``text``.
    """
    cells = df.select(
        posexplode(array(*map(column, df.columns))).alias("index", "value")
    )
    counts = {name: {} for name in df.columns}
    value_type = (_infer_feed_value_type if strict else _infer_value_type)(col("value"))
    for index, type_name, count in cells.groupBy("index", value_type).count().collect():
        counts[df.columns[index]][type_name] = count
    return counts


def infer_column_type(type_counts: dict[str, int]) -> str:
    """Return the Spark type for a column with the given value type counts."""
    return _COLUMN_TYPES.get(frozenset(type_counts) - {"missing"}, "string")


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV and infer its schema, at the cost of one extra pass.

    Missing-value tokens become null, except in text columns, where they may be legitimate values.
    """
    raw_df = read_file(spark, path)
    counts = count_value_types(raw_df)
    types = {
        name: infer_column_type(type_counts) for name, type_counts in counts.items()
    }
    normalized_cols = {
        name: sentinel_to_null(column(name), *EXTENDED_MISSING_TOKENS)
        for name, type_counts in counts.items()
        if types[name] != "string" or type_counts.keys() == {"missing"}
    }
    return cast_columns(raw_df.withColumns(normalized_cols), types)


def register_csv(spark: SparkSession, path: str, view_name: str) -> DataFrame:
    """Create or replace a temporary view over a CSV, with an inferred schema."""
    read_csv_inferred(spark, path).createOrReplaceTempView(view_name)
    return spark.table(view_name)


def _infer_feed_value_type(value: Column) -> Column:
    return (
        when(value.isNull() | value.isin(*MISSING_TOKENS), "missing")
        .when(is_plain_integer(value), "integer")
        .when(is_plain_decimal(value), "decimal")
        .otherwise("text")
    )


def _infer_value_type(value: Column) -> Column:
    as_bigint = value.try_cast("bigint")
    integer_type = (
        when(
            as_bigint.between(-_LARGEST_EXACT_DOUBLE, _LARGEST_EXACT_DOUBLE), "integer"
        )
        .when(as_bigint.isNotNull(), "long_integer")
        .otherwise("text")
    )
    is_number = (
        is_full_match(value, _NUMBER)
        & finite_or_null(value.try_cast("double")).isNotNull()
    )
    is_timestamp = (
        is_full_match(value, _TIMESTAMP) & value.try_cast("timestamp_ntz").isNotNull()
    )
    return (
        when(value.isNull() | value.isin(*EXTENDED_MISSING_TOKENS), "missing")
        .when(is_full_match(value, f"[-+]?{_INTEGER}"), integer_type)
        .when(is_number, "decimal")
        .when(is_full_match(value, "(?i)true|false"), "boolean")
        .when(parse_iso_date(value).isNotNull(), "date")
        .when(is_timestamp, "timestamp")
        .otherwise("text")
    )
