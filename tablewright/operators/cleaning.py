"""Validation, casting, imputation and deduplication. NaN is always treated as missing."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    greatest,
    isnan,
    least,
    lit,
    max_by,
    nanvl,
    struct,
    when,
)
from pyspark.sql.types import FractionalType

from tablewright.functions.columns import column, typed_null
from tablewright.functions.dates import parse_first_matching_format
from tablewright.functions.values import require_parsed
from tablewright.operators.joins import join_group_aggregates
from tablewright.operators.shaping import numeric_columns

FLOAT_TYPES = ("float", "double")


class ValidationResult(NamedTuple):
    """Accepted and rejected rows. Rejected rows are unchanged except for an added ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def screen(df: DataFrame, reason: Column) -> ValidationResult:
    """Accept rows where ``reason`` is null and reject the rest."""
    rejected_df = df.withColumn("reason", reason).filter(col("reason").isNotNull())
    return ValidationResult(df.filter(reason.isNull()), rejected_df)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every column. Spark treats NaN as larger than any other value."""
    float_dtypes = {name: dtype for name, dtype in df.dtypes if dtype in FLOAT_TYPES}
    return df.withColumns(
        {c: nanvl(column(c), typed_null(float_dtypes[c])) for c in float_dtypes}
    )


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows missing any of ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    dtypes = dict(df.dtypes)
    for name in columns:
        df = df.filter(column(name).isNotNull())
        if dtypes[name] in FLOAT_TYPES:
            df = df.filter(~isnan(column(name)))
    return df


def with_parsed_timestamps(
    df: DataFrame, input_col: str, formats: Sequence[str], output_col: str
) -> DataFrame:
    """Add the parsed timestamp and ``matched_format``, the first format matching ``input_col``."""
    matched_format, timestamp = parse_first_matching_format(column(input_col), formats)
    return df.withColumns({"matched_format": matched_format, output_col: timestamp})


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns, failing the job on an invalid value regardless of ANSI mode.

    Casting a fractional value to an integer type also fails, where Spark would truncate it.
    """
    dtypes = dict(df.dtypes)

    def strict_cast(name: str, dtype: str) -> Column:
        value = column(name)
        converted = column(name).try_cast(dtype)
        if dtype.endswith("int") and isinstance(
            df.schema[name].dataType, FractionalType
        ):
            value, converted = when(~isnan(value), value), when(
                converted == value, converted
            )
        return require_parsed(converted, value, f"{name} is no {dtype}")

    return df.withColumns(
        {c: strict_cast(c, t) for c, t in types.items() if dtypes[c] != t}
    )


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill nulls with a constant per column. Unlike ``fillna``, this also supports dates."""
    return df.withColumns(
        {c: coalesce(column(c), lit(value)) for c, value in values.items()}
    )


def fill_global_mean(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cast ``columns`` (default: all numeric) to double and impute each with its own mean.

    All means are computed in one aggregation and inlined as literals, so filling adds no shuffle.
    """
    columns = numeric_columns(df) if columns is None else columns
    if not columns:
        return df
    values = {
        name: nanvl(column(name).cast("double"), typed_null("double"))
        for name in columns
    }
    means = df.agg(*[_mean(value) for value in values.values()]).first()
    return df.withColumns(
        {name: coalesce(values[name], lit(mean)) for name, mean in zip(values, means)}
    )


def fill_group_mean(df: DataFrame, value_col: str, keys: Sequence[str]) -> DataFrame:
    """Impute a column with its group mean. Nulls remain for null keys and all-missing groups."""
    value = nanvl(column(value_col).cast("double"), typed_null("double"))
    means = (
        drop_missing(df, keys)
        .groupBy(*keys)
        .agg(_mean(value).alias("_mean"), bool_or(value.isNull()).alias("_has_gap"))
        .filter("_has_gap")
        .drop("_has_gap")
    )
    filled_df = join_group_aggregates(df, means, keys).withColumn(
        value_col, coalesce(value, col("_mean"))
    )
    return filled_df.drop("_mean")


def deduplicate_keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the highest row by ``order_by``. Nulls rank lowest.

    Named ``aggregates`` are computed over the whole group and add or replace columns. Partial
    aggregation leaves one row per group and task before the shuffle, so skew adds no cost.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    last_row = max_by(struct(*value_cols), struct(*order_by)).alias("_last")
    agg_df = df.groupBy(*keys).agg(
        last_row, *[a.alias(name) for name, a in aggregates.items()]
    )
    columns = dict.fromkeys([*df.columns, *aggregates])
    return agg_df.select(
        *[col("_last")[c].alias(c) if c in value_cols else c for c in columns]
    )


def _mean(values: Column) -> Column:
    # Clamp to [min, max]: floating-point error can shift the mean of identical values, so an
    # imputed row would no longer equal an otherwise identical row that already had the value.
    return least(greatest(avg(values), F.min(values)), F.max(values))
