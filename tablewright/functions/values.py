"""Scalar value recoding: flags, sentinel values, bucketing and unit conversion."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, isnan, lit, lower, raise_error, when


def null_safe_equals(value: Column, other: object) -> Column:
    """Return true if the value equals ``other`` and false otherwise, never null."""
    return value.eqNullSafe(other)


def null_safe_not_equals(value: Column, other: object) -> Column:
    """Return false only if the value equals ``other``. Unlike ``!=``, this keeps nulls in filters."""
    return ~value.eqNullSafe(other)


def sentinel_to_null(value: Column, *sentinels: object) -> Column:
    """Replace values that exactly match a sentinel with null."""
    return when(~value.isin(*sentinels), value)


def require_parsed(parsed: Column, source: Column, error_prefix: str) -> Column:
    """Return ``parsed``, failing the job if a non-null ``source`` was parsed to null."""
    message = concat(lit(f"{error_prefix}: "), source.cast("string"))
    return coalesce(parsed, when(source.isNotNull(), raise_error(message)))


def finite_or_null(number: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = number.cast("double")
    return when(F.abs(number) < float("inf"), number)


def bucketize(
    number: Column, buckets: Sequence[tuple[float, str]], missing_label: str
) -> Column:
    """Label a number by its first match in ascending ``(inclusive upper bound, label)`` buckets.

    Null and NaN map to ``missing_label``. Numbers above the last bound map to null.
    """
    label = when(number.isNull() | isnan(number), missing_label)
    for upper_bound, name in buckets:
        label = label.when(number <= upper_bound, name)
    return label


def convert_units(
    amount: Column, unit: Column, source_units: Collection[str], divisor: float
) -> Column:
    """Divide the amount if its lowercased unit is in ``source_units``; otherwise leave it as is."""
    return when(lower(unit).isin(*source_units), amount / divisor).otherwise(amount)
