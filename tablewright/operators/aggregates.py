"""Grouped count and sum aggregations shared across domains."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc

from tablewright.functions.numbers import total


def count_by(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Count rows per ``key``, including null, sorted by descending count."""
    return (
        df.groupBy(key).agg(count("*").alias(output_col)).orderBy(desc(output_col), key)
    )


def sum_by(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Sum ``value_col`` per non-null ``key``, without sorting. An all-null group sums to 0."""
    return (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(total(value_col).alias(value_col))
    )
