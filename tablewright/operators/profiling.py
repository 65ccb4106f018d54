"""Data quality profiling. Each profile covers all its columns at once and returns a DataFrame.

NaN is treated as null throughout; empty strings are not.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    isnan,
    lit,
    min_by,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tablewright.functions.columns import column
from tablewright.functions.numbers import total
from tablewright.operators.cleaning import FLOAT_TYPES, nan_to_null
from tablewright.operators.joins import join_group_aggregates
from tablewright.operators.membership import bloom_might_contain
from tablewright.operators.shaping import (
    unpivot_columns,
    create_literal_df,
    select_by_type,
)
from tablewright.scratch import materialize


class DataQualityError(Exception):
    """Raised when data fails a mandatory quality check."""


class DuplicateCandidates(NamedTuple):
    """A table's row count and a predicate that matches at least all of its duplicate rows."""

    row_count: int
    may_repeat: Column


def profile_shape(df: DataFrame) -> DataFrame:
    """Return one row with the row and column counts."""
    return df.agg(
        F.count("*").alias("row_count"),
        _bigint_literal(len(df.columns)).alias("column_count"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type and null count, plus the table's shape."""
    return _unpivot_column_counts(df, df.agg(*_column_count_exprs(df)))


def observe_columns(df: DataFrame) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """Return ``df`` with observed metrics and a function that builds its column profile.

    Call the function after writing the DataFrame to get ``profile_columns`` without another scan.
    """
    observation = Observation()

    def get_profile() -> DataFrame:
        return _unpivot_column_counts(
            df, _counts_to_df(df.sparkSession, observation.get)
        )

    return df.observe(observation, *_column_count_exprs(df)), get_profile


def profile_with_duplicates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute ``profile_columns`` and full-row ``count_duplicates`` in a single pass."""
    group_size = col("_copies")
    groups = (
        nan_to_null(df)
        .groupBy(*map(column, df.columns))
        .agg(F.count("*").alias("_copies"))
    )
    _, *duplicate_exprs = _duplicate_count_exprs(group_size)
    metrics = groups.agg(*_column_count_exprs(df, group_size), *duplicate_exprs).first()
    counts = _counts_to_df(df.sparkSession, metrics.asDict())
    return _unpivot_column_counts(df, counts), counts.drop("filled")


def zero_duplicate_summary(profile: DataFrame) -> DataFrame:
    """Build the ``count_duplicates`` result for a deduplicated table from its column profile."""
    zeros = [
        _bigint_literal(0).alias(name)
        for name in ("duplicate_rows", "duplicate_groups")
    ]
    return profile.filter(col("position") == 1).select("row_count", *zeros)


def _column_count_exprs(df: DataFrame, weight: Column | int = 1) -> list[Column]:
    def is_not_missing(name: str, dtype: str) -> Column:
        value = column(name)
        return (
            value.isNotNull() & ~isnan(value)
            if dtype in FLOAT_TYPES
            else value.isNotNull()
        )

    non_null_counts = [
        total(when(is_not_missing(*field), weight)) for field in df.dtypes
    ]
    return [
        total(lit(weight)).alias("row_count"),
        array(*non_null_counts).alias("filled"),
    ]


def _counts_to_df(spark: SparkSession, counts: dict) -> DataFrame:
    dtypes = {
        name: "array<bigint>" if name == "filled" else "bigint" for name in counts
    }
    return create_literal_df(
        spark, *[lit(counts[c]).cast(dtypes[c]).alias(c) for c in counts]
    )


def _unpivot_column_counts(df: DataFrame, counts: DataFrame) -> DataFrame:
    names, types = (lit(list(values)) for values in zip(*df.dtypes))
    index = col("index")
    return counts.select(
        "row_count", posexplode("filled").alias("index", "filled")
    ).select(
        names[index].alias("column_name"),
        (index + 1).cast("bigint").alias("position"),
        types[index].alias("data_type"),
        "row_count",
        _bigint_literal(len(df.columns)).alias("column_count"),
        col("filled").alias("non_null_count"),
        (col("row_count") - col("filled")).alias("null_count"),
    )


def profile_nulls(df: DataFrame) -> DataFrame:
    """Count the nulls in each column."""
    return profile_columns(df).select("column_name", "null_count")


def check_not_null(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return the number of not-null violations and a pass flag for each required column."""
    null_counts = profile_nulls(df.select(*map(column, required_cols)))
    return null_counts.select(
        "column_name",
        col("null_count").alias("violations"),
        (col("null_count") == 0).alias("passed"),
    )


def assert_not_null(df: DataFrame, required_cols: Sequence[str]) -> None:
    """Raise ``DataQualityError`` if a required column contains a null."""
    failures = check_not_null(df, required_cols).filter(~col("passed")).collect()
    if failures:
        details = ", ".join(
            f"{row.column_name} ({row.violations} rows)" for row in failures
        )
        raise DataQualityError(f"Required columns hold nulls: {details}")


def count_duplicates(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Return one row counting duplicate rows and groups by ``keys`` (default: all columns).

    The first row of each group is not counted as a duplicate.
    """
    clean_df, keys = nan_to_null(df), keys or df.columns

    def summarize(candidates: DataFrame) -> DataFrame:
        groups = candidates.groupBy(*map(column, keys)).agg(
            F.count("*").alias("_copies")
        )
        return summarize_duplicates(groups, col("_copies"))

    # Spark cannot hash maps, and strings that are equal under a collation may hash differently.
    unhashable = {
        c.lower() for c, dtype in df.dtypes if "map<" in dtype or "collate" in dtype
    }
    hashable = [key for key in keys if key.lower() not in unhashable]
    # A single column is rarely wide enough to justify an extra hashing pass.
    if len(hashable) < 2:
        return summarize(clean_df)
    row_count, is_candidate = find_duplicate_candidates(clean_df, hashable)
    return summarize(clean_df.filter(is_candidate)).withColumn(
        "row_count", _bigint_literal(row_count)
    )


def find_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> DuplicateCandidates:
    """Build a predicate for rows that may have duplicate ``keys``, shuffling only their hashes.

    Rows that fail the predicate are unique; the rest must still be compared by value. If most rows
    are duplicates, filtering would save little, so the predicate is always true.
    """
    key_hash = xxhash64(*map(column, keys))
    count = col("count")
    observation = Observation()
    hashes = df.groupBy(key_hash.alias("key_hash")).count()
    metrics = total(count).alias("rows"), count_if(count == 1).alias("unique_rows")
    duplicates = materialize(
        hashes.observe(observation, *metrics).filter(count > 1).select("key_hash")
    )
    row_count = observation.get["rows"]
    if 2 * observation.get["unique_rows"] < row_count:
        return DuplicateCandidates(row_count, lit(True))
    return DuplicateCandidates(
        row_count, coalesce(bloom_might_contain(key_hash, duplicates), lit(False))
    )


def summarize_duplicates(groups: DataFrame, group_size: Column) -> DataFrame:
    """Build the ``count_duplicates`` result from precomputed group sizes."""
    return groups.agg(*_duplicate_count_exprs(group_size))


def _duplicate_count_exprs(group_size: Column) -> list[Column]:
    return [
        total(group_size).alias("row_count"),
        total(group_size - 1).alias("duplicate_rows"),
        count_if(group_size > 1).alias("duplicate_groups"),
    ]


def list_duplicates(
    df: DataFrame, keys: Sequence[str], size_col: str = "group_size"
) -> DataFrame:
    """Return all rows with duplicate ``keys``, adding their group size as ``size_col``."""
    duplicate_keys = (
        df.groupBy(*keys).agg(F.count("*").alias(size_col)).filter(col(size_col) > 1)
    )
    return join_group_aggregates(df, duplicate_keys, keys, "inner")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each non-null value, cast to string, sorted by descending frequency per column."""
    return _count_values(df, columns).orderBy("column_name", desc("frequency"), "value")


def describe_categorical(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the count, distinct count and mode of each column (default: all non-numeric).

    Ties for the mode resolve to the first value in code point order.
    """
    columns = columns or select_by_type(df, numeric=False).columns
    stats = (
        _count_values(df, columns)
        .groupBy("column_name")
        .agg(
            F.sum("frequency").alias("n"),
            F.count("*").alias("n_unique"),
            min_by("value", struct(-col("frequency"), "value")).alias("top_value"),
            F.max("frequency").alias("top_frequency"),
        )
    )
    return pad_column_profile(stats, columns).fillna(0, ["n", "n_unique"])


def pad_column_profile(profile: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pad a profile with a row of nulls for each ``column_name`` that had no values."""
    names = explode(lit(list(columns)).cast("array<string>")).alias("column_name")
    return create_literal_df(profile.sparkSession, names).join(
        profile, "column_name", "left"
    )


def _count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    values = unpivot_columns(nan_to_null(df), columns, "string")
    return values.groupBy("column_name", "value").agg(F.count("*").alias("frequency"))


def _bigint_literal(value: int) -> Column:
    return lit(value).cast("bigint")
