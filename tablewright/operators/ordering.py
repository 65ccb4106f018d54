"""Sorting, top-k and sampling. Nulls sort last in both directions; strings sort by code point."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, row_number, spark_partition_id, xxhash64

from tablewright.functions.columns import column


class SortKey(NamedTuple):
    """A column name and sort direction. A plain string used in its place sorts ascending."""

    name: str
    descending: bool = False


Order = Sequence[str | SortKey]


def desc(name: str) -> SortKey:
    """Return a descending sort key for the column."""
    return SortKey(name, descending=True)


def to_sort_keys(order_by: Order) -> list[SortKey]:
    """Normalize ``order_by`` to sort keys with explicit directions."""
    return [SortKey(key) if isinstance(key, str) else key for key in order_by]


def to_sort_columns(order_by: Order) -> list[Column]:
    """Convert ``order_by`` to sort expressions for ``orderBy``."""
    return [
        column(name).desc_nulls_last() if descending else column(name).asc_nulls_last()
        for name, descending in to_sort_keys(order_by)
    ]


def sort_rows(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort the DataFrame globally. The order of tied rows is unspecified.

    Range partitioning sends rows that tie on every key to one task. The source partition ID is
    added as a final sort key so that large runs of ties can be split across tasks.
    """
    tagged_df = df.withColumn("_origin", spark_partition_id())
    return tagged_df.orderBy(*to_sort_columns(order_by), "_origin").drop("_origin")


def top_k(
    df: DataFrame, order_by: Order, k: int, position: str | None = None
) -> DataFrame:
    """Return the top ``k`` rows, with a 1-based row number if ``position`` names a column.

    Each task keeps only its top ``k`` rows, which avoids a full sort. End ``order_by`` with a
    unique column to break ties deterministically.
    """
    sort_cols = to_sort_columns(order_by)
    top_df = df.orderBy(*sort_cols).limit(k)
    if position is None:
        return top_df
    return top_df.withColumn(
        position, row_number().over(Window.orderBy(*sort_cols)).cast("bigint")
    )


def sample_n(df: DataFrame, key: str, n: int, seed: int | str = 0) -> DataFrame:
    """Sample exactly ``n`` random rows, or all if there are fewer, numbered in a ``draw`` column.

    Rows are selected by a hash of the seed and their unique ``key``, so a seed yields the same
    sample regardless of input order or partitioning.
    """
    hashed_df = df.withColumn("_ticket", xxhash64(lit(str(seed)), column(key)))
    return top_k(hashed_df, ["_ticket", key], n, position="draw").drop("_ticket")
