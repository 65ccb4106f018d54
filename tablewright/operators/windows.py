"""Skew-tolerant window functions that stay parallel when one group dominates a table.

Spark evaluates each window partition in a single task. This module splits large groups into slices,
evaluates the window per slice, and applies a carry value from the other slices: the preceding row
count or sum, or the value across the slice boundary. The table itself is shuffled once.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
)

from tablewright.functions.columns import column
from tablewright.operators.joins import join_on
from tablewright.operators.ordering import Order, to_sort_columns, to_sort_keys
from tablewright.operators.slicing import (
    SORT_KEY_COLUMN,
    SLICE_COLUMN,
    get_min_slice_rows,
    slice_skewed_groups,
)
from tablewright.parallel import run_concurrently
from tablewright.scratch import materialize


class WindowFunction(Protocol):
    """A window function that can be evaluated slice by slice."""

    source: str | None
    """The input column, if any."""

    def over(self, window: WindowSpec) -> Column:
        """Evaluate the function over a window that covers the whole group."""

    def summarize(self, sort_key: Column) -> Column:
        """Return the per-slice aggregate that other slices depend on."""

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Compute a slice's carry value from the slice summaries of its group."""

    def resume(self, window: WindowSpec, carry_value: Column) -> Column:
        """Evaluate the function over one slice; ``carry_value`` is null for an unsplit group."""


@dataclass(frozen=True)
class RowNumber:
    """The 1-based row number within the group."""

    source = None

    def over(self, window: WindowSpec) -> Column:
        return row_number().over(window).cast("bigint")

    def summarize(self, sort_key: Column) -> Column:
        return count("*")

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def resume(self, window: WindowSpec, carry_value: Column) -> Column:
        return self.over(window) + coalesce(carry_value, lit(0))


@dataclass(frozen=True)
class RunningSum:
    """The cumulative sum through the current row, ignoring nulls; null until the first value."""

    source: str

    def over(self, window: WindowSpec) -> Column:
        return F.sum(self.source).over(window.rowsBetween(Window.unboundedPreceding, 0))

    def summarize(self, sort_key: Column) -> Column:
        return F.sum(self.source)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def resume(self, window: WindowSpec, carry_value: Column) -> Column:
        local_sum = self.over(window)
        return coalesce(carry_value + local_sum, local_sum, carry_value)


@dataclass(frozen=True)
class Lag:
    """The previous row's value; null for the first row of a group."""

    source: str

    def over(self, window: WindowSpec) -> Column:
        return lag(self.source).over(window)

    def summarize(self, sort_key: Column) -> Column:
        return max_by(self.source, sort_key)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return lag(summary).over(summary_window)

    def resume(self, window: WindowSpec, carry_value: Column) -> Column:
        return call_function("lag", col(self.source), lit(1), carry_value).over(window)


@dataclass(frozen=True)
class Lead:
    """The next row's value; null for the last row of a group."""

    source: str

    def over(self, window: WindowSpec) -> Column:
        return lead(self.source).over(window)

    def summarize(self, sort_key: Column) -> Column:
        return min_by(self.source, sort_key)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return lead(summary).over(summary_window)

    def resume(self, window: WindowSpec, carry_value: Column) -> Column:
        return call_function("lead", col(self.source), lit(1), carry_value).over(window)


@dataclass(frozen=True)
class DenseRank:
    """The dense rank of ``source`` within the group. The window must be ordered by it alone."""

    source: str

    def over(self, window: WindowSpec) -> Column:
        return dense_rank().over(window).cast("bigint")

    def summarize(self, sort_key: Column) -> Column:
        value = struct(self.source)
        endpoints = min_by(value, sort_key).alias("first"), max_by(
            value, sort_key
        ).alias("last")
        return struct(count_distinct(value).alias("values"), *endpoints)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        preceding_count = F.sum(summary["values"]).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        tie_spans_boundary = (
            lag(summary["last"]).over(summary_window).eqNullSafe(summary["first"])
        )
        return preceding_count - count_if(tie_spans_boundary).over(summary_window)

    def resume(self, window: WindowSpec, carry_value: Column) -> Column:
        return self.over(window) + coalesce(carry_value, lit(0))


@dataclass(frozen=True)
class GroupTotal:
    """The ``sum`` or ``count`` of non-null values over the whole group."""

    source: str
    function: str = "sum"

    def over(self, window: WindowSpec) -> Column:
        return call_function(self.function, col(self.source)).over(
            _unbounded_frame(window)
        )

    def summarize(self, sort_key: Column) -> Column:
        return call_function(self.function, col(self.source))

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(_unbounded_frame(summary_window))

    def resume(self, window: WindowSpec, carry_value: Column) -> Column:
        return coalesce(carry_value, self.over(window))


def with_window_columns(
    df: DataFrame, keys: Sequence[str], order: Order, /, **functions: WindowFunction
) -> DataFrame:
    """Add one column per window function, partitioned by ``keys`` and ordered by ``order``.

    Ties are broken by the functions' input columns, and remaining ties get consecutive positions.
    With no keys, the whole table is one group and the result is sorted by ``order``.
    """
    return _apply_window_functions(df, keys, order, functions, is_sorted=not keys)


def sort_with_window_columns(
    df: DataFrame, keys: Sequence[str], order: Order, /, **functions: WindowFunction
) -> DataFrame:
    """Like ``with_window_columns``, but also sort by ``keys`` and ``order`` in the same shuffle."""
    return _apply_window_functions(df, keys, order, functions, is_sorted=True)


def _apply_window_functions(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    functions: Mapping[str, WindowFunction],
    is_sorted: bool,
) -> DataFrame:
    order_columns = {key.name for key in to_sort_keys(order)}
    order = [
        *order,
        *sorted({f.source for f in functions.values() if f.source} - order_columns),
    ]
    # Windows sort null partition keys first; an is-null flag before each key puts them last.
    null_flags = {f"_lacks_{key}": column(key).isNull() for key in keys if is_sorted}
    partition_keys = [*chain.from_iterable(zip(null_flags, keys))] or keys

    sliced = slice_skewed_groups(df, keys, order, is_sorted)
    if sliced is None:
        input_df = df.repartition(1).withColumns(null_flags) if null_flags else df
        group_window = Window.partitionBy(*partition_keys).orderBy(
            *to_sort_columns(order)
        )
        window_columns = [
            f.over(group_window).alias(name) for name, f in functions.items()
        ]
        return input_df.select(*map(column, df.columns), *window_columns)

    slice_keys = [*keys, SLICE_COLUMN]
    carry_functions = {f"_carried_{name}": f for name, f in functions.items()}
    summary_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    carry_df = (
        sliced.rows.filter(sliced.is_cut)
        .groupBy(*slice_keys)
        .agg(
            *[
                f.summarize(col(SORT_KEY_COLUMN)).alias(name)
                for name, f in carry_functions.items()
            ]
        )
        .withColumns(
            {
                name: f.carry(col(name), summary_window)
                for name, f in carry_functions.items()
            }
        )
    )
    if is_sorted:
        input_df = sliced.rows.repartitionById(sliced.slice_count, SLICE_COLUMN)
    else:
        input_df = sliced.rows.repartition(*slice_keys)
    # Safe to broadcast: there are at most two carry rows per range bound, regardless of table size.
    input_df = join_on(
        input_df, broadcast(carry_df), slice_keys, "left", null_safe=True
    )
    slice_window = Window.partitionBy(SLICE_COLUMN, *partition_keys).orderBy(
        *to_sort_columns(order)
    )
    window_columns = [
        f.resume(slice_window, col(f"_carried_{name}")).alias(name)
        for name, f in functions.items()
    ]
    return input_df.withColumns(null_flags).select(
        *map(column, df.columns), *window_columns
    )


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_ranks(
    df: DataFrame, keys: Sequence[str], /, dense: bool = False, **orders: Order
) -> DataFrame:
    """Add one rank column per ordering, partitioned by ``keys``.

    Ties share a rank and leave a gap unless ``dense`` is set. For large tables, the distinct values
    are ranked and joined back, which avoids a full sort and skew from frequent values. ``df`` is
    scanned more than once, so materialize it first if it is expensive to compute.
    """
    if df.count() <= get_min_slice_rows(df):
        rank = dense_rank() if dense else F.rank()
        window = Window.partitionBy(*keys)
        for name, order in orders.items():
            df = df.withColumn(
                name, rank.over(window.orderBy(*to_sort_columns(order))).cast("bigint")
            )
        return df

    rank_actions = [
        partial(_rank_distinct_values, df, keys, o, name, dense)
        for name, o in orders.items()
    ]
    for ranks in run_concurrently(df.sparkSession, *rank_actions):
        df = join_on(df, ranks, ranks.columns[:-1], "left", null_safe=True)
    return df


def _rank_distinct_values(
    df: DataFrame, keys: Sequence[str], order: Order, name: str, dense: bool
) -> DataFrame:
    """Materialize the distinct key and sort values, with their rank as the last column."""
    group_columns = [*keys, *(key.name for key in to_sort_keys(order))]
    value_counts = materialize(
        df.groupBy(*group_columns).agg(count("*").alias("_ties"))
    )
    if dense:
        ranks = with_window_columns(value_counts, keys, order, **{name: RowNumber()})
    else:
        cumulative_counts = with_window_columns(
            value_counts, keys, order, _through=RunningSum("_ties")
        )
        ranks = cumulative_counts.withColumn(name, col("_through") - col("_ties") + 1)
    return materialize(ranks.select(*group_columns, name))
