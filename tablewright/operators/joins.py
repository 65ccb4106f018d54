"""Skew-tolerant equi-joins that never require a hot key to fit in a single task.

None of these joins forces a broadcast. Spark broadcasts a side that is below its size threshold;
otherwise, adaptive query execution (AQE) splits skewed partitions. These operators cover the two
cases AQE cannot split: the right side of a left join, and a join directly on an aggregate.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from tablewright.functions.columns import column
from tablewright.functions.numbers import total
from tablewright.scratch import materialize


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on shared key columns, keeping one copy of each.

    With ``null_safe``, null keys match each other, as they do in ``groupBy``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"Unsupported join type: {how}")
    aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    conditions = [
        column(key).eqNullSafe(col(alias)) if null_safe else column(key) == col(alias)
        for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def left_join_one_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Left join to a table that may have any number of rows per key.

    Runs as an inner join, where AQE can split both sides, unioned with the unmatched left rows.
    The anti join that finds those rows shuffles only the distinct keys of ``right``. Both joins
    use the same condition, so they share one shuffle of the left table.
    """
    for key in [] if null_safe else keys:
        right = right.filter(column(key).isNotNull())
    matched_df = join_on(left, right, keys, "inner", null_safe=True)
    unmatched_df = join_on(
        left, right.select(*keys).distinct(), keys, "left_anti", null_safe=True
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def join_group_aggregates(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join each row to its group's aggregates in ``agg_df``, using null-safe key equality.

    This replaces a window over whole groups, which would put each group in one task. ``agg_df`` is
    materialized first so that Spark knows its size before shuffling ``df``: a small table is
    broadcast, and a large one uses a shuffle join whose skewed partitions can be split.
    """
    return join_on(df, materialize(agg_df), keys, how, null_safe=True)


def count_orphans(
    child: DataFrame, key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return one row counting child rows, null foreign keys and keys missing from the parent."""
    key_counts = child.groupBy(column(key).alias("key")).agg(count("*").alias("rows"))
    parent_keys = parent.groupBy(column(parent_key).alias("key")).agg(
        lit(True).alias("known")
    )
    is_orphan = col("key").isNotNull() & col("known").isNull()
    return key_counts.join(parent_keys, "key", "left").agg(
        total("rows").alias("child_rows"),
        total(when(col("key").isNull(), col("rows"))).alias("null_rows"),
        total(when(is_orphan, col("rows"))).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
    )
