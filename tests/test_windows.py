"""Test that sliced window functions exactly match Spark's native window functions."""

import random
from datetime import date, datetime, timezone
from math import inf, nan

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    dense_rank,
    desc_nulls_last,
    expr,
    lag,
    lead,
    row_number,
    spark_partition_id,
    when,
)

from tablewright.operators.ordering import desc, sample_n, to_sort_columns, sort_rows
from tablewright.operators.slicing import (
    MIN_SLICE_ROWS_CONF,
    SLICE_COLUMN,
    slice_skewed_groups,
)
from tablewright.operators.windows import (
    DenseRank,
    GroupTotal,
    Lag,
    Lead,
    RowNumber,
    RunningSum,
    sort_with_window_columns,
    with_ranks,
    with_window_columns,
)
from tests.compare import assert_same_rows, rows
from tests.tables import table


@pytest.fixture(autouse=True)
def small_slices(configure):
    configure({MIN_SLICE_ROWS_CONF: 1})


def events(spark, copies: int = 0):
    """Build skewed data with nulls and ties: a hot key, a frequent null key and many rare keys."""
    rng = random.Random(3)
    keys = ["hot"] * 400 + [None] * 200 + [f"k{n % 150}" for n in range(400)]
    data = [
        (k, rng.choice([None, *range(60)]), rng.choice([None, *range(-3, 9)]))
        for k in keys
    ]
    return table(
        spark, "key string, time bigint, amount bigint", data + [("hot", 9, 2)] * copies
    )


@pytest.mark.parametrize("copies", [0, 500])
@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_functions_match_native_windows(spark, keys, copies):
    df = events(spark, copies)
    functions = {"n": RowNumber(), "a": Lag("amount"), "b": Lead("amount")}
    order_by = [desc("time"), "key"]
    result = with_window_columns(
        df, keys, order_by, **functions, c=RunningSum("amount")
    )

    window = Window.partitionBy(*keys).orderBy(*to_sort_columns([*order_by, "amount"]))
    expected = df.select(
        "*",
        row_number().over(window),
        lag("amount").over(window),
        lead("amount").over(window),
        F.sum("amount").over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    assert_same_rows(result, expected)


def test_global_window_returns_sorted_rows(spark):
    numbered_df = with_window_columns(
        events(spark, 500), [], [desc("time")], n=RowNumber()
    )
    assert [row.n for row in numbered_df.collect()] == list(range(1, 1_501))
    assert numbered_df.rdd.getNumPartitions() > 8


def test_running_sum_stays_null_across_leading_null_slices(spark):
    df = spark.range(300).withColumn("amount", when(col("id") == 200, 5))
    result = with_window_columns(df, [], ["id"], so_far=RunningSum("amount")).drop(
        "amount"
    )
    assert_same_rows(result, [(n, 5 if n >= 200 else None) for n in range(300)])


@pytest.mark.parametrize("dense", [False, True])
@pytest.mark.parametrize("keys", [["key"], []])
def test_ranks_match_native_windows(spark, keys, dense):
    df = events(spark, copies=500)
    rank = dense_rank() if dense else F.rank()
    window = Window.partitionBy(*keys)
    sort_orders = F.desc("time"), asc_nulls_last("amount")
    expected = df.select(
        "*", *[rank.over(window.orderBy(order)) for order in sort_orders]
    )
    assert_same_rows(
        with_ranks(df, keys, dense, latest=[desc("time")], least=["amount"]), expected
    )


@pytest.mark.parametrize(
    "kind, examples",
    [
        ("string", ["", "a", "a\0", "ab", "B", "é", "～", "\U0001f3a7", '"', "\\"]),
        ("double", [nan, inf, -inf, 0.0, 1e-300, -2.5]),
        ("bigint", [-(2**63), -1, 0, 2**63 - 1]),
        ("boolean", [True, False]),
        ("date", [date(1, 1, 1), date(1582, 10, 10), date(2024, 9, 8)]),
        (
            "timestamp_ntz",
            [datetime(2024, 9, 8, 0, 30, 0, micros) for micros in (0, 1, 2000)],
        ),
        (
            "timestamp",
            [datetime(2024, 1, day, tzinfo=timezone.utc) for day in (1, 2, 3)],
        ),
    ],
)
def test_slicing_preserves_descending_order_for_each_type(spark, kind, examples):
    df = table(spark, f"x {kind}", [(value,) for value in [*examples, None]])
    expected = df.withColumn(
        "n", row_number().over(Window.orderBy(*to_sort_columns([desc("x")])))
    )
    assert_same_rows(with_window_columns(df, [], [desc("x")], n=RowNumber()), expected)


@pytest.mark.parametrize(
    "time", ["id", "0"], ids=["distinct rows", "copies of one row"]
)
def test_skewed_key_is_split_into_small_slices(spark, time):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id % 999) AS key", f"{time} AS time"
    )
    sizes = (
        slice_skewed_groups(df, ["key"], ["time"])
        .rows.groupBy("key", SLICE_COLUMN)
        .count()
    )
    assert sizes.agg(F.max("count")).first()[0] < 2_000


def test_small_groups_are_not_sliced(spark):
    df = spark.range(30_000).selectExpr("id % 999 AS key", "id AS time")
    assert slice_skewed_groups(df, ["key"], ["time"]) is None


def test_sort_distributes_ties_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(0, 32_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id) AS x"
    )
    sizes = (
        sort_rows(df, ["x"])
        .withColumn("task", spark_partition_id())
        .groupBy("task")
        .count()
    )
    assert sizes.agg(F.max("count")).first()[0] < 8_000


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(1_000)
    sample = rows(sample_n(df, "id", 10, seed=1))
    assert [position for _, position in sample] == list(range(1, 11))
    assert sample == rows(
        sample_n(df.orderBy(F.desc("id")).repartition(5), "id", 10, seed=1)
    )
    assert sample != rows(sample_n(df, "id", 10, seed=2))
    assert sample_n(spark.range(3), "id", 10).count() == 3


def test_sample_is_uniformly_distributed(spark):
    decile_counts = (
        sample_n(spark.range(100_000), "id", 5_000)
        .groupBy(expr("id div 10000"))
        .count()
    )
    assert all(400 < count < 600 for _, count in rows(decile_counts))


@pytest.mark.parametrize("slice_rows", [20, 10**6])
def test_sorted_windows_match_native_values_and_order(spark, configure, slice_rows):
    configure({MIN_SLICE_ROWS_CONF: slice_rows})
    df = spark.range(900).selectExpr(
        "nullif(greatest(id % 7, 3), 6) AS key",
        "nullif(least(id % 31, 20), 4) AS amount",
    )
    window = Window.partitionBy("key")
    expected = df.select(
        "*",
        dense_rank().over(window.orderBy(desc_nulls_last("amount"))),
        F.sum("amount").over(window),
        F.count("amount").over(window),
    ).orderBy(asc_nulls_last("key"), desc_nulls_last("amount"))
    functions = {
        "rank": DenseRank("amount"),
        "total": GroupTotal("amount"),
        "size": GroupTotal("amount", "count"),
    }
    result = sort_with_window_columns(df, ["key"], [desc("amount")], **functions)
    assert result.collect() == expected.collect()


def test_window_supports_thousands_of_slices(spark, configure):
    configure({MIN_SLICE_ROWS_CONF: 1, "spark.sql.shuffle.partitions": 750})
    df = spark.range(30_000, numPartitions=2).selectExpr("0 AS key", "id")
    assert slice_skewed_groups(df, ["key"], ["id"]).slice_count > 2_500
    numbered_df = with_window_columns(df, ["key"], ["id"], number=RowNumber())
    assert numbered_df.filter("number = id + 1").count() == 30_000
