"""Tests for join semantics and skew handling."""

import pytest
from pyspark.sql.functions import col

from tablewright.operators.joins import (
    count_orphans,
    join_on,
    join_group_aggregates,
    left_join_one_to_many,
)
from tests.compare import assert_same_rows, get_physical_plan, rows
from tests.tables import table

# Disable automatic broadcast joins and lower the AQE thresholds so a small table counts as skewed.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def left(spark):
    return table(
        spark, "key bigint, name string", [(1, "a"), (1, "a"), (2, "b"), (None, "c")]
    )


@pytest.fixture
def right(spark):
    return table(
        spark, "key bigint, amount bigint", [(1, 10), (1, None), (3, 30), (None, 40)]
    )


@pytest.fixture
def skewed(spark):
    return spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS pad"
    )


@pytest.mark.parametrize("null_safe, partner", [(False, None), (True, 40)])
def test_null_keys_match_only_in_null_safe_joins(left, right, null_safe, partner):
    expected = [(1, "a", 10), (1, "a", None)] * 2 + [
        (2, "b", None),
        (None, "c", partner),
    ]
    assert_same_rows(join_on(left, right, ["key"], "left", null_safe), expected)
    assert_same_rows(left_join_one_to_many(left, right, ["key"], null_safe), expected)


def test_join_on_rejects_full_outer_join(left, right):
    with pytest.raises(ValueError, match="full"):
        join_on(left, right, ["key"], "full")


def test_counts_orphan_rows_and_keys(left, right):
    assert rows(count_orphans(left.union(left), "key", right, "key")) == [(8, 2, 2, 1)]


def test_one_to_many_join_handles_right_side_skew(spark, configure, skewed):
    configure(SMALL_CLUSTER_CONF)
    joined = left_join_one_to_many(spark.range(30_000).toDF("key"), skewed, ["key"])
    assert len(joined.collect()) == 39_999
    assert "skew=true" in get_physical_plan(joined)


def test_aggregate_join_handles_skew_without_broadcast(configure, skewed):
    configure(SMALL_CLUSTER_CONF)
    joined = join_group_aggregates(skewed, skewed.groupBy("key").count(), ["key"])
    assert max(row["count"] for row in joined.collect()) == 10_000
    assert "skew=true" in get_physical_plan(joined)


def test_small_aggregate_join_avoids_shuffle(skewed):
    df = skewed.withColumn("key", col("key") % 5)
    assert "hashpartitioning" not in get_physical_plan(
        join_group_aggregates(df, df.groupBy("key").count(), ["key"])
    )


def test_one_to_many_join_reuses_left_shuffle_exchange(spark, configure, skewed):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    joined = left_join_one_to_many(
        skewed, spark.range(100).selectExpr("id AS key", "id"), ["key"]
    )
    assert len(joined.collect()) == 30_000
    assert "ReusedExchange" in get_physical_plan(joined)
