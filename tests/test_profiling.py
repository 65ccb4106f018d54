"""Test profiling and statistics against NumPy, and approximations against their error bounds."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    count,
    count_distinct,
    create_map,
    sha2,
    when,
)

from tablewright.operators import profiling, statistics
from tablewright.operators.membership import BLOOM_MAX_BITS_CONF
from tablewright.plans import logs
from tablewright.queries import quality
from tablewright.sources.data_folder import load_table
from tablewright.sources.schemas import SERVER_LOGS
from tests.compare import assert_same_rows, connect, get_physical_plan, rows
from tests.shuffles import measure_shuffle_bytes
from tests.tables import table


def assert_is_near_quantile(estimate, values, probability, tolerance):
    values = np.asarray(values)
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).mean() <= probability + tolerance
    assert (values <= estimate).mean() >= probability - tolerance


@pytest.mark.parametrize("size", [2, 999, 1_000, 1_002, 40_000])
def test_exact_quartiles_match_numpy(spark, size):
    rng = np.random.default_rng(size)
    columns = {
        "smooth": rng.lognormal(size=size),
        "rising": np.arange(size, dtype=float),
        "two.values": np.arange(size) % 2 * 100.0,
        "one_hot_value": np.where(rng.random(size) < 0.4, 0.0, rng.normal(size=size)),
    }
    df = table(
        spark, ", ".join(f"`{name}` double" for name in columns), zip(*columns.values())
    )
    expected = [
        (name, size, x.mean(), x.std(ddof=1), *np.quantile(x, [0, 0.25, 0.5, 0.75, 1]))
        for name, x in columns.items()
    ]
    assert_same_rows(statistics.describe_numeric(df), expected)


def test_histogram_matches_numpy(spark):
    values = np.random.default_rng(0).normal(size=500)
    df = table(spark, "varied double, constant int", [(x, 7) for x in values])
    expected = []
    for name, x in {"varied": values, "constant": np.full(500, 7)}.items():
        counts, edges = np.histogram(x, bins=20)
        expected += [
            (name, n, edges[n], edges[n + 1], int(counts[n])) for n in range(20)
        ]
    assert_same_rows(statistics.histogram(df, bins=20), expected)


def test_describe_categorical_accepts_numeric_column(spark):
    df = table(spark, "stars double", [(5.0,), (4.5,), (5.0,), (4.5,), (float("nan"),)])
    assert rows(profiling.describe_categorical(df, ["stars"])) == [
        ("stars", 4, 2, "4.5", 2)
    ]


@pytest.mark.parametrize("filter_bits", [1, 1 << 20])
def test_count_duplicates_compares_values_not_hashes(spark, configure, filter_bits):
    configure({BLOOM_MAX_BITS_CONF: filter_bits})
    hash_collisions = [("x", None, 1.0), (None, "x", 1.0)]
    distinct_rows = [("X", None, 1.0), ("x ", None, 1.0), ("", "", None)]
    duplicates = [
        (None, None, None),
        (None, None, float("nan")),
        ("y", "", -0.0),
        *[("y", "", 0.0)] * 2,
    ]
    data = (
        hash_collisions
        + distinct_rows
        + duplicates
        + [("z", str(n), 1.0) for n in range(20)]
    )
    df = table(spark, "`a.b` string, key_hash string, count double", data)
    assert rows(profiling.count_duplicates(df)) == [(30, 3, 2)]
    assert rows(profiling.count_duplicates(df, ["key_hash", "count"])) == [(30, 5, 3)]
    assert rows(profiling.count_duplicates(df, ["key_hash"])) == [(30, 7, 2)]


@pytest.mark.parametrize("size", [0, 1, 5])
def test_count_duplicates_returns_zero_for_unique_rows(spark, size):
    df = table(spark, "n int, name string", [(n, None) for n in range(size)])
    assert rows(profiling.count_duplicates(df)) == [(size, 0, 0)]


def test_count_duplicates_supports_maps_and_collated_strings(spark):
    data = [
        (1, 1, "a", 1),
        (1, 1, "A", 1),
        (1, 1, "a", 2),
        *[(2, n, "a", 1) for n in range(7)],
    ]
    df = table(spark, "x int, y int, name string, tag int", data).withColumns(
        {"name": collate("name", "UTF8_LCASE"), "tag": create_map("tag", "tag")}
    )
    assert rows(profiling.count_duplicates(df)) == [(10, 1, 1)]


def test_count_duplicates_avoids_shuffling_unique_rows(spark):
    number = when(col("id") % 5 > 0, col("id")).otherwise(0)
    df = spark.range(20_000).select(
        number.alias("n"), sha2(F.hex(number), 512).alias("text")
    )

    def assert_duplicate_counts() -> None:
        assert rows(profiling.count_duplicates(df)) == [(20_000, 3_999, 1)]

    assert measure_shuffle_bytes(spark, assert_duplicate_counts) < 20 * 20_000


def test_count_duplicates_skips_bloom_filter_when_most_rows_are_duplicates(spark):
    df = table(spark, "n int, name string", [(1, "a"), (1, "a"), (2, "a")])
    counts_df = profiling.count_duplicates(df)
    assert rows(counts_df) == [(3, 1, 1)]
    assert "might_contain" not in get_physical_plan(counts_df)


def test_null_in_required_column_raises_data_quality_error(spark):
    df = table(spark, "os string, battery double", [("", 1.0), ("x", None)])
    profiling.assert_not_null(df, ["os"])
    with pytest.raises(profiling.DataQualityError, match=r"battery \(1 rows\)"):
        profiling.assert_not_null(df, ["os", "battery"])


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_approx_quartiles_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    column_stats = quality.describe_numeric_approx(spark, data_dir).collect()
    assert len(column_stats) == 12
    with connect(data_dir) as conn:
        for row in column_stats:
            name = row.column_name
            query = (
                f"SELECT {name} FROM {row.table_name} WHERE isfinite({name}::DOUBLE)"
            )
            values = conn.sql(query).fetchall()
            assert row.n == len(values)
            for quartile, probability in statistics.QUARTILES.items():
                if values:
                    assert_is_near_quantile(row[quartile], values, probability, 0.002)
                else:
                    assert row[quartile] is None


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_approx_latency_percentiles_are_within_tolerance(spark, request, folder):
    requests = load_table(spark, request.getfixturevalue(folder), SERVER_LOGS)
    latencies = defaultdict(list)
    for endpoint, latency_ms in rows(requests.select("endpoint", "response_time_ms")):
        if latency_ms is not None:
            latencies[endpoint].append(latency_ms)
    estimates = logs.latency_percentiles_approx(requests).collect()
    assert {row.endpoint: row.n for row in estimates} == {
        k: len(v) for k, v in latencies.items()
    }
    for row in estimates:
        for name, probability in logs.LATENCY_PERCENTILES.items():
            assert_is_near_quantile(
                row[name], latencies[row.endpoint], probability, 0.002
            )


@pytest.mark.parametrize("folder", ["large_dir", "odd_dir", "empty_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, folder):
    requests = load_table(spark, request.getfixturevalue(folder), SERVER_LOGS)
    aggs = [count("*"), count_distinct("user_id"), count_distinct("endpoint")]
    day = col("request_ts").cast("date").cast("string")
    exact = {
        period: counts for period, *counts in rows(requests.groupBy(day).agg(*aggs))
    }
    exact["all"] = list(requests.agg(*aggs).first())

    estimated = {
        period: counts for period, *counts in rows(logs.daily_summary_approx(requests))
    }
    assert estimated.keys() == exact.keys()
    for period, (total, *distinct_counts) in estimated.items():
        assert total == exact[period][0]
        assert distinct_counts == pytest.approx(exact[period][1:], rel=0.03)
