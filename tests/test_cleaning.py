"""Tests for imputation, casting, deduplication and reshaping."""

from math import nan

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import count

from tablewright.operators import cleaning, shaping
from tablewright.plans import orders, retail
from tablewright.sources.schemas import GROCERY_SALES, SHOP_ORDERS, STORE_EXTRAS
from tests.compare import assert_same_rows, rows
from tests.tables import table


def test_global_mean_fills_only_numeric_columns(spark):
    data = [(1, nan, None, None), (2, 4.0, None, "x"), (None, None, None, None)]
    filled_df = cleaning.fill_global_mean(
        table(spark, "a int, b double, c double, d string", data)
    )
    assert [dtype for _, dtype in filled_df.dtypes] == [
        "double",
        "double",
        "double",
        "string",
    ]
    assert rows(filled_df) == [
        (1, 4, None, None),
        (2, 4, None, "x"),
        (1.5, 4, None, None),
    ]


def test_group_mean_leaves_null_keys_and_all_null_groups_unfilled(spark):
    data = [("a", 1.0), ("a", 2.0), ("a", nan), ("b", None), (None, 5.0), (None, None)]
    filled_df = cleaning.fill_group_mean(
        table(spark, "k string, x double", data), "x", ["k"]
    )
    assert_same_rows(filled_df, [*data[:2], ("a", 1.5), *data[3:]])


def test_group_mean_of_identical_values_has_no_floating_point_error(spark):
    df = table(spark, "k string, x double", [("a", 0.1)] * 3 + [("a", None)]).coalesce(
        1
    )
    assert rows(cleaning.fill_group_mean(df, "x", ["k"]).distinct()) == [("a", 0.1)]


def test_deduplicate_keep_last_preserves_whole_rows_and_is_idempotent(spark):
    data = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("a", None, "undated"),
        (None, 1, "x"),
        (None, 2, "y"),
    ]
    df = table(spark, "k string, version int, note string", data).repartition(3)
    latest_df = cleaning.deduplicate_keep_last(df, ["k"], ["version"], n=count("*"))
    assert_same_rows(latest_df, [("a", 2, None, 3), (None, 2, "y", 2)])
    assert_same_rows(
        cleaning.deduplicate_keep_last(latest_df, ["k"], ["version"]), latest_df
    )


def test_invalid_cast_raises_even_without_ansi_mode(spark, configure):
    configure({"spark.sql.ansi.enabled": "false"})
    with pytest.raises(SparkRuntimeException, match="n is no bigint: many"):
        cleaning.cast_columns(
            table(spark, "n string", [("many",)]), {"n": "bigint"}
        ).collect()


def test_integer_cast_rejects_fractional_values(spark):
    def cast_to_bigint(*amounts):
        return rows(
            cleaning.cast_columns(
                table(spark, "x double", zip(amounts)), {"x": "bigint"}
            )
        )

    assert cast_to_bigint(2.0, nan, None) == [(2,), (None,), (None,)]
    with pytest.raises(SparkRuntimeException, match="x is no bigint: 19.99"):
        cast_to_bigint(19.99)


def test_flatten_structs_is_recursive_and_preserves_arrays(spark):
    nested_df = spark.sql(
        "SELECT named_struct('b', named_struct('c.d', 1), 'e', array(2)) AS a"
    )
    flat_df = shaping.flatten_structs(nested_df)
    assert (flat_df.columns, rows(flat_df)) == (["a.b.c.d", "a.e"], [(1, [2])])
    assert shaping.select_by_type(flat_df, numeric=False).columns == ["a.e"]


def test_order_prices_are_filled_after_dropping_null_customers_and_before_deduplication(
    spark,
):
    def make_order(order_id, customer, price):
        return {
            "order_id": order_id,
            "customer_id": customer,
            "category": "a",
            "unit_price": price,
        }

    data = [
        make_order(1, "c", 10.0),
        make_order(2, "c", 40.0),
        make_order(3, None, 9e9),
        make_order(4, "c", None),
    ]
    data.append(data[0])
    cleaned_df = orders.clean_orders(table(spark, SHOP_ORDERS, data))
    assert_same_rows(
        cleaned_df.select("order_id", "unit_price"), [(1, 10.0), (2, 40.0), (4, 20.0)]
    )


def test_weekly_sales_are_filled_after_join_and_before_threshold_filter(spark):
    amounts = {1: 2_000.0, 2: 30_000.0, 3: None, 4: 9e9}
    sales_df = table(
        spark, GROCERY_SALES, [(n, 1, "2024-01-05", x) for n, x in amounts.items()]
    )
    extras_df = table(spark, STORE_EXTRAS, [{"row_index": n} for n in (1, 2, 3)])
    cleaned_df = retail.clean_sales(retail.join_extras(sales_df, extras_df))
    assert_same_rows(cleaned_df.select("weekly_sales"), [(30_000.0,), (16_000.0,)])


@pytest.mark.parametrize(
    "undated, expected",
    [(37_000.0, [(1, 14_500.0), (2, 17_000.0)]), (1_000.0, [(1, 12_000.0)])],
)
def test_monthly_averages_are_the_same_before_and_after_cleaning(
    spark, undated, expected
):
    january, february = "2024-01-05", "2024-02-02"
    data = [
        (january, 2e3),
        (january, 12e3),
        (january, nan),
        (february, None),
        (None, undated),
    ]
    sales_df = table(spark, GROCERY_SALES, [(n, 1, *row) for n, row in enumerate(data)])
    extras_df = table(spark, STORE_EXTRAS, [{"row_index": n} for n in range(len(data))])
    joined_df = retail.join_extras(sales_df, extras_df)
    assert rows(retail.average_sales_by_month(retail.with_month(joined_df))) == expected
    assert (
        rows(retail.average_sales_by_month(retail.clean_sales(joined_df))) == expected
    )
