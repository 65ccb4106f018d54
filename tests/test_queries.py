"""Test each built-in query against its reference SQL on realistic, edge-case and empty tables."""

from functools import cmp_to_key

import pytest

from tablewright.operators.ordering import desc, to_sort_keys
from tablewright.operators.slicing import MIN_SLICE_ROWS_CONF
from tablewright.queries.catalogue import discover_queries
from tests.compare import assert_matches_sql, get_physical_plan

QUERIES = discover_queries()
WITH_SQL = [name for name, query in QUERIES.items() if query.sql]

# The output sort order that each query guarantees.
EXPECTED_SORT_ORDERS = {
    "avg_salary_by_department": [desc("avg_salary")],
    "category_average_delta": ["category", desc("sales")],
    "countries_by_region": [desc("total_countries")],
    "customer_sales_rank": ["sales_rank"],
    "endpoint_latency": [desc("avg_response_time_ms")],
    "endpoint_latency_gap": ["performance_rank", "endpoint"],
    "endpoint_latency_rank": ["performance_rank"],
    "errors_by_endpoint": [desc("total_errors")],
    "head_rows": ["row_id"],
    "hourly_trend": ["request_hour"],
    "list_duplicates": ["title"],
    "month_over_month": ["sales_month"],
    "orders_sales_by_month": ["order_month"],
    "orders_sorted_export": ["position"],
    "orders_top_customers": [desc("total_sales")],
    "orders_top_products": [desc("quantity")],
    "product_dense_rank": ["category", "product_rank_in_category"],
    "requests_by_endpoint": [desc("total_requests")],
    "requests_by_method": [desc("total_requests")],
    "requests_by_status": [desc("total_requests")],
    "route_statistics": [desc("total_requests")],
    "sort_rows": ["department_id", desc("hire_date")],
    "top_k": [desc("weekly_sales")],
    "value_counts": ["column_name", desc("frequency")],
}

# Queries that switch to a different plan when a group is too large for one task.
BUCKETED_QUERIES = [
    "category_average_delta",
    "customer_sales_rank",
    "describe_numeric",
    "endpoint_latency_gap",
    "endpoint_latency_rank",
    "endpoint_priority",
    "next_product_transitions",
    "next_purchase",
    "orders_sorted_export",
    "previous_purchase_delta",
    "product_dense_rank",
    "purchase_number",
    "running_total",
    "sales_window_reports_job",
]

# Physical operators that evaluate Python UDFs or compare every pair of rows.
SLOW_OPERATORS = ["EvalPython", "CartesianProduct", "NestedLoopJoin"]


def assert_no_slow_operator(df) -> None:
    assert not [
        operator for operator in SLOW_OPERATORS if operator in get_physical_plan(df)
    ]


def assert_query_result(spark, name: str, data_dir: str) -> None:
    result = QUERIES[name].run(spark, data_dir)
    rows = assert_matches_sql(result, QUERIES[name].sql, data_dir)
    assert_no_slow_operator(result)
    keys = [
        (result.columns.index(k.name), k.descending)
        for k in to_sort_keys(EXPECTED_SORT_ORDERS.get(name, []))
    ]

    def compare_rows(left: tuple, right: tuple) -> int:
        for index, descending in keys:
            a, b = left[index], right[index]
            if a != b:
                return (
                    1 if a is None else -1 if b is None or (a < b) != descending else 1
                )
        return 0

    assert rows == sorted(rows, key=cmp_to_key(compare_rows))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, folder):
    assert_query_result(spark, name, request.getfixturevalue(folder))


@pytest.mark.parametrize("folder, slice_rows", [("small_dir", 10), ("odd_dir", 1)])
@pytest.mark.parametrize("name", BUCKETED_QUERIES)
def test_sliced_query_matches_reference_sql(
    spark, request, configure, name, folder, slice_rows
):
    configure(
        {MIN_SLICE_ROWS_CONF: slice_rows, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    assert_query_result(spark, name, request.getfixturevalue(folder))


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - set(WITH_SQL)))
def test_query_without_sql_handles_edge_cases(spark, request, name, folder):
    result = QUERIES[name].run(spark, request.getfixturevalue(folder))
    result.collect()
    assert_no_slow_operator(result)


@pytest.mark.parametrize(
    "name, scan",
    [
        ("errors_by_endpoint", "GreaterThanOrEqual(status_code,400)"),
        (
            "errors_by_endpoint",
            "ReadSchema: struct<endpoint:string,status_code:bigint>",
        ),
        ("filter_compare", "GreaterThan(weekly_sales,10000.0)"),
        (
            "drop_null_rows",
            "PushedFilters: [IsNotNull(customer_id), IsNotNull(unit_price)]",
        ),
        ("retail_holiday_uplift", "PushedFilters: [IsNotNull(weekly_sales)]"),
        ("countries_by_region", "EqualTo(feed,countries)"),
        ("department_current_payroll", "LessThanOrEqual(effective_date,2024-12-31)"),
        (
            "month_over_month",
            "ReadSchema: struct<order_date:string,sales_amount:bigint>",
        ),
    ],
)
def test_predicate_pushdown_and_column_pruning(spark, small_dir, name, scan):
    assert scan in get_physical_plan(QUERIES[name].run(spark, small_dir))
