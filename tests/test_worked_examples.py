"""Test reports against hand-computed results, as a check independent of their reference SQL."""

from datetime import date
from itertools import permutations, product
from math import nan

import pytest

from tablewright.queries import health, hr, logs, orders, retail, sales
from tests import odd_rows
from tests.compare import assert_same_rows
from tests.tables import write_parquet

FIRST = "2024-03-01"
SECOND = "2024-03-02"
FIFTH = "2024-03-05"


@pytest.fixture
def folder(spark, tmp_path):
    """Provide a function that writes the given rows to a data directory; other inputs are empty."""

    def make_data_dir(**tables) -> str:
        inputs = [
            (schema, tables.get(schema.name, [])) for schema, _ in odd_rows.TABLES
        ]
        for schema, data in [*odd_rows.LOOKUPS, *inputs]:
            write_parquet(tmp_path / f"{schema.name}.parquet", schema, data)
        return str(tmp_path)

    return make_data_dir


@pytest.fixture
def trial(folder):
    return folder(
        user_profiles=[("u", "u@example.org", 30.0)],
        user_health=[
            ("u", FIRST, 60.0, 90.0, "7.5h", 40),
            ("u", FIRST, 60.0, 90.0, "7.5h", 40),
            ("u", SECOND, 80.0, 70.0, "6h", 101),
            ("v", FIRST, 70.0, nan, "no data", 20),
            ("v", "someday", 1.0, 1.0, "1h", -1),
        ],
        supplement_usage=[
            ("u", FIRST, "Zinc", 1.0, "g", False, 0),
            ("u", FIRST, "Iron", 1.0, "g", False, 0),
            ("u", FIFTH, "Zinc", 1.0, "g", True, 0),
            ("v", FIRST, "Zinc", 1.0, "g", False, 0),
        ],
    )


def make_order(order_id, customer_id, item, order_date, quantity=1, price=2.0) -> dict:
    fields = {
        "order_id": order_id,
        "customer_id": customer_id,
        "product": item,
        "order_date": order_date,
    }
    return {
        **fields,
        "category": "c",
        "country": "X",
        "quantity": quantity,
        "unit_price": price,
    }


def make_request(endpoint, status_code, latency_ms) -> dict:
    return {
        "endpoint": endpoint,
        "status_code": status_code,
        "response_time_ms": latency_ms,
    }


def test_placebo_effect_counts_each_reading_and_exposure_once(spark, trial):
    expected = [("Sleep", False, 2, 2, 65.0, 90.0, 7.5, 30.0)]
    assert_same_rows(health.supplement_placebo_effect(spark, trial), expected)


def test_required_check_counts_violations_after_join_fanout(spark, trial):
    violations = {
        "user_id": 0,
        "date": 0,
        "email": 1,
        "activity_level": 1,
        "daily_entry": 2,
    }
    expected = [(check, 6, count, count == 0) for check, count in violations.items()]
    assert_same_rows(health.health_required_check(spark, trial), expected)


def test_daily_coverage_counts_sum_to_days_in_user_date_range(spark, trial):
    start_date = date(2024, 3, 1)
    end_date = date(2024, 3, 5)
    expected = [
        ("u", start_date, end_date, 1, 1, 1, 2),
        ("v", start_date, start_date, 1, 0, 0, 0),
    ]
    assert_same_rows(health.health_daily_coverage(spark, trial), expected)


def test_holiday_uplift_ignores_duplicate_extras_and_missing_sales(spark, folder):
    amounts = {1: 30.0, 2: 10.0, 3: 20.0, 4: nan, 5: 7.0, 6: 99.0}
    extras = [(1, 9, 1), (2, 9, 0), (2, 9, 0), (3, 9, 0), (4, 9, 1), (5, 8, 0)]
    data_dir = folder(
        grocery_sales=[(index, 4, None, amount) for index, amount in amounts.items()],
        store_extras=[
            dict(zip(["row_index", "dept", "is_holiday"], row)) for row in extras
        ],
    )
    expected = [(4, 9, 1, 2, 30.0, 15.0, 2.0), (4, 8, 0, 1, None, 7.0, None)]
    assert_same_rows(retail.retail_holiday_uplift(spark, data_dir), expected)


def test_transitions_exclude_null_customers_and_placeholder_dates(spark, folder):
    ann_purchases = [
        ("mug", FIRST),
        ("jug", SECOND),
        ("mug", FIFTH),
        ("rug", FIFTH),
        ("hat", "1900-01-01"),
    ]
    data = [make_order(n, "ann", *purchase) for n, purchase in enumerate(ann_purchases)]
    data += [
        data[0],
        make_order(5, "bo", "mug", FIRST),
        make_order(6, "bo", "jug", FIFTH),
    ]
    data += [make_order(7, None, "mug", FIRST), make_order(8, None, "hat", SECOND)]
    assert_same_rows(
        sales.next_product_transitions(spark, folder(shop_orders=data)),
        [
            ("mug", "jug", 2, 2, 2.5, 2 / 3),
            ("mug", "rug", 1, 1, 0.0, 1 / 3),
            ("jug", "mug", 1, 1, 3.0, 1.0),
        ],
    )


def test_cleaning_audit_reports_duplicates_created_by_imputation(spark, folder):
    data = [make_order(1, "ann", "mug", FIRST)] * 2 + [
        make_order(1, "ann", "mug", FIRST, price=nan)
    ]
    data += [
        make_order(2, "bo", None, None),
        make_order(3, None, "mug", FIRST, price=50.0),
    ]
    assert_same_rows(
        orders.orders_cleaning_audit(spark, folder(shop_orders=data)),
        [
            ("raw", 5, 4, 1, 1),
            ("with_customer", 4, 3, 1, 1),
            ("filled", 4, 1, 0, 2),
            ("deduplicated", 2, 1, 0, 0),
        ],
    )


def test_conflicting_versions_exclude_exact_duplicates(spark, folder):
    data = [
        make_order(1, "ann", "mug", day, n)
        for day, n in [(FIRST, 1), (FIRST, 3), (None, 1)]
    ]
    data += [make_order(2, "bo", "jug", FIRST)] * 2
    result = orders.orders_conflicting_versions(spark, folder(shop_orders=data))
    assert_same_rows(result, [(1, 3, 1, 1, 3, 4.0)])


def test_salary_period_ends_day_before_next_effective_date(spark, folder):
    start_date = date(2023, 1, 1)
    raise_date = date(2024, 3, 1)
    data = [
        (1, 50, start_date),
        (1, 60, raise_date),
        (1, 65, raise_date),
        (1, None, date(2025, 1, 1)),
        (2, 9, None),
    ]
    expected = [
        (1, start_date, date(2024, 2, 29), 50, None),
        (1, raise_date, None, 65, 15),
    ]
    assert_same_rows(hr.employee_salary_periods(spark, folder(salaries=data)), expected)


def test_route_statistics_groups_by_normalized_endpoint(spark, folder):
    data = [
        ("/item/1", 200, 10),
        ("/Item/22/", 500, 21),
        ("/item/1?q", 404, None),
        ("/a", 200, 5),
    ]
    result = logs.route_statistics(
        spark, folder(server_logs=[make_request(*row) for row in data])
    )
    assert_same_rows(
        result, [("/item/{id}", 3, 3, 2, 2 / 3, 15.5), ("/a", 1, 1, 0, 0.0, 5.0)]
    )


def test_priority_score_ties_on_equal_ranks_and_increases_with_better_ranks(
    spark, folder
):
    data = [
        make_request(
            f"/{prefix}-{num_requests}-{num_errors}-{latency_ms}",
            500 if n < num_errors else 200,
            latency_ms,
        )
        for prefix, num_requests, num_errors, latency_ms in product(
            "ab", (2, 3, 9), (0, 1, 2), (None, 5, 80)
        )
        for n in range(num_requests)
    ]
    endpoints = logs.endpoint_priority(spark, folder(server_logs=data)).collect()
    assert len(endpoints) == 54
    for a, b in permutations(endpoints, 2):
        rank_diffs = [
            b[f"{metric}_rank"] - a[f"{metric}_rank"]
            for metric in ("traffic", "error", "latency")
        ]
        if not any(rank_diffs):
            assert a.priority_score == b.priority_score
        elif min(rank_diffs) >= 0:
            assert a.priority_score > b.priority_score
