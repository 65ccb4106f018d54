"""Tests for the order cleaning audit: counts on edge-case rows and shuffle size."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import sha2

from tablewright.plans import orders
from tests.compare import assert_same_rows
from tests.shuffles import measure_shuffle_bytes
from tests.tables import table


@pytest.mark.parametrize("sound", [0, 30])
def test_nulls_and_duplicates_are_counted_at_every_stage(spark, sound):
    # All rows are synthetic, including those with unparseable dates.
    data = [
        (1, "c", "pen", "office", 1, 4.0, "2024-01-05", "NL"),
        (1, "c", "pen", "office", 1, None, "2024-01-05", "NL"),
        (1, "c", "pen", "office", 1, float("nan"), "2024-01-05", "NL"),
        (2, "c", None, None, 1, None, "soon", ""),
        (2, "c", None, None, 1, None, None, ""),
        (2, "c", None, None, 1, None, "1900-01-01", ""),
        (2, "c", None, None, 1, None, "2024-01-06", ""),
        (3, "d", "ink", "office", 2, None, "2024-02-30", None),
        (4, "d", "ink", "office", 2, None, "2024-02-03", None),
        (5, None, "ink", "office", 2, 90.0, "2024-02-03", "NL"),
        *[(None,) * 8] * 2,
        *[
            (10 + n, "e", "mug", "home", 1, 6.0, "2024-03-01", "NL")
            for n in range(sound)
        ],
    ]
    expected = [
        ("raw", 12 + sound, 36, 10, 2),
        ("with_customer", 9 + sound, 19, 8, 1),
        ("filled", 9 + sound, 14, 4, 4),
        ("deduplicated", 5 + sound, 8, 2, 0),
    ]
    assert_same_rows(
        orders.audit_cleaning_stages(table(spark, orders.INPUT, data)), expected
    )


def test_unique_orders_are_not_shuffled(spark):
    data = [
        (n if n % 5 else 0, "c", "", "office", 1, 4.0, "2024-01-05", "NL")
        for n in range(9000)
    ]
    raw_df = table(spark, orders.INPUT, data).withColumn(
        "product", sha2(F.hex("order_id"), 512)
    )
    expected = [
        (stage, 9000, 0, 0, 1799) for stage in ("raw", "with_customer", "filled")
    ]

    def run_audit() -> None:
        assert_same_rows(
            orders.audit_cleaning_stages(raw_df),
            [*expected, ("deduplicated", 7201, 0, 0, 0)],
        )

    assert measure_shuffle_bytes(spark, run_audit) < 20 * len(data)
