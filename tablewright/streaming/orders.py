"""Maintain running totals per customer from a stream of shop orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    floor,
    lit,
    pmod,
    trunc,
    zeroifnull,
)

from tablewright.filesystem import join_path
from tablewright.functions.dates import parse_iso_date
from tablewright.functions.values import sentinel_to_null
from tablewright.operators.cleaning import nan_to_null
from tablewright.parallel import run_concurrently
from tablewright.plans.orders import UNKNOWN_DATE
from tablewright.scratch import materialize
from tablewright.sources.stored_tables import AppendTable, MergeRule, VersionedTable
from tablewright.streaming.batches import load_batches

CUSTOMER_TOTALS_RULE = MergeRule(
    "customer_id",
    {
        "n_orders": "sum",
        "total_sales": "sum",
        "first_order_date": "min",
        "last_order_date": "max",
    },
)

# Undated orders go to synthetic month partitions starting in 1900, one per id range of this size.
UNDATED_IDS_PER_MONTH = 10_000_000
UNDATED_MONTHS = 600


def track_customer_totals(
    orders: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Maintain each customer's order count, sales and date range in the ``customer_totals`` table.

    Exact duplicates are counted once, however late they arrive. For deduplication, every distinct
    order is retained in the ``seen_orders`` table, partitioned by month.
    """
    spark = orders.sparkSession
    seen_table = AppendTable(spark, join_path(output_dir, "seen_orders"), "order_month")
    totals_table = VersionedTable(spark, join_path(output_dir, "customer_totals"))
    id_bucket = pmod(
        floor(zeroifnull("order_id") / UNDATED_IDS_PER_MONTH), UNDATED_MONTHS
    )
    fallback_date = add_months(lit(UNKNOWN_DATE), id_bucket.cast("int"))
    month = trunc(coalesce(_parse_order_date(), fallback_date), "month")
    incoming_df = (
        nan_to_null(orders)
        .dropna(subset=["customer_id"])
        .withColumn("order_month", month)
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        new_orders_df = materialize(seen_table.unseen_rows(batch_df, load_id))
        run_concurrently(
            spark,
            lambda: seen_table.append(new_orders_df, load_id),
            lambda: totals_table.upsert(
                _to_partial_totals(new_orders_df), CUSTOMER_TOTALS_RULE, load_id
            ),
        )

    load_batches(incoming_df, write_batch, join_path(output_dir, "progress"), interval)
    return totals_table.read_or_empty(_to_partial_totals(incoming_df).schema)


def _parse_order_date() -> Column:
    return sentinel_to_null(parse_iso_date(col("order_date")), UNKNOWN_DATE)


def _to_partial_totals(orders: DataFrame) -> DataFrame:
    """Project each order onto the customer totals schema."""
    return orders.select(
        "customer_id",
        lit(1).cast("bigint").alias("n_orders"),
        zeroifnull("sales_amount").alias("total_sales"),
        _parse_order_date().alias("first_order_date"),
        _parse_order_date().alias("last_order_date"),
    )
