"""Sequence, ranking and trend reports over raw shop orders.

Orders are not cleaned or deduplicated. Guest orders (null customer id) form a single sequence.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    datediff,
    lag,
    trunc,
)

from tablewright.functions.dates import parse_iso_date
from tablewright.functions.numbers import WIDE_AMOUNT_TYPE, rounded_ratio
from tablewright.operators.joins import join_group_aggregates
from tablewright.operators.ordering import desc, sort_rows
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
from tablewright.parallel import run_concurrently
from tablewright.plans.orders import UNKNOWN_DATE
from tablewright.scratch import materialize, materialize_in_order
from tablewright.sources.exports import export_reports
from tablewright.sources.files import write_table
from tablewright.sources.inputs import read_input
from tablewright.sources.schemas import SHOP_ORDERS

INPUT = SHOP_ORDERS.only(
    "order_id",
    "customer_id",
    "customer_name",
    "order_date",
    "category",
    "product",
    "sales_amount",
)

PURCHASE_COLUMNS = [
    "customer_id",
    "customer_name",
    "order_id",
    "order_date",
    "product",
    "sales",
]
PURCHASE_ORDER = ["order_date", "order_id", "sales", "product", "customer_name"]

SEQUENCE_FUNCTIONS = {
    "purchase_number": RowNumber(),
    "previous_sales": Lag("sales"),
    "next_order_date": Lead("order_date"),
    "next_product": Lead("product"),
    "running_total_sales": RunningSum("sales"),
}

# Maps each purchase sequence report to the columns it adds.
SEQUENCE_REPORTS = {
    "purchase_number": ["purchase_number"],
    "previous_purchase_delta": ["previous_sales", "sales_difference"],
    "next_purchase": ["next_order_date", "next_product"],
    "running_total": ["running_total_sales"],
}

CATEGORY_RANK = {"product_rank_in_category": DenseRank("sales")}
CATEGORY_TOTALS = {"total": GroupTotal("sales"), "size": GroupTotal("sales", "count")}
SALE_COLUMNS = ["order_id", "category", "product", "sales"]

EXPORT_ORDER = ["category", desc("sales"), "order_id", "product"]


def parse_orders(raw_orders: DataFrame) -> DataFrame:
    """Parse order dates (null if invalid) and rename ``sales_amount`` to ``sales`` for reporting."""
    parsed = raw_orders.withColumn("order_date", parse_iso_date(col("order_date")))
    return parsed.withColumnRenamed("sales_amount", "sales")


def build_purchase_sequences(
    orders: DataFrame, *reports: str, in_order: bool = False
) -> DataFrame:
    """Return purchases with the columns of the named ``SEQUENCE_REPORTS``, using one shuffle."""
    report_cols = [name for report in reports for name in SEQUENCE_REPORTS[report]]
    window_functions = {
        name: f for name, f in SEQUENCE_FUNCTIONS.items() if name in report_cols
    }
    purchases = orders.select(*PURCHASE_COLUMNS)
    apply_windows = sort_with_window_columns if in_order else with_window_columns
    sequences = apply_windows(
        purchases, ["customer_id"], PURCHASE_ORDER, **window_functions
    )
    if "sales_difference" in report_cols:
        sequences = sequences.withColumn(
            "sales_difference", col("sales") - col("previous_sales")
        )
    return sequences.select(*PURCHASE_COLUMNS, *report_cols)


def rank_customers(orders: DataFrame) -> DataFrame:
    """Rank customers by total sales. Each spelling of a customer's name gets its own row."""
    totals = orders.groupBy("customer_id", "customer_name").agg(
        F.sum("sales").alias("total_sales")
    )
    ranked = with_ranks(materialize(totals), [], sales_rank=[desc("total_sales")])
    return sort_rows(ranked, ["sales_rank"])


def rank_in_category(orders: DataFrame) -> DataFrame:
    """Dense rank sales by descending amount within each category."""
    return _with_category_windows(
        orders.select(*SALE_COLUMNS).drop("order_id"), CATEGORY_RANK
    )


def category_average_delta(orders: DataFrame) -> DataFrame:
    """Compare each sale with its category mean. The difference is computed before rounding."""
    return _compare_to_category_mean(
        _with_category_windows(orders.select(*SALE_COLUMNS), CATEGORY_TOTALS)
    )


def month_over_month(orders: DataFrame) -> DataFrame:
    """Compare each month's sales with the previous month in the data, sorting null dates last."""
    monthly_sales = orders.groupBy(
        trunc("order_date", "month").alias("sales_month")
    ).agg(F.sum("sales").alias("total_sales"))
    # With one row per calendar month, an unpartitioned window is safe at any scale.
    month_order = asc_nulls_last("sales_month")
    previous_sales = lag("total_sales").over(Window.orderBy(month_order))
    return monthly_sales.select(
        "*",
        previous_sales.alias("previous_month_sales"),
        (col("total_sales") - previous_sales).alias("monthly_sales_difference"),
    ).orderBy(month_order)


def compute_product_transitions(orders: DataFrame) -> DataFrame:
    """Compute next-product frequencies and mean days between purchases, excluding guest orders."""
    purchases = materialize(
        orders.filter(col("order_date") != UNKNOWN_DATE)
        .select("customer_id", "order_date", "order_id", "product")
        .dropna(subset=["customer_id", "product"])
        .distinct()
    )
    transitions = with_window_columns(
        purchases,
        ["customer_id"],
        ["order_date", "order_id", "product"],
        next_product=Lead("product"),
        next_date=Lead("order_date"),
    )
    pair_stats = materialize(
        transitions.filter(col("next_product").isNotNull())
        .groupBy("product", "next_product")
        .agg(
            count("*").alias("transitions"),
            count_distinct("customer_id").alias("n_customers"),
            avg(datediff("next_date", "order_date")).alias("avg_days_between"),
        )
    )
    outgoing_counts = pair_stats.groupBy("product").agg(
        F.sum("transitions").alias("outgoing")
    )
    share = col("transitions") / col("outgoing")
    return (
        join_group_aggregates(pair_stats, outgoing_counts, ["product"])
        .withColumn("share", share)
        .drop("outgoing")
    )


def export_sorted(spark: SparkSession, orders_path: str, output_path: str) -> DataFrame:
    """Write orders sorted by category and descending sales, with file names in the same order.

    Returns the sorted rows with their global ``position``.
    """
    schema = SHOP_ORDERS.only("category", "sales_amount", "order_id", "product")
    orders = read_input(spark, orders_path, schema).withColumnRenamed(
        "sales_amount", "sales"
    )
    numbered = with_window_columns(orders, [], EXPORT_ORDER, position=RowNumber())
    sorted_orders = materialize_in_order(numbered.select("position", *orders.columns))
    write_table(sorted_orders, output_path)
    return sorted_orders


def run_reports(
    spark: SparkSession, orders_path: str, output_dir: str, amount_type: str = "bigint"
) -> DataFrame:
    """Register shop orders as the temp view ``sales_orders`` and export eight reports as CSV.

    For fractional sales amounts, pass an ``amount_type`` such as ``decimal(18,2)``.
    """
    raw_orders = read_input(
        spark, orders_path, INPUT.with_columns(sales_amount=amount_type)
    )
    parse_orders(raw_orders).createOrReplaceTempView("sales_orders")
    orders = spark.table("sales_orders")

    # Six of the reports are projections of two sorted tables.
    sales = orders.select(*SALE_COLUMNS)
    category_functions = CATEGORY_RANK | CATEGORY_TOTALS
    sequences, category_sales, customer_ranks = run_concurrently(
        spark,
        lambda: materialize_in_order(
            build_purchase_sequences(orders, *SEQUENCE_REPORTS, in_order=True)
        ),
        lambda: materialize_in_order(_with_category_windows(sales, category_functions)),
        lambda: rank_customers(orders),
    )
    reports = {
        **{
            name: sequences.select(*PURCHASE_COLUMNS, *cols)
            for name, cols in SEQUENCE_REPORTS.items()
        },
        "customer_sales_rank": customer_ranks,
        "product_dense_rank": category_sales.drop("order_id", *CATEGORY_TOTALS),
        "category_average_delta": _compare_to_category_mean(category_sales),
        "month_over_month": month_over_month(orders),
    }
    export_summary = export_reports(
        spark, output_dir, reports, ["sales", "total_sales"]
    )
    return export_summary.select(
        "report", "row_count", col("control_total").alias("sales_covered")
    )


def _with_category_windows(sales: DataFrame, window_functions: dict) -> DataFrame:
    return sort_with_window_columns(
        sales, ["category"], [desc("sales")], **window_functions
    )


def _compare_to_category_mean(sales: DataFrame) -> DataFrame:
    category_total = col("total")
    category_count = col("size")
    scaled_delta = col("sales").cast(WIDE_AMOUNT_TYPE) * category_count - category_total
    return sales.select(
        *SALE_COLUMNS,
        rounded_ratio(category_total, category_count).alias("avg_sales_category"),
        rounded_ratio(scaled_delta, category_count).alias("difference_vs_category_avg"),
    )
