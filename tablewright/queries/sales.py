"""Sequence, ranking and trend queries over the raw ``shop_orders`` table."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans import ledger, sales
from tablewright.queries.sql_fragments import (
    iso_date,
    rounded_ratio,
    union_all,
    without_nan,
)
from tablewright.scratch import scratch_path
from tablewright.sources.data_folder import load_table, table_path
from tablewright.sources.schemas import SHOP_ORDERS

_ORDERS = f"""(
    SELECT * REPLACE ({iso_date("order_date")} AS order_date), sales_amount AS sales
    FROM shop_orders
)"""

_PURCHASES = f"""
    (SELECT customer_id, customer_name, order_id, order_date, product, sales FROM {_ORDERS})
    WINDOW history AS (
        PARTITION BY customer_id
        ORDER BY order_date, order_id, sales, product, customer_name
        ROWS UNBOUNDED PRECEDING
    )
"""


def _load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.parse_orders(load_table(spark, data_dir, SHOP_ORDERS))


def purchase_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's purchases in chronological order."""
    return sales.build_purchase_sequences(
        _load_orders(spark, data_dir), "purchase_number"
    )


PURCHASE_NUMBER_SQL = (
    f"SELECT *, count(*) OVER history AS purchase_number FROM {_PURCHASES}"
)


def previous_purchase_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each purchase amount with the same customer's previous purchase."""
    return sales.build_purchase_sequences(
        _load_orders(spark, data_dir), "previous_purchase_delta"
    )


PREVIOUS_PURCHASE_DELTA_SQL = f"""
    SELECT *, lag(sales) OVER history AS previous_sales, sales - previous_sales AS sales_difference
    FROM {_PURCHASES}
"""


def next_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase with the date and product of the customer's next purchase."""
    return sales.build_purchase_sequences(
        _load_orders(spark, data_dir), "next_purchase"
    )


NEXT_PURCHASE_SQL = f"""
    SELECT *,
           lead(order_date) OVER history AS next_order_date,
           lead(product) OVER history AS next_product
    FROM {_PURCHASES}
"""


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running total of sales for each customer."""
    return sales.build_purchase_sequences(
        _load_orders(spark, data_dir), "running_total"
    )


RUNNING_TOTAL_SQL = f"""
    SELECT *, (sum(sales) OVER history)::BIGINT AS running_total_sales FROM {_PURCHASES}
"""


def customer_sales_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by total sales."""
    return sales.rank_customers(_load_orders(spark, data_dir))


CUSTOMER_SALES_RANK_SQL = """
    SELECT customer_id, customer_name,
           sum(sales_amount)::BIGINT AS total_sales,
           rank() OVER (ORDER BY sum(sales_amount) DESC NULLS LAST) AS sales_rank
    FROM shop_orders
    GROUP BY 1, 2
"""


def product_dense_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sale a dense rank by amount within its category."""
    return sales.rank_in_category(_load_orders(spark, data_dir))


PRODUCT_DENSE_RANK_SQL = f"""
    SELECT category, product, sales, dense_rank() OVER by_amount AS product_rank_in_category
    FROM {_ORDERS}
    WINDOW by_amount AS (PARTITION BY category ORDER BY sales DESC NULLS LAST)
"""


def category_average_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between each sale and its category average."""
    return sales.category_average_delta(_load_orders(spark, data_dir))


CATEGORY_AVERAGE_DELTA_SQL = f"""
    SELECT order_id, category, product, sales,
           {rounded_ratio("amount", "n")} AS avg_sales_category,
           {rounded_ratio("sales::HUGEINT * n - amount", "n")} AS difference_vs_category_avg
    FROM (
        SELECT *, sum(sales) OVER peers AS amount, count(sales) OVER peers AS n
        FROM {_ORDERS}
        WINDOW peers AS (PARTITION BY category)
    )
"""


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's sales with the previous month present in the data."""
    return sales.month_over_month(_load_orders(spark, data_dir))


MONTH_OVER_MONTH_SQL = f"""
    SELECT sales_month,
           sum(sales)::BIGINT AS total_sales,
           lag(total_sales) OVER (ORDER BY sales_month NULLS LAST) AS previous_month_sales,
           total_sales - previous_month_sales AS monthly_sales_difference
    FROM (SELECT date_trunc('month', order_date)::DATE AS sales_month, sales FROM {_ORDERS})
    GROUP BY sales_month
"""


def next_product_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product transitions between consecutive purchases, with the average gap in days."""
    return sales.compute_product_transitions(_load_orders(spark, data_dir))


NEXT_PRODUCT_TRANSITIONS_SQL = f"""
    WITH purchases AS (
        SELECT DISTINCT customer_id, order_date, order_id, product
        FROM {_ORDERS}
        WHERE customer_id IS NOT NULL AND product IS NOT NULL AND order_date <> DATE '1900-01-01'
    ), steps AS (
        SELECT *,
               lead(product) OVER history AS next_product,
               lead(order_date) OVER history - order_date AS days_between
        FROM purchases
        WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_id, product)
    )
    SELECT product, next_product,
           count(*) AS transitions,
           count(DISTINCT customer_id) AS n_customers,
           avg(days_between) AS avg_days_between,
           count(*) / sum(count(*)) OVER (PARTITION BY product) AS share
    FROM steps
    WHERE next_product IS NOT NULL
    GROUP BY product, next_product
"""


def orders_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all orders sorted by category and descending sales; return them with row numbers."""
    output_path = scratch_path(spark, "sorted_orders.csv")
    return sales.export_sorted(spark, table_path(data_dir, SHOP_ORDERS), output_path)


ORDERS_SORTED_EXPORT_SQL = f"""
    SELECT row_number() OVER (ORDER BY category, sales DESC, order_id, product) AS position,
           category, sales, order_id, product
    FROM {_ORDERS}
"""


def sales_window_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the eight sequence, ranking and trend reports and return a summary of each."""
    return sales.run_reports(
        spark, table_path(data_dir, SHOP_ORDERS), scratch_path(spark, "sales")
    )


SALES_WINDOW_REPORTS_JOB_SQL = union_all(
    f"""SELECT '{report}' AS report, count(*) AS row_count,
               coalesce(sum(COLUMNS('^(total_)?sales$')), 0)::BIGINT AS sales_covered
        FROM ({report_sql})"""
    for report, report_sql in {
        "purchase_number": PURCHASE_NUMBER_SQL,
        "previous_purchase_delta": PREVIOUS_PURCHASE_DELTA_SQL,
        "next_purchase": NEXT_PURCHASE_SQL,
        "running_total": RUNNING_TOTAL_SQL,
        "customer_sales_rank": CUSTOMER_SALES_RANK_SQL,
        "product_dense_rank": PRODUCT_DENSE_RANK_SQL,
        "category_average_delta": CATEGORY_AVERAGE_DELTA_SQL,
        "month_over_month": MONTH_OVER_MONTH_SQL,
    }.items()
)


def sales_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders into a monthly ledger per customer, with amounts exact to the cent."""
    output_dir = scratch_path(spark, "ledger")
    return ledger.run_ledger(spark, table_path(data_dir, SHOP_ORDERS), output_dir)


SALES_LEDGER_JOB_SQL = f"""
    WITH booked AS (
        SELECT customer_id, date_trunc('month', order_date)::DATE AS sales_month,
               quantity::DECIMAL(20, 0)
                   * round(price::VARCHAR::DECIMAL(38, 20), 2)::DECIMAL(15, 2) AS amount
        FROM (SELECT *, {without_nan("unit_price")} AS price FROM {_ORDERS})
        WHERE quantity IS NOT NULL AND abs(price) < 1e12
    )
    SELECT customer_id, sales_month, count(*) AS n_orders, sum(greatest(amount, 0)) AS charged,
           sum(least(amount, 0)) AS refunded, sum(amount) AS net_sales,
           sum(net_sales) OVER (PARTITION BY customer_id ORDER BY sales_month) AS running_sales
    FROM booked
    GROUP BY customer_id, sales_month
"""
