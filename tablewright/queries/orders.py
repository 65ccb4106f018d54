"""Queries that clean ``shop_orders`` and report on the result."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans import orders
from tablewright.queries.sql_fragments import iso_date, union_all, without_nan
from tablewright.scratch import scratch_path
from tablewright.sources.data_folder import load_table, table_path
from tablewright.sources.schemas import SHOP_ORDERS
from tablewright.streaming.orders import track_customer_totals
from tablewright.streaming.replay import replay_as_stream

_RAW = f"""(
    SELECT * EXCLUDE (customer_name, sales_amount)
             REPLACE ({without_nan("unit_price")} AS unit_price)
    FROM shop_orders
)"""

_WITH_CUSTOMER = f"(SELECT * FROM {_RAW} WHERE customer_id IS NOT NULL)"

_IMPUTED = f"""(
    SELECT * EXCLUDE (mean_price) REPLACE (
        coalesce(unit_price, mean_price) AS unit_price,
        coalesce({iso_date("order_date")}, DATE '1900-01-01') AS order_date
    )
    FROM {_WITH_CUSTOMER}
    LEFT JOIN (SELECT category, favg(unit_price) AS mean_price FROM {_WITH_CUSTOMER} GROUP BY ALL)
    USING (category)
)"""

_DEDUPLICATED = f"(SELECT DISTINCT * FROM {_IMPUTED})"

_NULL_COUNT_EXPR = " + ".join(
    f"count(*) - count({column})" for column in orders.INPUT.columns
)


def _clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.clean_orders(load_table(spark, data_dir, SHOP_ORDERS))


def orders_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile, clean and export the orders with their reports, and return the cleaned table."""
    return orders.run_etl(
        spark, table_path(data_dir, SHOP_ORDERS), scratch_path(spark, "orders")
    )


ORDERS_ETL_JOB_SQL = (
    f"SELECT *, quantity * unit_price AS total_sales FROM {_DEDUPLICATED}"
)


def orders_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales for every customer in the cleaned orders."""
    return orders.sales_by_customer(_clean_orders(spark, data_dir))


ORDERS_TOP_CUSTOMERS_SQL = f"""
    SELECT customer_id, coalesce(sum(total_sales), 0) AS total_sales
    FROM ({ORDERS_ETL_JOB_SQL})
    GROUP BY customer_id
"""


def orders_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total units sold for every product in the cleaned orders."""
    return orders.quantity_by_product(_clean_orders(spark, data_dir))


ORDERS_TOP_PRODUCTS_SQL = f"""
    SELECT product, coalesce(sum(quantity), 0)::BIGINT AS quantity
    FROM {_DEDUPLICATED}
    WHERE product IS NOT NULL
    GROUP BY product
"""


def orders_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per calendar month from the cleaned orders, excluding undated ones."""
    return orders.sales_by_month(_clean_orders(spark, data_dir))


ORDERS_SALES_BY_MONTH_SQL = f"""
    SELECT strftime(order_date, '%Y-%m') AS order_month,
           coalesce(sum(total_sales), 0) AS total_sales
    FROM ({ORDERS_ETL_JOB_SQL})
    WHERE order_date <> DATE '1900-01-01'
    GROUP BY 1
"""


def orders_conflicting_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders resent with different values, which the sales reports double-count."""
    return orders.find_conflicting_versions(_clean_orders(spark, data_dir))


ORDERS_CONFLICTING_VERSIONS_SQL = f"""
    SELECT order_id,
           count(*) AS n_versions,
           count(*) FILTER (order_date = DATE '1900-01-01') AS undated_versions,
           min(quantity) AS min_quantity,
           max(quantity) AS max_quantity,
           sum(total_sales) - max(total_sales) AS excess_sales
    FROM ({ORDERS_ETL_JOB_SQL})
    GROUP BY order_id
    HAVING n_versions > 1
"""


def orders_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and duplicate counts for each cleaning stage."""
    return orders.audit_cleaning_stages(load_table(spark, data_dir, SHOP_ORDERS))


ORDERS_CLEANING_AUDIT_SQL = union_all(
    f"""SELECT '{stage}' AS stage,
               count(*) AS row_count,
               {_NULL_COUNT_EXPR} AS null_cells,
               count(*) - count(unit_price) AS null_prices,
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {stage_sql})) AS duplicate_rows
        FROM {stage_sql}"""
    for stage, stage_sql in {
        "raw": _RAW,
        "with_customer": _WITH_CUSTOMER,
        "filled": _IMPUTED,
        "deduplicated": _DEDUPLICATED,
    }.items()
)


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the orders as a stream, deduplicate them and compute totals per customer."""
    stream = replay_as_stream(spark, data_dir, SHOP_ORDERS)
    return track_customer_totals(stream, scratch_path(spark, "customer_totals"))


STREAM_CUSTOMER_TOTALS_SQL = f"""
    SELECT customer_id,
           count(*) AS n_orders,
           coalesce(sum(sales_amount), 0)::BIGINT AS total_sales,
           min(real_date) AS first_order_date,
           max(real_date) AS last_order_date
    FROM (
        SELECT DISTINCT * REPLACE ({without_nan("unit_price")} AS unit_price),
               nullif({iso_date("order_date")}, DATE '1900-01-01') AS real_date
        FROM shop_orders
    )
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
"""
