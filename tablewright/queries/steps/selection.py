"""Steps that select columns or filter, sort and sample rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablewright.functions.values import null_safe_not_equals
from tablewright.operators import ordering, shaping
from tablewright.operators.cleaning import drop_missing, nan_to_null
from tablewright.plans import audiobooks, bank, orders, retail
from tablewright.queries.sql_fragments import without_nan
from tablewright.sources.data_folder import load_table
from tablewright.sources.schemas import (
    AUDIOBOOKS,
    BANK_MARKETING,
    EMPLOYEES,
    GROCERY_SALES,
    SERVER_LOGS,
    SHOP_ORDERS,
    STORE_EXTRAS,
    SUPPLEMENT_USAGE,
)

WRITE_METHODS = ["POST", "PUT", "PATCH", "DELETE"]


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns required to clean the orders."""
    return load_table(spark, data_dir, SHOP_ORDERS).select(*orders.INPUT.columns)


PROJECT_COLUMNS_SQL = "SELECT * EXCLUDE (customer_name, sales_amount) FROM shop_orders"


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the log columns to the web server's original headers."""
    rename_map = {name: header for header, name in SERVER_LOGS.aliases.items()}
    return load_table(spark, data_dir, SERVER_LOGS).withColumnsRenamed(rename_map)


RENAME_COLUMNS_SQL = """
    SELECT * RENAME (request_ts AS "timestamp", http_method AS method) FROM server_logs
"""


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the two log columns that identify a visitor."""
    return load_table(spark, data_dir, SERVER_LOGS).drop("user_id", "ip_address")


DROP_COLUMNS_SQL = "SELECT * EXCLUDE (user_id, ip_address) FROM server_logs"


def add_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the campaign year as a literal column alongside the contact month and day."""
    contacts_df = load_table(spark, data_dir, BANK_MARKETING)
    year = lit(bank.CAMPAIGN_YEAR).alias("contact_year")
    return contacts_df.select("row_id", year, "contact_month", "contact_day")


ADD_CONSTANT_SQL = """
    SELECT row_id, 2022 AS contact_year, contact_month, contact_day FROM bank_marketing
"""


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric columns of ``store_extras``."""
    return shaping.select_by_type(load_table(spark, data_dir, STORE_EXTRAS))


SELECT_BY_TYPE_SQL = "SELECT * EXCLUDE (store_type) FROM store_extras"


def split_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the cleaned campaign results into tables and return the economics table."""
    campaign_df = bank.clean_campaign_results(
        load_table(spark, data_dir, BANK_MARKETING)
    )
    return shaping.split_table(campaign_df, "client_id", bank.TABLE_COLUMNS)[
        "economics"
    ]


SPLIT_TABLE_SQL = (
    "SELECT client_id, cons_price_idx, euribor_three_months FROM bank_marketing"
)


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with weekly sales above the threshold, excluding missing values."""
    sales_df = drop_missing(
        load_table(spark, data_dir, GROCERY_SALES), ["weekly_sales"]
    )
    return sales_df.filter(col("weekly_sales") > retail.MIN_WEEKLY_SALES)


FILTER_COMPARE_SQL = (
    f"SELECT * FROM grocery_sales WHERE {without_nan('weekly_sales')} > 10000"
)


def filter_not_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out listings marked as unrated, keeping those with a null rating."""
    listings_df = load_table(spark, data_dir, AUDIOBOOKS)
    return listings_df.filter(null_safe_not_equals(col("stars"), audiobooks.UNRATED))


FILTER_NOT_EQUAL_SQL = (
    "SELECT * FROM audiobooks WHERE stars IS DISTINCT FROM 'Not rated yet'"
)


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests that use an HTTP write method (case-sensitive)."""
    logs_df = load_table(spark, data_dir, SERVER_LOGS)
    return logs_df.filter(col("http_method").isin(WRITE_METHODS))


FILTER_IN_SQL = f"SELECT * FROM server_logs WHERE http_method IN {WRITE_METHODS}"


def filter_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings whose duration contains the unabbreviated word "minute"."""
    return load_table(spark, data_dir, AUDIOBOOKS).filter(
        col("duration").contains("minute")
    )


FILTER_CONTAINS_SQL = "SELECT * FROM audiobooks WHERE duration LIKE '%minute%'"


def filter_is_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees who have no manager."""
    return load_table(spark, data_dir, EMPLOYEES).filter(col("manager_id").isNull())


FILTER_IS_NULL_SQL = "SELECT * FROM employees WHERE manager_id IS NULL"


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop orders with a missing customer ID or unit price."""
    return drop_missing(
        load_table(spark, data_dir, SHOP_ORDERS), ["customer_id", "unit_price"]
    )


DROP_NULL_ROWS_SQL = f"""
    SELECT * FROM shop_orders
    WHERE customer_id IS NOT NULL AND {without_nan("unit_price")} IS NOT NULL
"""


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw dosage units, including null."""
    return (
        load_table(spark, data_dir, SUPPLEMENT_USAGE).select("dosage_unit").distinct()
    )


DISTINCT_VALUES_SQL = "SELECT DISTINCT dosage_unit FROM supplement_usage"


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort employees by department, then by hire date descending."""
    sort_keys = ["department_id", ordering.desc("hire_date")]
    return ordering.sort_rows(load_table(spark, data_dir, EMPLOYEES), sort_keys)


SORT_ROWS_SQL = "SELECT * FROM employees ORDER BY department_id, hire_date DESC"


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten rows by weekly sales across all store departments."""
    sales_df = nan_to_null(load_table(spark, data_dir, GROCERY_SALES))
    return ordering.top_k(sales_df, [ordering.desc("weekly_sales"), "row_index"], 10)


TOP_K_SQL = f"""
    SELECT * REPLACE ({without_nan("weekly_sales")} AS weekly_sales)
    FROM grocery_sales ORDER BY 4 DESC NULLS LAST, row_index LIMIT 10
"""


def sample_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of ten campaign rows."""
    return ordering.sample_n(load_table(spark, data_dir, BANK_MARKETING), "row_id", 10)
