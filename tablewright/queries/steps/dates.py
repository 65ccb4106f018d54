"""Steps that parse dates or extract date parts. Each returns the source and derived columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc

from tablewright.functions import dates
from tablewright.plans.bank import CAMPAIGN_YEAR
from tablewright.queries.audiobooks import RELEASE_DATE
from tablewright.queries.bank import CONTACT_DATE
from tablewright.queries.sql_fragments import iso_date
from tablewright.sources.data_folder import load_table
from tablewright.sources.schemas import (
    AUDIOBOOKS,
    BANK_MARKETING,
    EMPLOYEES,
    SALARIES,
    SERVER_LOGS,
    SHOP_ORDERS,
)


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse release dates in ``dd-MM-yy`` format."""
    release_date = dates.parse_date(col("releasedate"), "dd-MM-yy").alias("released")
    return load_table(spark, data_dir, AUDIOBOOKS).select(
        "row_id", "releasedate", release_date
    )


PARSE_DATE_SQL = (
    f"SELECT row_id, releasedate, {RELEASE_DATE} AS released FROM audiobooks"
)


def parse_date_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order dates, returning null for invalid values."""
    order_date = dates.parse_iso_date(col("order_date")).alias("ordered")
    return load_table(spark, data_dir, SHOP_ORDERS).select(
        "order_id", "order_date", order_date
    )


PARSE_DATE_LENIENT_SQL = f"""
    SELECT order_id, order_date, {iso_date("order_date")} AS ordered FROM shop_orders
"""


def date_from_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build contact dates from the campaign year, month name and day."""
    month = col("contact_month")
    day = col("contact_day")
    contact_date = dates.date_from_parts(lit(CAMPAIGN_YEAR), month, day).alias(
        "contacted"
    )
    return load_table(spark, data_dir, BANK_MARKETING).select(
        "row_id", month, day, contact_date
    )


DATE_FROM_PARTS_SQL = f"""
    SELECT row_id, contact_month, contact_day, {CONTACT_DATE} AS contacted FROM bank_marketing
"""


def date_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the month from each employee's hire date."""
    employees_df = load_table(spark, data_dir, EMPLOYEES)
    return employees_df.select(
        "employee_id", "hire_date", F.month("hire_date").alias("hire_month")
    )


DATE_MONTH_SQL = (
    "SELECT employee_id, hire_date, month(hire_date)::INT AS hire_month FROM employees"
)


def date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hour from each request timestamp."""
    hour = F.hour("request_ts").alias("request_hour")
    return load_table(spark, data_dir, SERVER_LOGS).select("request_ts", hour)


DATE_HOUR_SQL = (
    "SELECT request_ts, hour(request_ts)::INT AS request_hour FROM server_logs"
)


def date_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the year and month of the effective date to each salary record."""
    period = dates.year_month(col("effective_date"))
    return load_table(spark, data_dir, SALARIES).withColumn("period", period)


DATE_YEAR_MONTH_SQL = (
    "SELECT *, strftime(effective_date, '%Y-%m') AS period FROM salaries"
)


def date_trunc_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each employee's hire date to the first day of the month."""
    cohort = trunc("hire_date", "month").alias("cohort")
    return load_table(spark, data_dir, EMPLOYEES).select(
        "employee_id", "hire_date", cohort
    )


DATE_TRUNC_MONTH_SQL = """
    SELECT employee_id, hire_date, date_trunc('month', hire_date)::DATE AS cohort FROM employees
"""
