"""Steps that clean strings or parse numbers. Each returns the result alongside its source."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, left, lit, lower, right

from tablewright.functions import text
from tablewright.functions.numbers import round_half_away, round_half_even
from tablewright.operators.cleaning import nan_to_null
from tablewright.plans.audiobooks import AUTHOR_LABEL
from tablewright.queries.audiobooks import LANGUAGE, MINUTES, RATINGS, RUPEES, STARS
from tablewright.queries.health import SLEEP
from tablewright.queries.sql_fragments import without_nan
from tablewright.sources.data_folder import load_table
from tablewright.sources.schemas import (
    AUDIOBOOKS,
    GROCERY_SALES,
    SERVER_LOGS,
    SHOP_ORDERS,
    STORE_EXTRAS,
    SUPPLEMENT_USAGE,
    USER_HEALTH,
)


def _derive_listing_columns(
    spark: SparkSession, data_dir: str, source_column: str, **derived_columns: Column
) -> DataFrame:
    return (
        load_table(spark, data_dir, AUDIOBOOKS)
        .select("row_id", source_column)
        .withColumns(derived_columns)
    )


def str_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the scraped "Writtenby:" label from author names."""
    author_names = text.replace_text(col("author"), AUTHOR_LABEL)
    return _derive_listing_columns(spark, data_dir, "author", author_names=author_names)


STR_REPLACE_SQL = """
    SELECT row_id, author, replace(author, 'Writtenby:', '') AS author_names FROM audiobooks
"""


def str_lower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the lowercased dosage unit to each supplement usage record."""
    return load_table(spark, data_dir, SUPPLEMENT_USAGE).withColumn(
        "unit", lower("dosage_unit")
    )


STR_LOWER_SQL = "SELECT *, lower(dosage_unit) AS unit FROM supplement_usage"


def str_capitalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capitalize language names so that only the first letter is uppercase."""
    language = text.capitalize(col("book_language"))
    return _derive_listing_columns(spark, data_dir, "book_language", language=language)


STR_CAPITALIZE_SQL = (
    f"SELECT row_id, book_language, {LANGUAGE} AS language FROM audiobooks"
)


def str_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year and day substrings from the start and end of ``week_date``."""
    return load_table(spark, data_dir, GROCERY_SALES).select(
        "row_index",
        "week_date",
        left("week_date", lit(4)).alias("year"),
        right("week_date", lit(2)).alias("day"),
    )


STR_SLICE_SQL = """
    SELECT row_index, week_date, left(week_date, 4) AS year, right(week_date, 2) AS day
    FROM grocery_sales
"""


def str_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each request's method, endpoint and status, returning null if any is null."""
    separator = lit(" ")
    status = col("status_code").cast("string")
    request_line = concat(
        "http_method", separator, "endpoint", separator, status
    ).alias("request_line")
    return load_table(spark, data_dir, SERVER_LOGS).select("request_ts", request_line)


STR_CONCAT_SQL = """
    SELECT request_ts, http_method || ' ' || endpoint || ' ' || status_code AS request_line
    FROM server_logs
"""


def extract_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract hours of sleep from free-text user input."""
    hours = text.first_number(col("sleep_hours")).alias("hours")
    readings_df = load_table(spark, data_dir, USER_HEALTH)
    return readings_df.select("user_id", "log_date", "sleep_hours", hours)


EXTRACT_NUMBER_SQL = (
    f"SELECT user_id, log_date, sleep_hours, {SLEEP} AS hours FROM user_health"
)


def parse_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing's star rating and rating count."""
    stars = text.parse_stars(col("stars"))
    rating_count = text.parse_rating_count(col("stars"))
    return _derive_listing_columns(
        spark, data_dir, "stars", rating_stars=stars, n_ratings=rating_count
    )


PARSE_RATING_SQL = f"""
    SELECT row_id, stars, {STARS} AS rating_stars, {RATINGS} AS n_ratings FROM audiobooks
"""


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing's price into a numeric amount in rupees."""
    return _derive_listing_columns(
        spark, data_dir, "price", rupees=text.parse_price(col("price"))
    )


PARSE_PRICE_SQL = f"SELECT row_id, price, {RUPEES} AS rupees FROM audiobooks"


def parse_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing's duration into minutes."""
    minutes = text.parse_minutes(col("duration"))
    return _derive_listing_columns(spark, data_dir, "duration", time_mins=minutes)


PARSE_DURATION_SQL = f"SELECT row_id, duration, {MINUTES} AS time_mins FROM audiobooks"


def arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's subtotal and its tax and shipping surcharge."""
    subtotal = col("quantity") * col("unit_price")
    surcharge = col("sales_amount") - subtotal
    orders_df = nan_to_null(load_table(spark, data_dir, SHOP_ORDERS))
    return orders_df.select(
        "order_id", subtotal.alias("goods"), surcharge.alias("surcharge")
    )


ARITHMETIC_SQL = f"""
    SELECT order_id, quantity * {without_nan("unit_price")} AS goods,
           sales_amount - goods AS surcharge
    FROM shop_orders
"""


def round_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the CPI to two decimals using both half-away-from-zero and half-even rounding."""
    cpi = col("cpi")
    return nan_to_null(load_table(spark, data_dir, STORE_EXTRAS)).select(
        "row_index",
        cpi,
        round_half_away(cpi).alias("half_away"),
        round_half_even(cpi).alias("half_even"),
    )


ROUND_VALUES_SQL = f"""
    SELECT *, round(cpi, 2) AS half_away, round_even(cpi * 100, 0) / 100 AS half_even
    FROM (SELECT row_index, {without_nan("cpi")} AS cpi FROM store_extras)
"""
