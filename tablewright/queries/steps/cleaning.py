"""Steps that impute, recode, deduplicate or enrich rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.functions import values
from tablewright.operators import cleaning
from tablewright.operators.joins import left_join_one_to_many
from tablewright.plans import audiobooks, bank, health, retail
from tablewright.queries.health import AGE_GROUP, GRAMS
from tablewright.queries.sql_fragments import without_nan
from tablewright.sources.data_folder import load_table
from tablewright.sources.schemas import (
    AUDIOBOOKS,
    BANK_MARKETING,
    EXPERIMENTS,
    GROCERY_SALES,
    REGION,
    SHOP_ORDERS,
    STORE_EXTRAS,
    SUPPLEMENT_USAGE,
    USER_HEALTH,
    USER_PROFILES,
)

_EXTRAS_MEASURE_COLUMNS = [
    name for name, dtype in STORE_EXTRAS.columns.items() if dtype == "double"
]


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing supplement names with a constant label."""
    usage_df = load_table(spark, data_dir, SUPPLEMENT_USAGE)
    return cleaning.fill_constant(usage_df, {"supplement_name": health.NO_INTAKE})


FILL_CONSTANT_SQL = """
    SELECT * REPLACE (coalesce(supplement_name, 'No intake') AS supplement_name)
    FROM supplement_usage
"""


def fill_global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing measures in ``store_extras`` with the column mean."""
    return cleaning.fill_global_mean(
        load_table(spark, data_dir, STORE_EXTRAS), _EXTRAS_MEASURE_COLUMNS
    )


FILL_GLOBAL_MEAN_SQL = "SELECT * REPLACE ({}) FROM store_extras".format(
    ", ".join(
        f"coalesce({without_nan(name)}, avg({without_nan(name)}) OVER ()) AS {name}"
        for name in _EXTRAS_MEASURE_COLUMNS
    )
)


def fill_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing unit prices in the orders with the category mean."""
    orders_df = load_table(spark, data_dir, SHOP_ORDERS)
    return cleaning.fill_group_mean(orders_df, "unit_price", ["category"])


FILL_GROUP_MEAN_SQL = f"""
    SELECT * REPLACE (
        coalesce(
            {without_nan("unit_price")},
            avg({without_nan("unit_price")}) FILTER (category IS NOT NULL)
                OVER (PARTITION BY category)
        ) AS unit_price
    )
    FROM shop_orders
"""


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the sentinel value "unknown" in ``education`` with null."""
    education = values.sentinel_to_null(col("education"), "unknown").alias("education")
    return load_table(spark, data_dir, BANK_MARKETING).select("row_id", education)


SENTINEL_TO_NULL_SQL = """
    SELECT row_id, nullif(education, 'unknown') AS education FROM bank_marketing
"""


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicate orders, treating NaN as null."""
    return cleaning.nan_to_null(
        load_table(spark, data_dir, SHOP_ORDERS)
    ).dropDuplicates()


DEDUP_ROWS_SQL = f"""
    SELECT DISTINCT * REPLACE ({without_nan("unit_price")} AS unit_price) FROM shop_orders
"""


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate audiobooks, keeping the last listing in file order."""
    listings_df = load_table(spark, data_dir, AUDIOBOOKS)
    return cleaning.deduplicate_keep_last(
        listings_df, audiobooks.RAW_BOOK_KEY, ["row_id"]
    )


DEDUP_KEEP_LAST_SQL = """
    SELECT DISTINCT ON (title, author, narrator, duration, price) *
    FROM audiobooks ORDER BY row_id DESC
"""


def bucketize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket trial participants into age groups."""
    return load_table(spark, data_dir, USER_PROFILES).select(
        "user_id", "age", health.age_group()
    )


BUCKETIZE_SQL = f"SELECT user_id, age, {AGE_GROUP} AS user_age_group FROM user_profiles"


def convert_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert supplement dosages from milligrams to grams."""
    return load_table(spark, data_dir, SUPPLEMENT_USAGE).select(
        "*", health.dosage_grams()
    )


CONVERT_UNITS_SQL = f"SELECT *, {GRAMS} AS dosage_grams FROM supplement_usage"


def flag_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the campaign's four yes/no columns to booleans."""
    flags = [
        values.null_safe_equals(col(name), true_value).alias(name)
        for name, true_value in bank.FLAG_TRUE_VALUES.items()
    ]
    return load_table(spark, data_dir, BANK_MARKETING).select("row_id", *flags)


FLAG_EQUALS_SQL = "SELECT row_id, {} FROM bank_marketing".format(
    ", ".join(
        f"coalesce({name} = '{true_value}', false) AS {name}"
        for name, true_value in bank.FLAG_TRUE_VALUES.items()
    )
)


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the holiday flag to boolean, the department to string and the store size to double."""
    target_types = {"is_holiday": "boolean", "dept": "string", "store_size": "double"}
    return cleaning.cast_columns(
        load_table(spark, data_dir, STORE_EXTRAS), target_types
    )


CAST_COLUMNS_SQL = """
    SELECT * REPLACE (
        is_holiday <> 0 AS is_holiday, dept::VARCHAR AS dept, store_size::DOUBLE AS store_size
    )
    FROM store_extras
"""


def merge_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join weekly sales with ``store_extras``, before any cleaning."""
    sales_df, extras_df = (
        load_table(spark, data_dir, table) for table in (GROCERY_SALES, STORE_EXTRAS)
    )
    return retail.join_extras(sales_df, extras_df)


MERGE_INNER_SQL = "SELECT * FROM grocery_sales JOIN store_extras USING (row_index)"


def merge_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich supplement usage with the experiment name from a lookup table."""
    experiments_df = load_table(spark, data_dir, REGION).toDF(*EXPERIMENTS.columns)
    return health.with_experiment(
        load_table(spark, data_dir, SUPPLEMENT_USAGE), experiments_df
    )


MERGE_LOOKUP_SQL = """
    SELECT supplement_usage.*, r_name AS experiment_name
    FROM supplement_usage LEFT JOIN region ON r_regionkey = experiment_id
"""


def merge_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join raw health readings to supplement usage on user and date (one-to-many)."""
    readings_df, usage_df = (
        load_table(spark, data_dir, table) for table in (USER_HEALTH, SUPPLEMENT_USAGE)
    )
    return left_join_one_to_many(
        readings_df, usage_df, ["user_id", "log_date"], null_safe=True
    )


MERGE_COMPOSITE_KEY_SQL = """
    SELECT * FROM user_health LEFT JOIN supplement_usage USING (user_id, log_date)
"""
