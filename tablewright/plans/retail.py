"""Enrich weekly store sales with holiday and economic data, and build seasonal reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, month, try_divide, when

from tablewright.filesystem import join_path
from tablewright.functions.dates import parse_iso_date
from tablewright.functions.numbers import round_half_even, total
from tablewright.functions.values import null_safe_equals
from tablewright.operators.cleaning import drop_missing, fill_global_mean, nan_to_null
from tablewright.operators.joins import join_on
from tablewright.operators.profiling import DataQualityError, profile_columns
from tablewright.scratch import materialize
from tablewright.sources.database import read_database_table
from tablewright.sources.exports import write_outputs
from tablewright.sources.files import is_write_complete
from tablewright.sources.inputs import conform_to_schema, read_input
from tablewright.sources.schemas import GROCERY_SALES, STORE_EXTRAS

EXTRAS_INPUT = STORE_EXTRAS.only(
    "row_index", "dept", "is_holiday", "cpi", "unemployment"
)

# Only rows with weekly sales strictly above this threshold are kept.
MIN_WEEKLY_SALES = 10_000

IMPUTED_COLUMNS = ["weekly_sales", "cpi", "unemployment"]


def join_extras(sales: DataFrame, extras: DataFrame) -> DataFrame:
    """Inner join sales to extras on ``row_index`` (null-safe), returning one row per match."""
    return join_on(sales, extras, ["row_index"], null_safe=True)


def with_month(df: DataFrame) -> DataFrame:
    """Add the ``month`` of the year, or null if ``week_date`` cannot be parsed."""
    return df.withColumn("month", month(parse_iso_date(col("week_date"))))


def clean_sales(joined: DataFrame) -> DataFrame:
    """Impute missing values with the means of all joined rows, then apply the sales threshold."""
    imputed = fill_global_mean(joined, IMPUTED_COLUMNS)
    filtered = with_month(imputed.filter(col("weekly_sales") > MIN_WEEKLY_SALES))
    return filtered.select("store_id", "month", "dept", "is_holiday", *IMPUTED_COLUMNS)


def average_sales_by_month(df: DataFrame) -> DataFrame:
    """Return mean cleaned weekly sales by month of year, across all years.

    The input does not need to be cleaned first, which avoids a second scan. Missing sales are
    counted, then imputed after aggregating to twelve monthly groups plus one for null months.
    """
    sales = col("weekly_sales")
    sales_above_threshold = when(sales > MIN_WEEKLY_SALES, sales)
    monthly_stats = (
        nan_to_null(df)
        .groupBy("month")
        .agg(
            F.sum(sales).alias("known_sales"),
            count(sales).alias("known_weeks"),
            total(sales_above_threshold).alias("large_sales"),
            count(sales_above_threshold).alias("large_weeks"),
            count_if(sales.isNull()).alias("gaps"),
        )
    )
    global_window = Window.partitionBy()
    global_mean = try_divide(
        F.sum("known_sales").over(global_window),
        F.sum("known_weeks").over(global_window),
    )
    imputed_count = when(global_mean > MIN_WEEKLY_SALES, col("gaps")).otherwise(0)
    total_sales = col("large_sales") + when(
        imputed_count > 0, imputed_count * global_mean
    ).otherwise(0)
    week_count = col("large_weeks") + imputed_count
    return (
        monthly_stats.select(
            "month", total_sales.alias("sales"), week_count.alias("weeks")
        )
        .filter(col("month").isNotNull() & (col("weeks") > 0))
        .select(
            "month", round_half_even(col("sales") / col("weeks")).alias("avg_sales")
        )
        .orderBy("month")
    )


def compute_holiday_uplift(sales: DataFrame, extras: DataFrame) -> DataFrame:
    """Compare mean sales in holiday and non-holiday weeks for each store and department."""
    holiday_flags = extras.select("row_index", "dept", "is_holiday").distinct()
    is_holiday = null_safe_equals(col("is_holiday"), 1)
    amount = col("weekly_sales")
    return (
        join_extras(drop_missing(sales, ["weekly_sales"]), holiday_flags)
        .groupBy("store_id", "dept")
        .agg(
            count_if(is_holiday).alias("holiday_weeks"),
            count_if(~is_holiday).alias("other_weeks"),
            avg(when(is_holiday, amount)).alias("holiday_avg_sales"),
            avg(when(~is_holiday, amount)).alias("other_avg_sales"),
        )
        .withColumn("uplift_ratio", try_divide("holiday_avg_sales", "other_avg_sales"))
    )


def run_clean(
    spark: SparkSession,
    sales_table: str,
    extras_path: str,
    output_dir: str,
    database: str | None = None,
    split_column: str | None = None,
    *,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Clean weekly sales from a database table, and write them with their monthly averages."""
    raw_sales = read_database_table(
        spark, database, sales_table, split_column, properties=properties
    )
    sales = conform_to_schema(raw_sales, GROCERY_SALES)
    joined = join_extras(sales, read_input(spark, extras_path, EXTRAS_INPUT))
    cleaned = clean_sales(materialize(joined.drop("row_index")))
    outputs = {
        "clean_sales.csv": cleaned,
        "monthly_sales.csv": average_sales_by_month(cleaned),
        "quality/columns.csv": profile_columns(cleaned),
    }
    write_outputs(spark, output_dir, outputs)
    if missing := [
        name
        for name in outputs
        if not is_write_complete(spark, join_path(output_dir, name))
    ]:
        raise DataQualityError(
            f"Outputs are missing from {output_dir}: {', '.join(missing)}"
        )
    return cleaned
