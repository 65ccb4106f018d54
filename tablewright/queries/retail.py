"""Queries over ``grocery_sales`` and ``store_extras``."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans import retail, retail_forecast, retail_warehouse
from tablewright.queries.sql_fragments import iso_date, without_nan
from tablewright.scratch import scratch_path
from tablewright.sources.data_folder import load_table, table_path
from tablewright.sources.schemas import GROCERY_SALES, STORE_EXTRAS


def _load_retail_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, GROCERY_SALES), load_table(
        spark, data_dir, STORE_EXTRAS
    )


def _mean_impute_sql(column: str) -> str:
    return f"coalesce({without_nan(column)}, avg({without_nan(column)}) OVER ()) AS {column}"


def retail_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join, impute and filter the weekly sales, then export and return the cleaned rows."""
    load_table(spark, data_dir, GROCERY_SALES).createOrReplaceTempView(
        GROCERY_SALES.name
    )
    extras_path = table_path(data_dir, STORE_EXTRAS)
    return retail.run_clean(
        spark, GROCERY_SALES.name, extras_path, scratch_path(spark, "retail")
    )


RETAIL_CLEAN_JOB_SQL = f"""
    SELECT *
    FROM (
        SELECT store_id, month({iso_date("week_date")})::INTEGER AS month, dept, is_holiday,
               {_mean_impute_sql("weekly_sales")}, {_mean_impute_sql("cpi")}, {_mean_impute_sql("unemployment")}
        FROM grocery_sales JOIN store_extras USING (row_index)
    )
    WHERE weekly_sales > 10000
"""


def retail_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales warehouse and return its facts joined to the store and week dimensions."""
    load_table(spark, data_dir, GROCERY_SALES).createOrReplaceTempView(
        GROCERY_SALES.name
    )
    extras_path = table_path(data_dir, STORE_EXTRAS)
    output_dir = scratch_path(spark, "warehouse")
    return retail_warehouse.run_load(spark, GROCERY_SALES.name, extras_path, output_dir)


def _mode_per_store_sql(column: str) -> str:
    return f"""(
        SELECT DISTINCT ON (store_id) store_id, {column}
        FROM (
            SELECT store_id, {column}, count(*) AS uses
            FROM grocery_sales JOIN store_extras USING (row_index)
            WHERE {column} IS NOT NULL GROUP BY ALL
        )
        ORDER BY uses DESC, {column}
    )"""


RETAIL_WAREHOUSE_JOB_SQL = f"""
    WITH sales AS (SELECT *, {iso_date("week_date")} AS day FROM grocery_sales)
    SELECT row_index, store_id AS store_key,
           coalesce(strftime(day, '%Y%m%d')::BIGINT, 0) AS week_key,
           (SELECT min(dept) FROM store_extras AS e WHERE e.row_index = sales.row_index) AS dept,
           {without_nan("weekly_sales")} AS weekly_sales, store_id, store_type, store_size,
           day AS week_date, month(day)::INTEGER AS month,
           CASE WHEN day IS NOT NULL THEN EXISTS (
               FROM sales AS other JOIN store_extras AS e USING (row_index)
               WHERE e.is_holiday = 1 AND other.day = sales.day
           ) END AS is_holiday
    FROM sales
    LEFT JOIN {_mode_per_store_sql("store_type")} USING (store_id)
    LEFT JOIN {_mode_per_store_sql("store_size")} USING (store_id)
"""


def retail_monthly_avg_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the cleaned weekly sales by month of year."""
    joined_df = retail.join_extras(*_load_retail_tables(spark, data_dir))
    return retail.average_sales_by_month(retail.with_month(joined_df))


RETAIL_MONTHLY_AVG_SALES_SQL = f"""
    SELECT month, round_even(avg(weekly_sales) * 100, 0) / 100 AS avg_sales
    FROM ({RETAIL_CLEAN_JOB_SQL})
    WHERE month IS NOT NULL
    GROUP BY month
"""


def retail_holiday_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average sales in holiday and non-holiday weeks for each store department."""
    return retail.compute_holiday_uplift(*_load_retail_tables(spark, data_dir))


RETAIL_HOLIDAY_UPLIFT_SQL = f"""
    SELECT store_id, dept,
           count(*) FILTER (is_holiday = 1) AS holiday_weeks,
           count(*) FILTER (is_holiday <> 1) AS other_weeks,
           avg(weekly_sales) FILTER (is_holiday = 1) AS holiday_avg_sales,
           avg(weekly_sales) FILTER (is_holiday <> 1) AS other_avg_sales,
           holiday_avg_sales / nullif(other_avg_sales, 0) AS uplift_ratio
    FROM grocery_sales
    JOIN (SELECT DISTINCT row_index, dept, is_holiday FROM store_extras) USING (row_index)
    WHERE {without_nan("weekly_sales")} IS NOT NULL
    GROUP BY store_id, dept
"""


def retail_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the sales forecast for each store department, holding out the last eight weeks."""
    input_paths = table_path(data_dir, GROCERY_SALES), table_path(
        data_dir, STORE_EXTRAS
    )
    return retail_forecast.run_backtest(
        spark, *input_paths, scratch_path(spark, "forecast")
    )


# The backtest rows, with every column except the model's prediction.
HELD_OUT_WEEKS_SQL = f"""
    WITH observed AS (
        SELECT store_id, dept, {iso_date("week_date")} AS day, avg(weekly_sales) AS sales
        FROM grocery_sales JOIN store_extras USING (row_index)
        WHERE isfinite(weekly_sales) AND day IS NOT NULL
        GROUP BY ALL
    ), split AS (
        SELECT *, dense_rank() OVER (ORDER BY day DESC) <= 8 AS held_out FROM observed
    )
    SELECT store_id, dept, day AS week_date, sales AS actual_sales,
           avg(sales) FILTER (NOT held_out) OVER (PARTITION BY store_id, dept) AS baseline_sales
    FROM split
    QUALIFY held_out AND baseline_sales IS NOT NULL
"""


def retail_sales_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store department's sales for the eight weeks after the last observed week."""
    return retail_forecast.forecast_future_sales(
        retail_forecast.build_observations(*_load_retail_tables(spark, data_dir))
    )
