"""Forecast weekly sales per store and department as a recent level times a seasonal index.

A single store has too little history to estimate seasonality, so the index is computed per
department across all stores. Each series has at most one row per date, which bounds window sizes.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    try_divide,
    weekofyear,
)

from tablewright.filesystem import join_path
from tablewright.functions.dates import parse_iso_date
from tablewright.functions.values import finite_or_null
from tablewright.operators.joins import join_on
from tablewright.operators.ordering import desc, top_k
from tablewright.plans.retail import join_extras
from tablewright.scratch import materialize
from tablewright.sources.files import save_parquet, write_table
from tablewright.sources.inputs import read_inputs
from tablewright.sources.schemas import GROCERY_SALES, STORE_EXTRAS

SERIES_KEY = ["store_id", "dept"]

HORIZON_WEEKS = 8

# Half-life of the exponential decay weights used to estimate the level.
LEVEL_HALF_LIFE_WEEKS = 13

# Prior weight, in observations, for smoothing a department's index toward the chain-wide index.
PRIOR_OBSERVATIONS = 2

# Each week's ratio to its series mean is clipped to this range to limit the effect of outliers.
RATIO_RANGE = (0.1, 10.0)


def build_observations(sales: DataFrame, extras: DataFrame) -> DataFrame:
    """Average sales by store, department and date, dropping invalid dates and non-finite sales."""
    valid_sales = sales.withColumns(
        {
            "week_date": parse_iso_date(col("week_date")),
            "weekly_sales": finite_or_null(col("weekly_sales")),
        }
    ).dropna(subset=["week_date", "weekly_sales"])
    joined = join_extras(valid_sales, extras)
    return joined.groupBy(*SERIES_KEY, "week_date").agg(
        avg("weekly_sales").alias("actual_sales")
    )


def forecast(history: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``forecast_sales`` and ``baseline_sales`` (the unweighted series mean) to ``targets``.

    Each target is a store, department and ``week_date``. Targets with no history are dropped.
    """
    sales = col("actual_sales")
    recency_weight = col("recency")
    series_window = Window.partitionBy(*SERIES_KEY)
    weeks_ago = datediff(F.max("week_date").over(series_window), "week_date") / 7
    features = {
        "baseline_sales": avg(sales).over(series_window),
        "recency": F.pow(0.5, weeks_ago / LEVEL_HALF_LIFE_WEEKS),
    }
    history = materialize(history.withColumns(features))
    seasonal_index = materialize(_compute_seasonal_index(history))

    def with_seasonal_index(df: DataFrame) -> DataFrame:
        df_with_week = df.withColumn("week", weekofyear("week_date"))
        return join_on(df_with_week, seasonal_index, ["dept", "week"], "left").fillna(
            1.0, ["index"]
        )

    level = try_divide(
        F.sum(recency_weight * sales), F.sum(recency_weight * col("index"))
    )
    levels = (
        with_seasonal_index(history)
        .groupBy(*SERIES_KEY, "baseline_sales")
        .agg(level.alias("level"))
    )
    prediction = coalesce(finite_or_null(col("level") * col("index")), "baseline_sales")
    return join_on(
        with_seasonal_index(targets), levels, SERIES_KEY, null_safe=True
    ).select(*targets.columns, "baseline_sales", prediction.alias("forecast_sales"))


def backtest(observations: DataFrame, weeks: int = HORIZON_WEEKS) -> DataFrame:
    """Hold out the latest ``weeks`` dates and return their forecasts alongside actual sales."""
    observations = materialize(observations)
    holdout_dates = top_k(
        observations.select("week_date").distinct(), [desc("week_date")], weeks
    )
    is_held_out = col("week_date") >= holdout_dates.agg(F.min("week_date")).scalar()
    return forecast(observations.filter(~is_held_out), observations.filter(is_held_out))


def forecast_future_sales(
    observations: DataFrame, weeks: int = HORIZON_WEEKS
) -> DataFrame:
    """Forecast sales per store and department for the weeks after the latest observed date."""
    observations = materialize(observations)
    latest_date = observations.agg(F.max("week_date")).scalar()
    weeks_ahead = explode(lit(list(range(1, weeks + 1)))).alias("weeks_ahead")
    targets = (
        observations.select(*SERIES_KEY).distinct().select(*SERIES_KEY, weeks_ahead)
    )
    dated_targets = targets.withColumn(
        "week_date", date_add(latest_date, 7 * col("weeks_ahead"))
    )
    return forecast(observations, dated_targets)


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return one row with the forecast and baseline mean absolute errors (MAE) and their ratio."""
    actual = col("actual_sales")
    return forecasts.agg(
        count("*").alias("held_out_rows"),
        avg(F.abs(col("forecast_sales") - actual)).alias("forecast_error"),
        avg(F.abs(col("baseline_sales") - actual)).alias("baseline_error"),
    ).withColumn("error_ratio", try_divide("forecast_error", "baseline_error"))


def run_forecast(
    spark: SparkSession,
    sales_path: str,
    extras_path: str,
    output_path: str,
    weeks: int = HORIZON_WEEKS,
) -> None:
    """Forecast each store department's sales for the coming weeks and write the results."""
    write_table(
        forecast_future_sales(
            _read_observations(spark, sales_path, extras_path), weeks
        ),
        output_path,
    )


def run_backtest(
    spark: SparkSession,
    sales_path: str,
    extras_path: str,
    output_dir: str,
    weeks: int = HORIZON_WEEKS,
) -> DataFrame:
    """Backtest on the latest weeks of sales and write the forecasts and error metrics."""
    forecasts = backtest(_read_observations(spark, sales_path, extras_path), weeks)
    forecasts = save_parquet(forecasts, join_path(output_dir, "forecast.parquet"))
    write_table(
        evaluate_forecasts(forecasts), join_path(output_dir, "quality", "errors.csv")
    )
    return forecasts


def _read_observations(
    spark: SparkSession, sales_path: str, extras_path: str
) -> DataFrame:
    extras_schema = STORE_EXTRAS.only("row_index", "dept")
    return build_observations(
        *read_inputs(spark, (sales_path, GROCERY_SALES), (extras_path, extras_schema))
    )


def _compute_seasonal_index(history: DataFrame) -> DataFrame:
    """Compute the smoothed ratio of sales to the series mean per department and week of year."""
    ratio = col("actual_sales") / col("baseline_sales")
    clipped_ratio = least(greatest(ratio, lit(RATIO_RANGE[0])), lit(RATIO_RANGE[1]))
    dept_stats = (
        history.filter(col("baseline_sales") > 0)
        .groupBy("dept", weekofyear("week_date").alias("week"))
        .agg(F.sum(clipped_ratio).alias("ratios"), count("*").alias("size"))
    )
    chain_index = dept_stats.groupBy("week").agg(
        (F.sum("ratios") / F.sum("size")).alias("chain_index")
    )
    smoothed_sum = col("ratios") + PRIOR_OBSERVATIONS * col("chain_index")
    index = smoothed_sum / (col("size") + PRIOR_OBSERVATIONS)
    # Broadcast the chain-wide index, which has at most 53 rows.
    return dept_stats.join(broadcast(chain_index), "week").select(
        "dept", "week", index.alias("index")
    )
