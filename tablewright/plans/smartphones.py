"""Prepare raw smartphone listings for analyzing price against specifications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, log, try_divide

from tablewright.filesystem import join_path
from tablewright.operators.profiling import assert_not_null
from tablewright.operators.regression import with_fitted_values
from tablewright.parallel import run_concurrently
from tablewright.scratch import materialize
from tablewright.sources.feeds import read_csv_feed
from tablewright.sources.files import save_parquet, write_table
from tablewright.sources.schemas import SMARTPHONES

SPECIFICATIONS = ["avg_rating", "processor_speed", "battery_capacity", "screen_size"]
REQUIRED_COLUMNS = ["battery_capacity", "os"]
PRICE_FEATURES = ["processor_speed", "battery_capacity", "screen_size"]

# Source prices are in minor currency units (hundredths).
PRICE_DIVISOR = 100


def clean_listings(listings_df: DataFrame) -> DataFrame:
    """Convert prices, drop rows missing battery capacity or OS, and select the analysis columns."""
    phones_df = _convert_price_to_major_units(listings_df).dropna(
        subset=REQUIRED_COLUMNS
    )
    return phones_df.select("record_id", "brand_name", "os", "price", *SPECIFICATIONS)


def price_by_specification(phones_df: DataFrame) -> DataFrame:
    """Aggregate price statistics by operating system, specification and specification value."""
    return (
        phones_df.unpivot(["os", "price"], SPECIFICATIONS, "spec", "spec_value")
        .dropna(subset=["price", "spec_value"])
        .groupBy("os", "spec", "spec_value")
        .agg(
            count("*").alias("n_phones"),
            F.min("price").alias("min_price"),
            avg("price").alias("avg_price"),
            F.max("price").alias("max_price"),
        )
    )


def estimate_prices(listings_df: DataFrame) -> DataFrame:
    """Estimate each phone's price by regressing log price on hardware features and OS.

    A ``price_ratio`` below 1 means the phone is cheaper than predicted.
    """
    priced_df = _convert_price_to_major_units(listings_df).filter(col("price") > 0)
    phones_df = materialize(
        priced_df.select("record_id", "os", "price", *PRICE_FEATURES).dropna()
    )
    training_df = phones_df.withColumn("log_price", log("price"))
    expected_price = exp("fitted")
    return with_fitted_values(
        training_df, "log_price", PRICE_FEATURES, "os", "fitted"
    ).select(
        "record_id",
        "os",
        "price",
        expected_price.alias("expected_price"),
        try_divide("price", expected_price).alias("price_ratio"),
    )


def run_prepare(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Write cleaned smartphone listings to Parquet and quarantine malformed records."""
    listings_df, rejected_df = read_csv_feed(spark, input_path, SMARTPHONES)
    phones_df, _ = run_concurrently(
        spark,
        lambda: save_parquet(
            clean_listings(listings_df), join_path(output_dir, "smartphones.parquet")
        ),
        lambda: write_table(
            rejected_df, join_path(output_dir, "rejected", "smartphones.parquet")
        ),
    )
    assert_not_null(phones_df, REQUIRED_COLUMNS)
    return phones_df


def _convert_price_to_major_units(listings_df: DataFrame) -> DataFrame:
    return listings_df.withColumn("price", col("price") / PRICE_DIVISOR)
