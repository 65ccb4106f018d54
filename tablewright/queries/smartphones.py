"""Queries over the smartphone feed in ``landed_records``."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans import smartphones
from tablewright.queries.sql_fragments import csv_feed
from tablewright.scratch import scratch_path
from tablewright.sources.data_folder import table_path
from tablewright.sources.feeds import load_feed, parse_csv_feed
from tablewright.sources.schemas import LANDED_RECORDS, SMARTPHONES

_LISTINGS = csv_feed("smartphones", " ".join(SMARTPHONES.columns), range(3, 9))


def _load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_csv_feed(
        load_feed(spark, data_dir, SMARTPHONES.name), SMARTPHONES
    ).accepted


def smartphone_prepare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the listings, drop rows missing battery capacity or OS, and convert prices."""
    output_dir = scratch_path(spark, "smartphones")
    return smartphones.run_prepare(
        spark, table_path(data_dir, LANDED_RECORDS), output_dir
    )


SMARTPHONE_PREPARE_JOB_SQL = f"""
    SELECT record_id, brand_name, os, price / 100 AS price,
           avg_rating, processor_speed, battery_capacity, screen_size
    FROM {_LISTINGS}
    WHERE battery_capacity IS NOT NULL AND os IS NOT NULL
"""


def smartphone_price_vs_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate price statistics by operating system, specification and specification value."""
    return smartphones.price_by_specification(
        smartphones.clean_listings(_load_listings(spark, data_dir))
    )


SMARTPHONE_PRICE_VS_SPECS_SQL = f"""
    SELECT os, spec, spec_value,
           count(*) AS n_phones,
           min(price) AS min_price, avg(price) AS avg_price, max(price) AS max_price
    FROM ({SMARTPHONE_PREPARE_JOB_SQL})
    UNPIVOT (spec_value FOR spec IN (avg_rating, processor_speed, battery_capacity, screen_size))
    WHERE price IS NOT NULL
    GROUP BY os, spec, spec_value
"""


def smartphone_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each phone's price from its specifications and compare it with the actual price."""
    return smartphones.estimate_prices(_load_listings(spark, data_dir))
