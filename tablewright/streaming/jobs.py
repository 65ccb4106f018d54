"""Entry points for streaming jobs that read Parquet or CSV files from landing directories.

Without an ``interval``, each job processes the available data and stops, which suits scheduled
runs. Rerunning a job with the same output directory resumes from its checkpoint.
"""

from pyspark.sql import SparkSession

from tablewright.sources.schemas import (
    LANDED_RECORDS,
    SERVER_LOGS,
    SHOP_ORDERS,
    SUPPLEMENT_USAGE,
    USER_HEALTH,
)
from tablewright.streaming import countries, health, logs, orders
from tablewright.streaming.batches import read_stream


def ingest_logs(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Deduplicate incoming server logs and load them into a table partitioned by day."""
    logs.ingest(
        read_stream(spark, landing_dir, SERVER_LOGS, files_per_batch),
        output_dir,
        interval,
    )


def monitor_endpoints(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Update hourly traffic, error and latency metrics per endpoint from incoming server logs."""
    stream = read_stream(spark, landing_dir, SERVER_LOGS, files_per_batch)
    logs.monitor_endpoints(stream, output_dir, interval)


def track_sessions(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Sessionize incoming server logs by user."""
    stream = read_stream(spark, landing_dir, SERVER_LOGS, files_per_batch)
    logs.track_sessions(stream, output_dir, interval)


def track_customer_totals(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Update each customer's running totals from incoming shop orders."""
    stream = read_stream(spark, landing_dir, SHOP_ORDERS, files_per_batch)
    orders.track_customer_totals(stream, output_dir, interval)


def refresh_countries(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Refresh the country table from incoming API responses."""
    stream = read_stream(spark, landing_dir, LANDED_RECORDS, files_per_batch)
    countries.refresh_countries(stream, output_dir, interval)


def match_intakes(
    spark: SparkSession,
    health_dir: str,
    usage_dir: str,
    output_dir: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Join incoming supplement intakes to same-day health readings."""
    readings = read_stream(spark, health_dir, USER_HEALTH, files_per_batch)
    intakes = read_stream(spark, usage_dir, SUPPLEMENT_USAGE, files_per_batch)
    health.match_intakes(readings, intakes, output_dir, interval)
