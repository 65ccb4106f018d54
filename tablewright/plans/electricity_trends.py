"""Quarter-over-quarter changes in electricity prices and generating capability by state."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_set,
    lag,
    size,
    trunc,
    try_divide,
    when,
)

from tablewright.functions.columns import typed_null
from tablewright.functions.csv_records import MISSING_TOKENS
from tablewright.functions.dates import parse_date
from tablewright.functions.values import finite_or_null
from tablewright.operators.cleaning import (
    ValidationResult,
    deduplicate_keep_last,
    screen,
)
from tablewright.operators.documents import extract_leaf_columns
from tablewright.operators.shaping import union_with_label
from tablewright.parallel import run_concurrently
from tablewright.plans.electricity import CAPABILITY_FEED, filter_sector_prices
from tablewright.scratch import materialize
from tablewright.sources.feeds import json_rejection_reason, parse_csv_feed
from tablewright.sources.files import rejected_path, write_table
from tablewright.sources.inputs import read_input
from tablewright.sources.schemas import ELECTRICITY_SALES, LANDED_RECORDS

SERIES_KEY = ["measure", "stateid", "kind"]
METRIC_COLUMNS = ["record_id", "period", "stateid", "kind", "plant", "value"]

# JSON paths and types of the metric columns in a capability document.
CAPABILITY_LEAF_FIELDS = {
    "period": "string",
    "state.id": "string",
    "source.description": "string",
    "plant.name": "string",
    "capability.summer.value": "double",
}


def extract_monthly_metrics(records: DataFrame) -> ValidationResult:
    """Return monthly sector prices and plant summer capability, along with the malformed records.

    Well-formed records without a valid month, state or metric value are dropped, not rejected.
    """
    feed, body = col("feed"), col("body")
    sales = parse_csv_feed(
        records.filter(feed == ELECTRICITY_SALES.name), ELECTRICITY_SALES
    )
    plants = screen(
        records.filter(feed == CAPABILITY_FEED), json_rejection_reason(body)
    )
    prices = filter_sector_prices(sales.accepted).select(
        "record_id", "period", "stateid", "sectorName", typed_null("string"), "price"
    )
    capability = extract_leaf_columns(
        plants.accepted.select("record_id", body), "body", CAPABILITY_LEAF_FIELDS
    )
    measures = {"price": prices, "capability": capability.dropna()}
    metrics = (
        union_with_label(measures, "measure", lambda df: df.toDF(*METRIC_COLUMNS))
        .withColumn("period", parse_date(col("period"), "yyyy-MM"))
        .filter(col("period").isNotNull() & ~col("stateid").isin(*MISSING_TOKENS))
    )
    return ValidationResult(metrics, sales.rejected.unionByName(plants.rejected))


def quarterly_changes(metrics: DataFrame) -> DataFrame:
    """Compare each quarter's average monthly total with that of the previous quarter.

    Only the latest record for each series, month and plant is used.
    """
    quarterly_averages = (
        deduplicate_keep_last(metrics, [*SERIES_KEY, "period", "plant"], ["record_id"])
        .groupBy(*SERIES_KEY, trunc("period", "quarter").alias("quarter_start"))
        .agg((F.sum("value") / size(collect_set("period"))).alias("avg_value"))
    )
    # Window partitions stay small: each series has at most four rows per year.
    window = Window.partitionBy(*SERIES_KEY).orderBy("quarter_start")
    is_consecutive = lag("quarter_start").over(window) == add_months(
        "quarter_start", -3
    )
    previous_value = when(is_consecutive, lag("avg_value").over(window))
    with_previous = quarterly_averages.withColumn("previous_value", previous_value)
    return with_previous.withColumn(
        "change_ratio", finite_or_null(try_divide("avg_value", "previous_value"))
    )


def run_quarterly_changes(
    spark: SparkSession, records_path: str, output_path: str
) -> DataFrame:
    """Write quarterly price and capability changes as CSV or Parquet, based on the file extension."""
    quarantine_path = rejected_path(output_path)
    metrics, rejected = extract_monthly_metrics(
        read_input(spark, records_path, LANDED_RECORDS)
    )

    def write_report() -> DataFrame:
        report = materialize(quarterly_changes(metrics))
        write_table(report.orderBy(*SERIES_KEY, "quarter_start"), output_path)
        return report

    return run_concurrently(
        spark, write_report, lambda: write_table(rejected, quarantine_path)
    )[0]
