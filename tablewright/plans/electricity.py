"""Ingest electricity prices from CSV and generating capability from nested JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, left, lit, right

from tablewright.filesystem import join_path
from tablewright.functions.columns import column
from tablewright.operators.cleaning import deduplicate_keep_last, screen
from tablewright.operators.documents import flatten_documents, extract_leaf_columns
from tablewright.parallel import run_concurrently
from tablewright.scratch import materialize
from tablewright.sources.feeds import (
    json_rejection_reason,
    parse_csv_feed,
    read_csv_feed,
    read_json_feed,
)
from tablewright.sources.files import rejected_path, save_parquet, write_table
from tablewright.sources.inputs import read_input
from tablewright.sources.schemas import ELECTRICITY_SALES, LANDED_RECORDS
from tablewright.sources.stored_tables import VersionedTable

CAPABILITY_FEED = "electricity_capability"

# Sectors included in the price outputs.
SECTORS = ["residential", "transportation"]

PRICE_KEY = ["period", "stateid", "sector_name"]
PRICE_PARTITION = "unix_date(trunc(try_cast(period AS DATE), 'month'))"

# Fixed capability schema that analysts rely on, even when a batch lacks some of these fields.
CAPABILITY_FIELDS = {
    "period": "string",
    "state.id": "string",
    "plant.name": "string",
    "plant.owner.name": "string",
    "source.description": "string",
    "capability.summer.value": "double",
    "capability.winter.value": "double",
    "storage.capacity.mwh": "double",
    "storage.online": "boolean",
    "sectors": "array<string>",
}


def filter_sector_prices(sales: DataFrame) -> DataFrame:
    """Filter parsed sales to rows with a non-null price and a sector in ``SECTORS``."""
    return sales.filter(col("price").isNotNull() & col("sectorName").isin(SECTORS))


def get_monthly_prices(sales: DataFrame) -> DataFrame:
    """Return prices for ``SECTORS``, slicing ``period`` into year and month without validation."""
    return filter_sector_prices(sales).select(
        "record_id",
        left("period", lit(4)).alias("year"),
        right("period", lit(2)).alias("month"),
        "stateid",
        "price",
        column("price-units"),
    )


def run_sales(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write residential and transportation prices as CSV or Parquet, based on the file extension."""
    quarantine_path = rejected_path(output_path)
    sales, rejected = read_csv_feed(spark, input_path, ELECTRICITY_SALES)
    prices = get_monthly_prices(sales)
    run_concurrently(
        spark,
        lambda: write_table(prices.drop("record_id"), output_path),
        lambda: write_table(rejected, quarantine_path),
    )
    return prices


def upsert_prices(table: VersionedTable, records: DataFrame) -> None:
    """Upsert landed records into the price table, keeping the highest ``record_id`` per key.

    The table is partitioned by period, so a batch rewrites only the months it contains.
    Rejected records are merged into a separate versioned table in the ``rejected`` subdirectory.
    """
    spark = records.sparkSession
    quarantine_table = VersionedTable(spark, join_path(table.path, "rejected"))
    sales, rejected = parse_csv_feed(records, ELECTRICITY_SALES)
    prices = (
        filter_sector_prices(sales)
        .withColumnsRenamed({"sectorName": "sector_name", "price-units": "price_units"})
        .dropna(subset=PRICE_KEY)
        .select(*PRICE_KEY, "price", "price_units", "record_id")
    )

    def get_latest_prices(df: DataFrame) -> DataFrame:
        return deduplicate_keep_last(df, PRICE_KEY, ["record_id"])

    run_concurrently(
        spark,
        lambda: table.merge(materialize(prices), get_latest_prices, PRICE_PARTITION),
        lambda: quarantine_table.merge(
            rejected, lambda df: df.distinct(), "year(landed_at)"
        ),
    )


def load_prices(spark: SparkSession, delivery_path: str, table_path: str) -> DataFrame:
    """Upsert one batch of landed records into the price table and return the updated table."""
    records = read_input(spark, delivery_path, LANDED_RECORDS)
    table = VersionedTable(spark, table_path)
    upsert_prices(table, records.filter(col("feed") == ELECTRICITY_SALES.name))
    return table.read()


def run_capability(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Flatten capability documents into Parquet, with one column per field found in any document.

    Returns the ``CAPABILITY_FIELDS`` of each document with a fixed schema.
    """
    quarantine_path = rejected_path(output_path)
    records = read_json_feed(spark, input_path, CAPABILITY_FEED)
    accepted, rejected = screen(records, json_rejection_reason(col("body")))
    documents = accepted.select("record_id", "body")
    run_concurrently(
        spark,
        lambda: save_parquet(flatten_documents(documents, "body"), output_path),
        lambda: write_table(rejected, quarantine_path),
    )
    return extract_leaf_columns(documents, "body", CAPABILITY_FIELDS)
