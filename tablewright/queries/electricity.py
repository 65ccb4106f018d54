"""Queries over the two electricity feeds in ``landed_records``."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans import electricity, electricity_trends
from tablewright.queries.sql_fragments import (
    MISSING_TOKENS,
    csv_feed,
    iso_date,
    json_feed,
    json_leaf,
)
from tablewright.scratch import scratch_path
from tablewright.sources.data_folder import table_path
from tablewright.sources.feeds import load_feed
from tablewright.sources.schemas import ELECTRICITY_SALES, LANDED_RECORDS
from tablewright.sources.stored_tables import VersionedTable
from tablewright.streaming.replay import split_into_batches

SALES_RECORDS = csv_feed(
    "electricity_sales",
    "period stateid state sectorid sector_name price price_units",
    range(6, 7),
)

_PRICES = f"""(
    SELECT * FROM {SALES_RECORDS}
    WHERE price IS NOT NULL AND sector_name IN ('residential', 'transportation')
)"""


def electricity_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the residential and transportation prices by year and month."""
    output_path = scratch_path(spark, "electricity_prices.csv")
    prices_df = electricity.run_sales(
        spark, table_path(data_dir, LANDED_RECORDS), output_path
    )
    return prices_df.withColumnRenamed("price-units", "price_units")


ELECTRICITY_SALES_JOB_SQL = f"""
    SELECT record_id, left(period, 4) AS year, right(period, 2) AS month,
           stateid, price, price_units
    FROM {_PRICES}
"""


def electricity_monthly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert prices in three batches, keeping the latest price per period, state and sector."""
    table = VersionedTable(spark, scratch_path(spark, "electricity_prices"))
    for batch_df in split_into_batches(
        load_feed(spark, data_dir, ELECTRICITY_SALES.name), "landed_at"
    ):
        electricity.upsert_prices(table, batch_df)
    return table.read()


ELECTRICITY_MONTHLY_UPSERT_SQL = f"""
    SELECT DISTINCT ON (period, stateid, sector_name)
           period, stateid, sector_name, price, price_units, record_id
    FROM {_PRICES}
    WHERE period IS NOT NULL AND stateid IS NOT NULL
    ORDER BY record_id DESC
"""


def electricity_capability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the capability documents, write them to Parquet, and return the core columns."""
    output_path = scratch_path(spark, "capability.parquet")
    return electricity.run_capability(
        spark, table_path(data_dir, LANDED_RECORDS), output_path
    )


ELECTRICITY_CAPABILITY_JOB_SQL = f"""
    SELECT record_id,
           {json_leaf("period")} AS period,
           {json_leaf("state.id")} AS state_id,
           {json_leaf("plant.name")} AS plant_name,
           {json_leaf("plant.owner.name")} AS plant_owner_name,
           {json_leaf("source.description")} AS source_description,
           {json_leaf("capability.summer.value", "DOUBLE")} AS capability_summer_value,
           {json_leaf("capability.winter.value", "DOUBLE")} AS capability_winter_value,
           {json_leaf("storage.capacity.mwh", "DOUBLE")} AS storage_capacity_mwh,
           {json_leaf("storage.online", "BOOLEAN")} AS storage_online,
           try_cast(doc -> '$.sectors' AS VARCHAR[]) AS sectors
    FROM {json_feed("electricity_capability")}
"""


def electricity_quarterly_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each state's quarterly changes in price per sector and capability per source."""
    records_path = table_path(data_dir, LANDED_RECORDS)
    output_path = scratch_path(spark, "quarterly_changes.csv")
    return electricity_trends.run_quarterly_changes(spark, records_path, output_path)


ELECTRICITY_QUARTERLY_CHANGES_JOB_SQL = f"""
    WITH figures AS (
        SELECT 'capability' AS measure, record_id, {json_leaf("period")} AS period,
               {json_leaf("state.id")} AS stateid, {json_leaf("source.description")} AS kind,
               {json_leaf("plant.name")} AS plant,
               {json_leaf("capability.summer.value", "DOUBLE")} AS figure
        FROM {json_feed("electricity_capability")}
        UNION ALL
        SELECT 'price', record_id, period, stateid, sector_name, '', price FROM {_PRICES}
    ), newest AS (
        SELECT measure, stateid, kind, {iso_date("(period || '-01')")} AS first_day, plant,
               arg_max(figure, record_id) AS latest
        FROM figures
        WHERE first_day IS NOT NULL AND stateid NOT IN {MISSING_TOKENS}
          AND kind IS NOT NULL AND plant IS NOT NULL AND figure IS NOT NULL
        GROUP BY ALL
    ), quarters AS (
        SELECT measure, stateid, kind, date_trunc('quarter', first_day)::DATE AS quarter_start,
               avg(summed) AS avg_value
        FROM (SELECT * EXCLUDE (plant, latest), sum(latest) AS summed FROM newest GROUP BY ALL)
        GROUP BY ALL
    )
    SELECT q.*, p.avg_value AS previous_value, q.avg_value / nullif(p.avg_value, 0) AS change_ratio
    FROM quarters AS q LEFT JOIN quarters AS p
      ON (p.measure, p.stateid, p.kind) = (q.measure, q.stateid, q.kind)
     AND p.quarter_start + INTERVAL 3 MONTH = q.quarter_start
"""
