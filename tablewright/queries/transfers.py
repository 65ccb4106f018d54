"""Exports and format conversions. Each query reads its result back from the written files."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans import countries
from tablewright.queries.sql_fragments import without_nan
from tablewright.scratch import scratch_path
from tablewright.sources import exports
from tablewright.sources.archives import read_archive, write_archive
from tablewright.sources.data_folder import load_table, table_path
from tablewright.sources.feeds import load_feed
from tablewright.sources.files import read_file, save_parquet, write_table
from tablewright.sources.inputs import read_table
from tablewright.sources.schemas import (
    AUDIOBOOKS,
    EMPLOYEES,
    SALARIES,
    SERVER_LOGS,
    SHOP_ORDERS,
    STORE_EXTRAS,
    TableSchema,
)


def _csv_round_trip_sql(table: TableSchema) -> str:
    """Build SQL for a table after a CSV round trip, where empty strings and NaN become null."""
    null_templates = {
        "string": "nullif({0}, '') AS {0}",
        "double": without_nan("{0}") + " AS {0}",
    }
    columns = [
        null_templates[dtype].format(name)
        for name, dtype in table.columns.items()
        if dtype in null_templates
    ]
    return f"SELECT * REPLACE ({', '.join(columns)}) FROM {table.name}"


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``store_extras`` using the schema stored in its Parquet files."""
    return read_file(spark, table_path(data_dir, STORE_EXTRAS))


SCAN_PARQUET_SQL = "SELECT * FROM store_extras"


def convert_by_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the audiobook catalogue to CSV and then to Parquet, preserving special characters."""
    csv_path = scratch_path(spark, "books.csv")
    parquet_path = scratch_path(spark, "books.parquet")
    exports.convert(spark, table_path(data_dir, AUDIOBOOKS), csv_path)
    exports.convert(spark, csv_path, parquet_path, schema=AUDIOBOOKS)
    return read_file(spark, parquet_path)


CONVERT_BY_EXTENSION_SQL = _csv_round_trip_sql(AUDIOBOOKS)


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the shop orders as CSV with a header row."""
    path = scratch_path(spark, "orders.csv")
    write_table(load_table(spark, data_dir, SHOP_ORDERS), path)
    return read_table(spark, path, SHOP_ORDERS)


SINK_CSV_SQL = _csv_round_trip_sql(SHOP_ORDERS)


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the server logs as Parquet."""
    logs_df = load_table(spark, data_dir, SERVER_LOGS)
    return save_parquet(logs_df, scratch_path(spark, "logs.parquet"))


SINK_PARQUET_SQL = "SELECT * FROM server_logs"


def sink_raw_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the country responses as JSON Lines, including malformed ones."""
    responses_df = load_feed(spark, data_dir, countries.FEED)
    path = scratch_path(spark, "raw.jsonl")
    write_archive(responses_df, path)
    return read_archive(spark, path)


SINK_RAW_JSON_SQL = "SELECT * FROM landed_records WHERE feed = 'countries'"


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export two yearly HR reports defined in SQL and return a summary of the output."""
    for table in (EMPLOYEES, SALARIES):
        load_table(spark, data_dir, table).createOrReplaceTempView(table.name)
    yearly_count_sql = (
        "SELECT year({}) AS year, count(*) AS n FROM {} GROUP BY 1 ORDER BY 1"
    )
    reports = {
        "hires_by_year": yearly_count_sql.format("hire_date", EMPLOYEES.name),
        "salary_changes_by_year": yearly_count_sql.format(
            "effective_date", SALARIES.name
        ),
    }
    return exports.export_reports(spark, scratch_path(spark, "reports"), reports, ["n"])


EXPORT_REPORTS_SQL = """
    SELECT 'hires_by_year' AS report, count(DISTINCT [year(hire_date)]) AS row_count,
           2::BIGINT AS column_count, count(*) AS control_total
    FROM employees
    UNION ALL
    SELECT 'salary_changes_by_year', count(DISTINCT [year(effective_date)]), 2, count(*)
    FROM salaries
"""
