"""Clean loan campaign results and split them into client, campaign and economics tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, lit

from tablewright.filesystem import join_path
from tablewright.functions.dates import date_from_parts
from tablewright.functions.text import replace_text
from tablewright.functions.values import null_safe_equals, sentinel_to_null
from tablewright.operators.profiling import (
    DataQualityError,
    profile_columns,
    value_counts,
)
from tablewright.operators.shaping import split_table, union_with_label
from tablewright.parallel import run_concurrently
from tablewright.sources.exports import check_output, write_outputs
from tablewright.sources.files import save_parquet
from tablewright.sources.inputs import read_strict, read_input
from tablewright.sources.schemas import BANK_MARKETING
from tablewright.sources.stored_tables import MergeRule, VersionedTable

# The year the campaign ran; the source files contain only month and day.
CAMPAIGN_YEAR = 2022

# Maps each flag column to the only source value that is treated as true.
FLAG_TRUE_VALUES = {
    "credit_default": "yes",
    "mortgage": "yes",
    "previous_outcome": "success",
    "campaign_outcome": "yes",
}

# The columns of each output table, after client_id.
TABLE_COLUMNS = {
    "client": ["age", "job", "marital", "education", "credit_default", "mortgage"],
    "campaign": [
        "number_contacts",
        "contact_duration",
        "previous_campaign_contacts",
        "previous_outcome",
        "campaign_outcome",
        "last_contact_date",
    ],
    "economics": ["cons_price_idx", "euribor_three_months"],
}


def clean_campaign_results(raw: DataFrame, year: int = CAMPAIGN_YEAR) -> DataFrame:
    """Normalize categories, flags and contact dates, returning the columns of all three tables."""
    contact_date = date_from_parts(lit(year), col("contact_month"), col("contact_day"))
    cleaned = raw.withColumns(
        {
            "job": replace_text(col("job"), ".", "_"),
            "education": sentinel_to_null(
                replace_text(col("education"), ".", "_"), "unknown"
            ),
            "last_contact_date": contact_date,
            **{
                name: null_safe_equals(col(name), true_value)
                for name, true_value in FLAG_TRUE_VALUES.items()
            },
        }
    )
    return cleaned.select(
        "row_id",
        "client_id",
        *[c for columns in TABLE_COLUMNS.values() for c in columns],
    )


def conversion_by_segment(results: DataFrame) -> DataFrame:
    """Aggregate conversion metrics by job, education and previous outcome."""
    conversions = count_if("campaign_outcome")
    return results.groupBy("job", "education", "previous_outcome").agg(
        count("*").alias("n_rows"),
        count_distinct("client_id").alias("n_clients"),
        conversions.alias("conversions"),
        (conversions / count("*")).alias("conversion_rate"),
        avg("number_contacts").alias("avg_contacts"),
    )


def write_tables(results: DataFrame, output_dir: str) -> None:
    """Write the client, campaign and economics tables as CSV."""
    tables = split_table(results, "client_id", TABLE_COLUMNS)
    write_outputs(
        results.sparkSession,
        output_dir,
        {f"{name}.csv": df for name, df in tables.items()},
    )


def check_tables(results: DataFrame, output_dir: str) -> DataFrame:
    """Read back the three output tables and check each for missing rows or columns."""
    tables = split_table(results, "client_id", TABLE_COLUMNS)
    checks = [
        partial(check_output, table, join_path(output_dir, f"{name}.csv"))
        for name, table in tables.items()
    ]
    return union_with_label(
        dict(zip(tables, run_concurrently(results.sparkSession, *checks))),
        "output_name",
    )


def run_split(
    spark: SparkSession, campaign_path: str, output_dir: str, year: int = CAMPAIGN_YEAR
) -> DataFrame:
    """Profile a campaign file, split it into three typed CSV tables and verify them."""
    raw = read_input(spark, campaign_path, BANK_MARKETING, position="row_id")
    results = clean_campaign_results(raw, year)
    profiles = {
        "quality/columns.csv": profile_columns(raw),
        "quality/flag_values.csv": value_counts(raw, list(FLAG_TRUE_VALUES)),
    }
    run_concurrently(
        spark,
        lambda: write_tables(results, output_dir),
        lambda: write_outputs(spark, output_dir, profiles),
    )
    checks = check_tables(results, output_dir)
    checks = save_parquet(checks, join_path(output_dir, "quality", "outputs.parquet"))
    if failed_outputs := [
        row.output_name for row in checks.collect() if not row.passed
    ]:
        raise DataQualityError(
            f"Outputs do not read back as written: {', '.join(failed_outputs)}"
        )
    return results


def upsert_clients(table: VersionedTable, batch_df: DataFrame) -> None:
    """Upsert campaign rows into the client table, keeping the highest ``row_id`` per client.

    The upsert is idempotent and does not depend on how batches are split or ordered.
    """
    row_ids = [col("row_id").alias(name) for name in ("first_row_id", "last_row_id")]
    clients = clean_campaign_results(batch_df).select(
        "client_id", *TABLE_COLUMNS["client"], *row_ids
    )
    table.upsert(
        clients,
        MergeRule("client_id", {"first_row_id": "min"}, newest_by="last_row_id"),
    )


def load_clients(spark: SparkSession, delivery_path: str, table_path: str) -> DataFrame:
    """Upsert one campaign batch into the client table, failing on a schema mismatch."""
    table = VersionedTable(spark, table_path)
    upsert_clients(table, read_strict(spark, delivery_path, BANK_MARKETING))
    return table.read()
