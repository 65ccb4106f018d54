"""Queries over the loan campaign results in ``bank_marketing``."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import profiling
from tablewright.operators.ordering import top_k
from tablewright.plans import bank, bank_model
from tablewright.queries.sql_fragments import union_all
from tablewright.scratch import scratch_path
from tablewright.sources.data_folder import load_table, table_path
from tablewright.sources.schemas import BANK_MARKETING
from tablewright.sources.stored_tables import VersionedTable
from tablewright.streaming.replay import split_into_batches

CONTACT_DATE = """
    CASE WHEN regexp_full_match(contact_month, '[A-Za-z]{3}')
         THEN try_strptime('2022 ' || contact_month || ' ' || contact_day, '%Y %b %-d')::DATE END
"""


def _load_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, BANK_MARKETING)


def bank_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the data into client, campaign and economics tables, and return a combined view."""
    return bank.run_split(
        spark, table_path(data_dir, BANK_MARKETING), scratch_path(spark, "bank")
    )


BANK_SPLIT_JOB_SQL = f"""
    SELECT row_id, client_id, age,
           replace(job, '.', '_') AS job,
           marital,
           replace(nullif(education, 'unknown'), '.', '_') AS education,
           credit_default IS NOT DISTINCT FROM 'yes' AS credit_default,
           mortgage IS NOT DISTINCT FROM 'yes' AS mortgage,
           number_contacts, contact_duration, previous_campaign_contacts,
           previous_outcome IS NOT DISTINCT FROM 'success' AS previous_outcome,
           campaign_outcome IS NOT DISTINCT FROM 'yes' AS campaign_outcome,
           {CONTACT_DATE} AS last_contact_date,
           cons_price_idx, euribor_three_months
    FROM bank_marketing
"""


def bank_output_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three campaign tables, read them back and reconcile them with the source."""
    cleaned_df = bank.clean_campaign_results(_load_campaign(spark, data_dir))
    output_dir = scratch_path(spark, "bank")
    bank.write_tables(cleaned_df, output_dir)
    return bank.check_tables(cleaned_df, output_dir)


BANK_OUTPUT_CHECK_SQL = union_all(f"""SELECT '{name}' AS output_name,
               count(*) AS source_rows,
               count(*) AS read_rows,
               {len(columns) + 1}::BIGINT AS column_count,
               'client_id,{",".join(columns)}' AS header,
               coalesce(sum(len([
                   cell FOR cell IN [{"::VARCHAR, ".join(columns)}::VARCHAR]
                   IF coalesce(cell, '') IN ('', 'nan')
               ])), 0)::BIGINT AS null_cells,
               true AS passed
        FROM ({BANK_SPLIT_JOB_SQL})""" for name, columns in bank.TABLE_COLUMNS.items())


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five rows of the campaign file."""
    preview_columns = [
        "row_id",
        "client_id",
        "age",
        "job",
        "marital",
        "education",
        "campaign_outcome",
    ]
    return top_k(
        _load_campaign(spark, data_dir).select(*preview_columns), ["row_id"], 5
    )


HEAD_ROWS_SQL = """
    SELECT row_id, client_id, age, job, marital, education, campaign_outcome
    FROM bank_marketing ORDER BY row_id LIMIT 5
"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each raw value in the four flag columns."""
    return profiling.value_counts(
        _load_campaign(spark, data_dir), list(bank.FLAG_TRUE_VALUES)
    )


VALUE_COUNTS_SQL = union_all(
    f"""SELECT '{flag}' AS column_name, {flag} AS value, count(*) AS frequency
        FROM bank_marketing WHERE {flag} IS NOT NULL GROUP BY {flag}"""
    for flag in bank.FLAG_TRUE_VALUES
)


def bank_conversion_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute campaign conversion rates by job, education and previous outcome."""
    return bank.conversion_by_segment(
        bank.clean_campaign_results(_load_campaign(spark, data_dir))
    )


BANK_CONVERSION_BY_SEGMENT_SQL = f"""
    SELECT job, education, previous_outcome,
           count(*) AS n_rows,
           count(DISTINCT client_id) AS n_clients,
           count(*) FILTER (campaign_outcome) AS conversions,
           conversions / n_rows AS conversion_rate,
           avg(number_contacts) AS avg_contacts
    FROM ({BANK_SPLIT_JOB_SQL})
    GROUP BY job, education, previous_outcome
"""


def bank_client_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the campaign data in three batches, keeping the latest record for each client."""
    table = VersionedTable(spark, scratch_path(spark, "clients"))
    for batch_df in split_into_batches(_load_campaign(spark, data_dir), by="row_id"):
        bank.upsert_clients(table, batch_df)
    return table.read()


BANK_CLIENT_UPSERT_SQL = f"""
    SELECT client_id, age, job, marital, education, credit_default, mortgage,
           min(row_id) OVER (PARTITION BY client_id) AS first_row_id,
           row_id AS last_row_id
    FROM ({BANK_SPLIT_JOB_SQL})
    QUALIFY row_id = max(row_id) OVER (PARTITION BY client_id)
"""


def bank_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the loan model, and return each row's predicted acceptance probability."""
    output_dir = scratch_path(spark, "loan_model")
    return bank_model.run_training(
        spark, table_path(data_dir, BANK_MARKETING), output_dir
    )
