"""Incrementally refresh the country table from a stream of API responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tablewright.filesystem import join_path
from tablewright.functions.nested import parse_json_as
from tablewright.operators.cleaning import screen
from tablewright.parallel import run_concurrently
from tablewright.plans import countries
from tablewright.scratch import materialize
from tablewright.sources.feeds import json_rejection_reason
from tablewright.sources.stored_tables import MergeRule, VersionedTable
from tablewright.streaming.batches import load_batches

LATEST_FETCH_RULE = MergeRule(
    "country_code", {"n_fetches": "sum"}, newest_by="record_id"
)


def refresh_countries(
    records: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Upsert each country's latest response and fetch count into the ``countries`` table.

    Responses that are not JSON objects or lack a country code are quarantined in the ``rejected``
    Parquet table.
    """
    table = VersionedTable(records.sparkSession, join_path(output_dir, "countries"))
    body = col("body")
    is_code_missing = parse_json_as(body, "cca3 string")["cca3"].isNull()
    rejection_reason = coalesce(
        json_rejection_reason(body), when(is_code_missing, "no_country_code")
    )

    def build_updates(responses_df: DataFrame) -> DataFrame:
        return countries.extract_report_columns(responses_df).withColumn(
            "n_fetches", lit(1).cast("bigint")
        )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        valid_df, rejected_df = screen(batch_df, rejection_reason)
        quarantine_path = join_path(output_dir, "rejected", f"load={load_id}")
        run_concurrently(
            batch_df.sparkSession,
            lambda: table.upsert(
                materialize(build_updates(valid_df)), LATEST_FETCH_RULE, load_id
            ),
            lambda: rejected_df.write.parquet(quarantine_path, mode="overwrite"),
        )

    responses_df = records.filter(col("feed") == countries.FEED)
    load_batches(responses_df, write_batch, join_path(output_dir, "progress"), interval)
    return table.read_or_empty(build_updates(responses_df).schema)
