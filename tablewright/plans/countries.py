"""Flatten, validate and summarise raw responses from a country API.

Responses are not deduplicated here; the streaming job keeps only the latest row per country.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, map_keys, map_values, when

from tablewright.filesystem import join_path
from tablewright.functions.columns import with_pushdown_barrier, explode_rows
from tablewright.functions.nested import (
    array_first,
    map_first_value,
    extract_json_name,
    parse_json_as,
)
from tablewright.functions.numbers import total
from tablewright.operators.cleaning import screen
from tablewright.operators.documents import get_typed_leaf, parse_documents
from tablewright.operators.ordering import desc, top_k
from tablewright.operators.profiling import (
    count_duplicates,
    profile_nulls,
    profile_shape,
)
from tablewright.operators.shaping import union_with_label
from tablewright.scratch import materialize
from tablewright.sources.archives import read_archive, write_archive
from tablewright.sources.exports import write_outputs
from tablewright.sources.feeds import json_rejection_reason, read_json_feed
from tablewright.sources.files import save_parquet

FEED = "countries"

KEY_FIELDS = """
    cca3 string,
    name struct<common: string, official: string>,
    region string,
    population bigint,
    area double
"""

# Parse languages and currencies as maps to preserve key order; a struct or variant would sort keys.
ALL_FIELDS = f"""
    {KEY_FIELDS},
    subregion string,
    capital array<string>,
    languages map<string, string>,
    currencies map<string, string>
"""

METRICS = ["population", "area"]


def parse_responses(documents: DataFrame, schema: str = ALL_FIELDS) -> DataFrame:
    """Parse valid JSON responses with ``schema``. Missing or mistyped fields become null."""
    parsed = with_pushdown_barrier(parse_json_as(col("body"), schema))
    return documents.withColumn("country", parsed).select("record_id", "country.*")


def extract_report_columns(documents: DataFrame) -> DataFrame:
    """Extract the ``flatten`` columns used by the reports, without parsing the other fields."""
    return parse_responses(documents, KEY_FIELDS).select(
        col("cca3").alias("country_code"),
        "record_id",
        col("name.common").alias("country_name"),
        "region",
        *METRICS,
    )


def flatten(documents: DataFrame) -> DataFrame:
    """Flatten each valid response into one row, keeping its first capital, language and currency."""
    return parse_responses(documents).select(
        "record_id",
        col("name.common").alias("country_name"),
        col("name.official").alias("official_name"),
        array_first(col("capital")).alias("capital"),
        "region",
        "subregion",
        *METRICS,
        map_first_value(col("languages")).alias("main_language"),
        extract_json_name(array_first(map_values("currencies"))).alias("main_currency"),
        col("cca3").alias("country_code"),
    )


def validate_countries(countries: DataFrame) -> DataFrame:
    """Report shape, nulls, duplicate codes and rows per region as ``check_name, subject, n``."""
    df = countries.drop("record_id")
    sizes = {"rows": col("row_count"), "columns": col("column_count")}
    duplicate_counts = count_duplicates(df, ["country_code"])
    checks = {
        "shape": profile_shape(df).select(
            explode_rows({"of": k, "n": n} for k, n in sizes.items())
        ),
        "nulls": profile_nulls(df),
        "duplicates": duplicate_counts.select(lit("country_code"), "duplicate_rows"),
        "region": df.dropna(subset=["region"]).groupBy("region").count(),
    }
    return union_with_label(
        checks, "check_name", lambda check: check.toDF("subject", "n")
    )


def aggregate_by_region(countries: DataFrame) -> DataFrame:
    """Aggregate country count, population and area by region, sorted by descending count."""
    return (
        countries.dropna(subset=["region"])
        .groupBy("region")
        .agg(
            count("country_code").alias("total_countries"),
            total("population").alias("total_population"),
            avg("population").alias("avg_population"),
            total("area").alias("total_area"),
        )
        .orderBy(F.desc("total_countries"), "region")
    )


def get_top_countries(countries: DataFrame, metric: str, k: int = 10) -> DataFrame:
    """Rank the top ``k`` countries by ``metric``, breaking ties by lowest ``record_id``."""
    ranked = top_k(countries, [desc(metric), "record_id"], k, position="position")
    return ranked.select("position", "record_id", "country_name", "region", metric)


def run_load(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Archive country responses, flatten and validate them, and write three reports."""
    records = read_json_feed(spark, input_path, FEED)
    write_archive(records, join_path(output_dir, "raw", "countries.jsonl"))
    return _write_tables(records, output_dir)


def run_replay(spark: SparkSession, archive_path: str, output_dir: str) -> DataFrame:
    """Rebuild the country table and its reports from the raw archive alone.

    Returns every archived record with its parsed fields, for reconciliation against the source.
    """
    records = materialize(read_archive(spark, archive_path))
    _write_tables(records, output_dir)
    return audit_records(records)


def audit_records(records: DataFrame) -> DataFrame:
    """Add an ``accepted`` flag and five parsed fields to each record. Type mismatches become null."""
    flagged = records.drop("feed").withColumn(
        "accepted", json_rejection_reason(col("body")).isNull()
    )
    valid_body = when(col("accepted"), col("body"))
    document = col("document")
    # Parsed documents have sorted keys, so read the first language key from the raw JSON.
    languages = parse_json_as(valid_body, "languages map<string, string>")["languages"]
    first_language_path = ["languages", array_first(map_keys(languages))]
    return parse_documents(
        flagged.withColumn("valid", valid_body), "valid", "document"
    ).select(
        *flagged.columns,
        get_typed_leaf(document, ["cca3"], "string").alias("country_code"),
        get_typed_leaf(document, ["name", "common"], "string").alias("country_name"),
        get_typed_leaf(document, first_language_path, "string").alias("main_language"),
        get_typed_leaf(document, ["population"], "bigint").alias("population"),
        get_typed_leaf(document, ["area"], "double").alias("area"),
    )


def _write_tables(records: DataFrame, output_dir: str) -> DataFrame:
    documents, rejected = screen(records, json_rejection_reason(col("body")))
    countries = save_parquet(
        flatten(documents), join_path(output_dir, "countries.parquet")
    )
    outputs = {
        "countries.csv": countries,
        "countries_by_region.csv": aggregate_by_region(countries),
        **{
            f"largest_by_{metric}.csv": get_top_countries(countries, metric).drop(
                "position", "record_id"
            )
            for metric in METRICS
        },
        "rejected/countries.parquet": rejected,
        "quality/validation.csv": validate_countries(countries),
    }
    write_outputs(records.sparkSession, output_dir, outputs)
    return countries
