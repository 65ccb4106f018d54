"""Validate landed records and discover the schema of each feed."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    is_variant_null,
    lit,
    when,
)

from tablewright.filesystem import join_path
from tablewright.functions.columns import explode_rows
from tablewright.functions.csv_records import is_csv_record
from tablewright.functions.nested import is_json_object
from tablewright.operators.documents import aggregate_leaves, has_dotted_key
from tablewright.operators.profiling import DataQualityError
from tablewright.operators.shaping import create_literal_df, union_all
from tablewright.parallel import run_concurrently
from tablewright.plans import countries, electricity
from tablewright.sources.feeds import (
    csv_rejection_reason,
    json_rejection_reason,
    split_fields,
)
from tablewright.sources.files import save_parquet
from tablewright.sources.inference import infer_column_type, count_value_types
from tablewright.sources.inputs import read_input
from tablewright.sources.schemas import (
    ELECTRICITY_SALES,
    LANDED_RECORDS,
    SMARTPHONES,
    TableSchema,
)

CSV_FEEDS = [ELECTRICITY_SALES, SMARTPHONES]
JSON_FEEDS = [countries.FEED, electricity.CAPABILITY_FEED]

VALUE_TYPES = ["missing", "integer", "decimal", "text"]


def rejection_reason() -> Column:
    """Return the reason a record fails its feed's format validation, or null if it is valid."""
    feed, body = col("feed"), col("body")
    reason = when(feed.isin(JSON_FEEDS), json_rejection_reason(body))
    for schema in CSV_FEEDS:
        reason = reason.when(feed == schema.name, csv_rejection_reason(body, schema))
    return reason.otherwise("unknown_feed")


def run_quarantine(
    spark: SparkSession, records_path: str, output_dir: str
) -> DataFrame:
    """Write valid records partitioned by feed, and quarantine and return the rejected ones.

    A single write creates the ``outcome=accepted/kind=<feed>`` and ``outcome=rejected/kind=<reason>``
    partitions of ``records.parquet``, so each record is read and validated once.
    """
    records = read_input(spark, records_path, LANDED_RECORDS)
    is_rejected = col("reason").isNotNull()
    partition_columns = {
        "outcome": when(is_rejected, "rejected").otherwise("accepted"),
        "kind": coalesce("reason", "feed"),
    }
    validated = records.withColumn("reason", rejection_reason()).withColumns(
        partition_columns
    )
    stored = save_parquet(
        validated, join_path(output_dir, "records.parquet"), list(partition_columns)
    )
    input_count, stored_count = run_concurrently(spark, records.count, stored.count)
    if stored_count != input_count:
        raise DataQualityError(
            f"{input_count} records were delivered, but {stored_count} were stored"
        )
    return stored.filter(col("outcome") == "rejected").drop(*partition_columns)


def register_csv_feeds(records: DataFrame) -> DataFrame:
    """Register a temp view per CSV feed, inferring its schema from all well-formed records.

    Returns the value type counts and inferred type of each field.
    """
    tasks = [partial(_register_csv_feed, records, feed) for feed in CSV_FEEDS]
    return union_all(run_concurrently(records.sparkSession, *tasks))


def profile_json_leaves(records: DataFrame) -> DataFrame:
    """Report record and null counts and first and last landing times per feed and JSON leaf path."""
    body = col("body")
    # A record can contain duplicate paths only if a key contains a dot. Group only those records
    # by ID, so all others are pre-aggregated to one row per path before the shuffle.
    ambiguous_id = when(has_dotted_key(body), col("record_id")).alias("ambiguous")
    documents = records.filter(col("feed").isin(JSON_FEEDS) & is_json_object(body))
    leaf_stats = aggregate_leaves(
        documents.select("feed", "landed_at", ambiguous_id, body),
        "body",
        ["feed", "ambiguous"],
        n_records=count("*"),
        n_null=count_if(is_variant_null("value")),
        first_landed_at=F.min("landed_at"),
        last_landed_at=F.max("landed_at"),
    )

    def merge_stats(
        grouped: GroupedData, count_agg: Callable[[str], Column]
    ) -> DataFrame:
        return grouped.agg(
            *[count_agg(name).alias(name) for name in ("n_records", "n_null")],
            F.min("first_landed_at").alias("first_landed_at"),
            F.max("last_landed_at").alias("last_landed_at"),
        )

    leaf_path = array_join("keys", ".").alias("leaf_path")
    deduplicated = merge_stats(
        leaf_stats.groupBy("feed", leaf_path, "ambiguous"), F.max
    )
    return merge_stats(deduplicated.groupBy("feed", "leaf_path"), F.sum)


def _register_csv_feed(records: DataFrame, feed: TableSchema) -> DataFrame:
    is_valid = (col("feed") == feed.name) & is_csv_record(
        col("body"), len(feed.columns)
    )
    bodies = records.filter(is_valid).select("body")
    counts_by_column = count_value_types(
        split_fields(bodies, feed.as_text()), strict=True
    )

    inferred_schema = feed.with_columns(
        **{name: infer_column_type(counts) for name, counts in counts_by_column.items()}
    )
    split_fields(bodies, inferred_schema).createOrReplaceTempView(feed.name)

    field_stats = explode_rows(
        {
            "feed": feed.name,
            "field_position": lit(position).cast("bigint"),
            **{
                f"n_{value_type}": lit(counts.get(value_type, 0)).cast("bigint")
                for value_type in VALUE_TYPES
            },
            "inferred_type": inferred_schema.columns[name],
        }
        for position, (name, counts) in enumerate(counts_by_column.items(), start=1)
    )
    return create_literal_df(records.sparkSession, field_stats).filter(
        lit(any(counts_by_column.values()))
    )
