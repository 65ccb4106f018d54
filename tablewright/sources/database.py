"""Full-table reads from a relational database or the Spark catalog."""

import math
from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from tablewright.operators.profiling import DataQualityError
from tablewright.sources.files import save_parquet

MAX_BALANCING_QUERIES = 8


def read_database_table(
    spark: SparkSession,
    database: str | None,
    table: str,
    split_column: str | None = None,
    readers: int = 8,
    *,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table from ``database``: a JDBC URL, a catalog namespace, or None for the current one.

    JDBC reads are range-partitioned on an integer column across about ``readers`` connections.
    That column is ``split_column``, ideally indexed, and defaults to the first integer column.
    """
    if not database or not database.startswith("jdbc:"):
        return spark.table(f"{database}.{table}" if database else table)

    properties = {"fetchsize": "10000", **(properties or {})}
    unpartitioned_df = spark.read.jdbc(database, table, properties=properties)
    key = _split_key(unpartitioned_df, database, split_column) if readers > 1 else None
    bounds = (
        _compute_partition_bounds(spark, database, table, key, readers, properties)
        if key
        else []
    )
    if not bounds:
        return unpartitioned_df
    predicates = [
        f"{key} <= {bounds[0]} OR {key} IS NULL",
        *[f"{key} > {low} AND {key} <= {high}" for low, high in pairwise(bounds)],
        f"{key} > {bounds[-1]}",
    ]
    return spark.read.jdbc(
        database, table, predicates=predicates, properties=properties
    )


def extract_table(
    spark: SparkSession,
    database: str,
    table: str,
    output_path: str,
    split_column: str | None = None,
    readers: int = 8,
    *,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Copy a database table to Parquet, failing if the source and output row counts differ."""
    source_df = read_database_table(
        spark, database, table, split_column, readers, properties=properties
    )
    extracted_df = save_parquet(source_df, output_path)
    extracted_count = extracted_df.count()
    if database.startswith("jdbc:"):
        count_query = f"(SELECT COUNT(*) AS n FROM {table}) counted"
        expected_count = spark.read.jdbc(
            database, count_query, properties=properties
        ).first()[0]
    else:
        expected_count = source_df.count()
    if extracted_count != expected_count:
        raise DataQualityError(
            f"Extracted {extracted_count} rows, but {table} has {expected_count}"
        )
    return extracted_df


def _split_key(table: DataFrame, url: str, split_column: str | None) -> str | None:
    """Return the partition column quoted for the JDBC dialect, or None if no column is suitable."""
    if split_column:
        candidates = [
            name for name in table.columns if name.lower() == split_column.lower()
        ]
        if not candidates:
            raise ValueError(f"The table has no column {split_column} to be split by")
    else:
        candidates = [
            field.name
            for field in table.schema
            if isinstance(field.dataType, IntegralType)
        ]
    dialect = table.sparkSession._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
    return dialect.quoteIdentifier(candidates[0]) if candidates else None


def _compute_partition_bounds(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    readers: int,
    properties: dict[str, str],
) -> list[int]:
    """Return ascending key bounds that split the table into partitions with similar row counts.

    With equal strides between the minimum and maximum, a single outlier key puts nearly all rows
    in one partition. Instead, count each range in the database and split oversized ranges again.
    """
    bounds: list[int] = []
    for _ in range(MAX_BALANCING_QUERIES):
        when_clauses = "".join(
            f" WHEN {key} <= {bound} THEN {index}" for index, bound in enumerate(bounds)
        )
        partition_expr = f"CASE{when_clauses} ELSE {len(bounds)} END" if bounds else "0"
        stats_query = (
            "(SELECT MIN(k) AS low_key, MAX(k) AS high_key, COUNT(*) AS n FROM"
            f" (SELECT {key} AS k, {partition_expr} AS part FROM {table} WHERE {key} IS NOT NULL) keyed"
            " GROUP BY part) ranges"
        )
        stats_rows = spark.read.jdbc(url, stats_query, properties=properties).collect()
        ranges = sorted(tuple(map(int, row)) for row in stats_rows)
        target_size = sum(row_count for _, _, row_count in ranges) / readers

        new_bounds = set()
        for low, high, row_count in ranges:
            if row_count > 1.5 * target_size and low < high:
                num_splits = math.ceil(row_count / target_size)
                new_bounds |= {
                    low + (high - low) * i // num_splits for i in range(1, num_splits)
                }
        bounds = sorted(new_bounds | {high for _, high, _ in ranges[:-1]})
        if not new_bounds:
            break
    return bounds
