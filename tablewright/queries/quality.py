"""Profiling and data quality checks for the raw tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablewright.operators import profiling, statistics
from tablewright.operators.joins import count_orphans
from tablewright.operators.shaping import union_with_label, union_all
from tablewright.parallel import run_concurrently
from tablewright.plans import inspection
from tablewright.plans.audiobooks import RAW_BOOK_KEY
from tablewright.queries import sql_fragments as sql
from tablewright.scratch import scratch_path
from tablewright.sources.data_folder import load_table, table_path
from tablewright.sources.files import read_file
from tablewright.sources.schemas import (
    AUDIOBOOKS,
    BANK_MARKETING,
    EMPLOYEES,
    GROCERY_SALES,
    NATION,
    REGION,
    SALARIES,
    SERVER_LOGS,
    SHOP_ORDERS,
    STORE_EXTRAS,
    SUPPLEMENT_USAGE,
    USER_HEALTH,
    USER_PROFILES,
    TableSchema,
)

PROFILED_TABLES = [SHOP_ORDERS, BANK_MARKETING, AUDIOBOOKS, STORE_EXTRAS]

_LISTING_TEXT_COLUMNS = [column for column in AUDIOBOOKS.columns if column != "row_id"]

# Each entry is (table, check name, columns to compare).
DUPLICATE_CHECKS = [
    (SHOP_ORDERS, "whole_row", list(SHOP_ORDERS.columns)),
    (SHOP_ORDERS, "key", ["order_id"]),
    (SERVER_LOGS, "whole_row", list(SERVER_LOGS.columns)),
    (AUDIOBOOKS, "whole_row", _LISTING_TEXT_COLUMNS),
    (AUDIOBOOKS, "key", RAW_BOOK_KEY),
]

# All join keys the jobs rely on, as (child table, child key, parent table, parent key).
FOREIGN_KEYS = [
    (EMPLOYEES, "department_id", NATION, "n_nationkey"),
    (EMPLOYEES, "manager_id", EMPLOYEES, "employee_id"),
    (SALARIES, "employee_id", EMPLOYEES, "employee_id"),
    (USER_HEALTH, "user_id", USER_PROFILES, "user_id"),
    (SUPPLEMENT_USAGE, "user_id", USER_PROFILES, "user_id"),
    (SUPPLEMENT_USAGE, "experiment_id", REGION, "r_regionkey"),
    (GROCERY_SALES, "row_index", STORE_EXTRAS, "row_index"),
    (STORE_EXTRAS, "row_index", GROCERY_SALES, "row_index"),
]

RETAIL_TABLES = [GROCERY_SALES, STORE_EXTRAS]
RETAIL_ID_COLUMNS = ["row_index", "store_id"]

REQUIRED_LOG_COLUMNS = ["request_ts", "endpoint", "status_code", "ip_address"]


def _load_raw_tables(
    spark: SparkSession, data_dir: str, schemas: list[TableSchema]
) -> dict[str, DataFrame]:
    """Load each table with its file's schema instead of the declared schema."""
    read_tasks = [
        partial(read_file, spark, table_path(data_dir, schema)) for schema in schemas
    ]
    return {
        schema.name: df
        for schema, df in zip(schemas, run_concurrently(spark, *read_tasks))
    }


def _describe_retail(spark: SparkSession, data_dir: str, exact: bool) -> DataFrame:
    tables = _load_raw_tables(spark, data_dir, RETAIL_TABLES)
    describe_tasks = [
        partial(statistics.describe_numeric, df.drop(*RETAIL_ID_COLUMNS), exact=exact)
        for df in tables.values()
    ]
    return union_with_label(
        dict(zip(tables, run_concurrently(spark, *describe_tasks))), "table_name"
    )


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for the raw input tables."""
    return union_with_label(
        _load_raw_tables(spark, data_dir, PROFILED_TABLES),
        "table_name",
        profiling.profile_shape,
    )


PROFILE_SHAPE_SQL = sql.union_all(
    f"""SELECT '{table.name}' AS table_name, count(*) AS row_count,
               (SELECT count(*) FROM (DESCRIBE {table.name})) AS column_count
        FROM {table.name}""" for table in PROFILED_TABLES
)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, data type and null count of each column in the raw input tables."""
    return union_with_label(
        _load_raw_tables(spark, data_dir, PROFILED_TABLES),
        "table_name",
        profiling.profile_columns,
    )


PROFILE_COLUMNS_SQL = sql.union_all(
    f"""SELECT '{table.name}' AS table_name, '{column}' AS column_name,
               {position}::BIGINT AS position, '{data_type}' AS data_type,
               count(*) AS row_count, {len(table.columns)}::BIGINT AS column_count,
               count({sql.without_nan(column) if data_type == "double" else column}) AS non_null_count,
               row_count - non_null_count AS null_count
        FROM {table.name}"""
    for table in PROFILED_TABLES
    for position, (column, data_type) in enumerate(table.columns.items(), start=1)
)


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each column of the server logs."""
    return profiling.profile_nulls(load_table(spark, data_dir, SERVER_LOGS))


PROFILE_NULLS_SQL = """
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM server_logs)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count
"""


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the log columns required by the reports contain no nulls."""
    return profiling.check_not_null(
        load_table(spark, data_dir, SERVER_LOGS), REQUIRED_LOG_COLUMNS
    )


CHECK_NOT_NULL_SQL = f"""
    SELECT column_name, null_count AS violations, null_count = 0 AS passed
    FROM ({PROFILE_NULLS_SQL})
    WHERE column_name IN {REQUIRED_LOG_COLUMNS}
"""


def count_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates in the raw input tables, by whole row and by business key."""
    return union_all(
        profiling.count_duplicates(load_table(spark, data_dir, table), columns).select(
            lit(table.name).alias("table_name"),
            lit(check_name).alias("compared_on"),
            "*",
        )
        for table, check_name, columns in DUPLICATE_CHECKS
    )


COUNT_DUPLICATES_SQL = sql.union_all(
    f"""SELECT '{table.name}' AS table_name, '{check_name}' AS compared_on,
               coalesce(sum(copies), 0)::BIGINT AS row_count,
               row_count - count(*) AS duplicate_rows,
               count(*) FILTER (copies > 1) AS duplicate_groups
        FROM (SELECT count(*) AS copies FROM {table.name} GROUP BY """
    + ", ".join(
        sql.without_nan(c) if table.columns[c] == "double" else c for c in columns
    )
    + ")"
    for table, check_name, columns in DUPLICATE_CHECKS
)


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned foreign keys for every join the jobs rely on."""
    audits = {
        f"{child.name}.{child_key}": count_orphans(
            load_table(spark, data_dir, child),
            child_key,
            load_table(spark, data_dir, parent),
            parent_key,
        )
        for child, child_key, parent, parent_key in FOREIGN_KEYS
    }
    return union_with_label(audits, "child_column")


ORPHAN_KEY_AUDIT_SQL = sql.union_all(
    f"""SELECT '{child.name}.{child_key}' AS child_column,
               count(*) AS child_rows,
               count(*) - count(own) AS null_rows,
               count(own) FILTER (NOT known) AS orphan_rows,
               count(DISTINCT own) FILTER (NOT known) AS orphan_keys
        FROM (
            SELECT {child_key} AS own, {child_key} IN (SELECT {parent_key} FROM {parent.name}) AS known
            FROM {child.name}
        )""" for child, child_key, parent, parent_key in FOREIGN_KEYS
)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each numeric retail measure, with exact quartiles."""
    return _describe_retail(spark, data_dir, exact=True)


DESCRIBE_NUMERIC_SQL = sql.union_all(
    f"""SELECT '{table.name}' AS table_name, '{column}' AS column_name,
               count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
               quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
               quantile_cont(x, 0.75) AS p75, max(x) AS max_value
        FROM (SELECT ({sql.without_nan(column)})::DOUBLE AS x FROM {table.name})
        WHERE isfinite(x)"""
    for table in RETAIL_TABLES
    for column, data_type in table.columns.items()
    if data_type != "string" and column not in RETAIL_ID_COLUMNS
)


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each numeric retail measure in a single pass, with approximate quartiles."""
    return _describe_retail(spark, data_dir, exact=False)


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, distinct count and mode of each string column in ``audiobooks``."""
    return profiling.describe_categorical(load_table(spark, data_dir, AUDIOBOOKS))


DESCRIBE_CATEGORICAL_SQL = sql.union_all(f"""SELECT '{column}' AS column_name,
               coalesce(sum(uses), 0)::BIGINT AS n,
               count(*) AS n_unique,
               first(x ORDER BY uses DESC, x) AS top_value,
               max(uses) AS top_frequency
        FROM (SELECT {column} AS x, count(*) AS uses FROM audiobooks GROUP BY 1)
        WHERE x IS NOT NULL""" for column in _LISTING_TEXT_COLUMNS)


def profile_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five profiling reports for ``store_extras`` and return their row counts."""
    extras_path = table_path(data_dir, STORE_EXTRAS)
    return inspection.run_profile(spark, extras_path, scratch_path(spark, "profile"))


PROFILE_REPORTS_JOB_SQL = """
    SELECT * FROM (
        VALUES ('columns', 13::BIGINT), ('duplicates', 1), ('numbers', 12), ('categories', 1)
    ) fixed(report, row_count)
    UNION ALL
    SELECT 'histograms', 100 * count(DISTINCT name)
    FROM (UNPIVOT (SELECT COLUMNS(* EXCLUDE (store_type))::DOUBLE FROM store_extras) ON COLUMNS(*))
    WHERE isfinite(value)
"""
