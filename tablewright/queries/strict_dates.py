"""Strict loading of the four input tables that require parseable dates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.dates import ISO_DATE
from tablewright.operators.shaping import union_with_label
from tablewright.parallel import run_concurrently
from tablewright.plans.strict_dates import load_or_quarantine
from tablewright.queries.audiobooks import RELEASE_DATE
from tablewright.queries.sql_fragments import iso_date, union_all
from tablewright.scratch import scratch_path
from tablewright.sources.data_folder import table_path
from tablewright.sources.schemas import (
    AUDIOBOOKS,
    GROCERY_SALES,
    SUPPLEMENT_USAGE,
    USER_HEALTH,
)

DATED_INPUTS = [
    (USER_HEALTH, "log_date", ISO_DATE),
    (SUPPLEMENT_USAGE, "log_date", ISO_DATE),
    (GROCERY_SALES, "week_date", ISO_DATE),
    (AUDIOBOOKS, "releasedate", "dd-MM-yy"),
]


def strict_date_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which inputs fail date validation and what loads after quarantining invalid rows."""
    load_tasks = {
        table.name: partial(
            load_or_quarantine,
            spark,
            table_path(data_dir, table),
            scratch_path(spark, f"{table.name}.parquet"),
            *date_spec,
        )
        for table, *date_spec in DATED_INPUTS
    }
    return union_with_label(
        dict(zip(load_tasks, run_concurrently(spark, *load_tasks.values()))),
        "table_name",
    )


# Omits the sample invalid value, since any of the invalid dates may be reported.
LOADED_DATES_SQL = union_all(f"""
    SELECT '{table.name}' AS table_name, count(*) FILTER (is_bad) > 0 AS refused,
           count(*) FILTER (is_bad) AS bad_rows, count(*) - bad_rows AS loaded_rows,
           loaded_rows - count(parsed) AS missing_dates,
           min(parsed) AS first_date, max(parsed) AS last_date
    FROM (
        SELECT {iso_date(date_column) if date_format == ISO_DATE else RELEASE_DATE} AS parsed,
               parsed IS NULL AND {date_column} <> '' AS is_bad
        FROM {table.name}
    )
    """ for table, date_column, date_format in DATED_INPUTS)
