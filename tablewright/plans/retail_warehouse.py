"""Model weekly sales as a star schema: a fact table with store and week dimensions.

The store key is the store id and the week key is the date as a ``yyyyMMdd`` integer, so keys need
no lookup and are stable across loads.
"""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    day,
    lit,
    min_by,
    month,
    struct,
    when,
    xxhash64,
    year,
)

from tablewright.filesystem import join_path
from tablewright.functions.dates import parse_iso_date
from tablewright.functions.numbers import WIDE_INTEGER_TYPE
from tablewright.functions.values import null_safe_equals
from tablewright.operators.cleaning import nan_to_null
from tablewright.operators.joins import left_join_one_to_many
from tablewright.operators.profiling import DataQualityError
from tablewright.parallel import run_concurrently
from tablewright.scratch import materialize
from tablewright.sources.database import read_database_table
from tablewright.sources.files import save_parquet
from tablewright.sources.inputs import conform_to_schema, read_input
from tablewright.sources.schemas import GROCERY_SALES, STORE_EXTRAS

STORE_ATTRIBUTES = ["store_type", "store_size"]
EXTRAS_INPUT = STORE_EXTRAS.only("row_index", "dept", "is_holiday", *STORE_ATTRIBUTES)

# Key of the week dimension's unknown member, used for missing or unparseable dates.
UNKNOWN_WEEK_KEY = 0


class Warehouse(NamedTuple):
    """The fact and dimension tables. Field names are also the output file names."""

    facts: DataFrame
    stores: DataFrame
    weeks: DataFrame

    def joined(self) -> DataFrame:
        """Join the fact table to the store and week dimensions."""
        df = self.facts.join(self.stores, "store_key").join(self.weeks, "week_key")
        return df.select(
            *self.facts.columns, *self.stores.columns[1:], *self.weeks.columns[1:]
        )


def build_warehouse(sales: DataFrame, extras: DataFrame) -> Warehouse:
    """Build the star schema with one fact per sales row, regardless of how many extras match.

    When extras conflict, a fact uses the lowest department, a store uses its most frequent type
    and size, and a week is a holiday if any row flags it as one.
    """
    week_date = parse_iso_date(col("week_date"))
    date_key = year(week_date) * 10_000 + month(week_date) * 100 + day(week_date)
    week_key = coalesce(date_key, lit(UNKNOWN_WEEK_KEY)).cast("bigint")
    dimension_keys = {"store_key": col("store_id"), "week_key": week_key}
    keyed_sales = sales.withColumns({**dimension_keys, "week_date": week_date})

    departments = extras.groupBy("row_index").agg(F.min("dept").alias("dept"))
    facts = nan_to_null(keyed_sales.join(departments, "row_index", "left")).select(
        "row_index", "store_key", "week_key", "dept", "weekly_sales"
    )
    # Both dimensions are derived from this aggregate, which has a few rows per store and week.
    attribute_counts = materialize(
        left_join_one_to_many(keyed_sales, extras, ["row_index"])
        .groupBy("store_key", "week_key", "week_date", "is_holiday", *STORE_ATTRIBUTES)
        .count()
    )
    is_holiday = when(
        col("week_date").isNotNull(), null_safe_equals(col("is_holiday"), 1)
    )
    weeks = attribute_counts.groupBy(
        "week_key", "week_date", month("week_date").alias("month")
    ).agg(bool_or(is_holiday).alias("is_holiday"))
    store_types, store_sizes = (
        _mode_by_store(attribute_counts, attribute) for attribute in STORE_ATTRIBUTES
    )
    store_id = col("store_key").alias("store_id")
    stores = store_types.join(store_sizes, "store_key").select(
        "store_key", store_id, *STORE_ATTRIBUTES
    )
    return Warehouse(facts, stores, weeks)


def check_warehouse(warehouse: Warehouse, sales: DataFrame) -> None:
    """Validate that each sales row has one fact that joins to exactly one store and one week."""

    def compute_fingerprint(df: DataFrame) -> tuple:
        return df.agg(
            count("*"), F.sum(xxhash64("row_index").cast(WIDE_INTEGER_TYPE))
        ).first()

    tables = sales, warehouse.facts, warehouse.joined()
    expected, *actuals = run_concurrently(
        sales.sparkSession, *[partial(compute_fingerprint, t) for t in tables]
    )
    for name, actual in zip(["facts", "facts with a store and a week"], actuals):
        if actual != expected:
            raise DataQualityError(
                f"The {actual[0]} {name} are not the {expected[0]} sales rows"
            )


def run_load(
    spark: SparkSession,
    sales_table: str,
    extras_path: str,
    output_dir: str,
    database: str | None = None,
    split_column: str | None = None,
    *,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load weekly sales from a database table into the warehouse's fact and dimension tables."""
    extras = read_input(spark, extras_path, EXTRAS_INPUT)
    raw_sales = read_database_table(
        spark, database, sales_table, split_column, properties=properties
    )
    # Read the database once so that all three tables are built from the same snapshot.
    sales = materialize(conform_to_schema(raw_sales, GROCERY_SALES))
    write_tasks = [
        partial(save_parquet, table, join_path(output_dir, f"{name}.parquet"))
        for name, table in build_warehouse(sales, extras)._asdict().items()
    ]
    warehouse = Warehouse(*run_concurrently(spark, *write_tasks))
    check_warehouse(warehouse, sales)
    return warehouse.joined()


def _mode_by_store(attribute_counts: DataFrame, attribute: str) -> DataFrame:
    """Return each store's most frequent non-null ``attribute``, breaking ties by lowest value."""
    value_counts = attribute_counts.groupBy("store_key", attribute).agg(
        F.sum("count").alias("uses")
    )
    sort_key = struct(col(attribute).isNull(), -col("uses"), attribute)
    return value_counts.groupBy("store_key").agg(
        min_by(attribute, sort_key).alias(attribute)
    )
