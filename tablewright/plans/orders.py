"""Clean web shop orders and build sales reports from the cleaned table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tablewright.filesystem import join_path
from tablewright.functions.columns import explode_rows
from tablewright.functions.dates import ISO_DATE, parse_date, year_month
from tablewright.functions.numbers import total
from tablewright.operators.aggregates import sum_by
from tablewright.operators.cleaning import (
    drop_missing,
    fill_constant,
    fill_group_mean,
    nan_to_null,
)
from tablewright.operators.ordering import desc, sort_rows
from tablewright.operators.profiling import (
    find_duplicate_candidates,
    observe_columns,
    profile_with_duplicates,
    zero_duplicate_summary,
)
from tablewright.operators.shaping import union_with_label
from tablewright.parallel import run_concurrently
from tablewright.scratch import materialize
from tablewright.sources.exports import write_outputs
from tablewright.sources.files import save_parquet
from tablewright.sources.inputs import read_input
from tablewright.sources.schemas import SHOP_ORDERS

INPUT = SHOP_ORDERS.only(
    "order_id",
    "customer_id",
    "product",
    "category",
    "quantity",
    "unit_price",
    "order_date",
    "country",
)

# Sentinel for missing or unparseable order dates.
UNKNOWN_DATE = date(1900, 1, 1)

# The only columns whose values ``impute_missing_values`` changes.
IMPUTED_COLUMNS = ("unit_price", "order_date")


def impute_missing_values(
    raw_orders: DataFrame, date_formats: Sequence[str] = (ISO_DATE,)
) -> DataFrame:
    """Drop orders without a customer, impute missing prices with category means, and parse dates.

    The means are computed after dropping guest orders but before deduplication.
    """
    customer_orders = drop_missing(raw_orders.select(*INPUT.columns), ["customer_id"])
    imputed = fill_group_mean(customer_orders, "unit_price", ["category"])
    date_candidates = [
        parse_date(col("order_date"), pattern) for pattern in date_formats
    ]
    parsed = imputed.withColumn("order_date", coalesce(*date_candidates))
    return fill_constant(parsed, {"order_date": UNKNOWN_DATE})


def clean_orders(
    raw_orders: DataFrame, date_formats: Sequence[str] = (ISO_DATE,)
) -> DataFrame:
    """Impute missing values, drop exact duplicates and add ``total_sales``."""
    orders = impute_missing_values(raw_orders, date_formats).dropDuplicates()
    return orders.withColumn("total_sales", col("quantity") * col("unit_price"))


def sales_by_customer(orders: DataFrame) -> DataFrame:
    """Return total sales per customer, highest first."""
    # Materialize before sorting: a retried task may sum doubles in a different order, which could
    # send a customer to a different range partition than the original attempt did.
    totals = materialize(sum_by(orders, "customer_id", "total_sales"))
    return sort_rows(totals, [desc("total_sales")])


def quantity_by_product(orders: DataFrame) -> DataFrame:
    """Return units sold per product, highest first."""
    return sort_rows(sum_by(orders, "product", "quantity"), [desc("quantity")])


def sales_by_month(orders: DataFrame) -> DataFrame:
    """Return sales per calendar month, oldest first, excluding orders with an unknown date."""
    dated_orders = orders.filter(col("order_date") != UNKNOWN_DATE)
    orders_with_month = dated_orders.withColumn(
        "order_month", year_month(col("order_date"))
    )
    return sum_by(orders_with_month, "order_month", "total_sales").orderBy(
        "order_month"
    )


def find_conflicting_versions(orders: DataFrame) -> DataFrame:
    """Find order ids that remain duplicated after cleaning because they were resent with changes.

    The sales reports count every version. ``excess_sales`` is their sum minus the largest version.
    """
    return (
        orders.groupBy("order_id")
        .agg(
            count("*").alias("n_versions"),
            count_if(col("order_date") == UNKNOWN_DATE).alias("undated_versions"),
            F.min("quantity").alias("min_quantity"),
            F.max("quantity").alias("max_quantity"),
            (F.sum("total_sales") - F.max("total_sales")).alias("excess_sales"),
        )
        .filter(col("n_versions") > 1)
    )


def audit_cleaning_stages(raw_orders: DataFrame) -> DataFrame:
    """Count rows, nulls and duplicates after each of the four cleaning stages.

    Counting the occurrences of each distinct row covers two stages in one aggregation. Duplicates
    at any stage must match on the non-imputed columns, so only duplicate candidates on those
    columns are shuffled.
    """
    non_imputed_cols = [name for name in INPUT.columns if name not in IMPUTED_COLUMNS]
    is_candidate = find_duplicate_candidates(raw_orders, non_imputed_cols).may_repeat
    occurrences = col("count")
    null_count = sum(col(name).isNull().cast("int") for name in INPUT.columns)

    def audit(df: DataFrame, counts_by_stage: dict[str, Column]) -> DataFrame:
        stage_metrics = explode_rows(
            {
                "stage": stage,
                "row_count": total(row_count),
                "null_cells": total(row_count * col("nulls")),
                "null_prices": total(when(col("unit_price").isNull(), row_count)),
                "duplicate_rows": total(row_count - 1),
            }
            for stage, row_count in counts_by_stage.items()
        )
        candidate_counts = df.filter(is_candidate).groupBy(*INPUT.columns).count()
        unique_rows = df.filter(~is_candidate).select(
            *INPUT.columns, lit(1).alias("count")
        )
        return (
            candidate_counts.unionByName(unique_rows)
            .withColumn("nulls", null_count)
            .agg(stage_metrics)
        )

    count_with_customer = when(col("customer_id").isNotNull(), occurrences)
    pre_imputation = audit(
        nan_to_null(raw_orders),
        {"raw": occurrences, "with_customer": count_with_customer},
    )
    return pre_imputation.unionByName(
        audit(
            impute_missing_values(raw_orders),
            {"filled": occurrences, "deduplicated": lit(1)},
        )
    )


def run_etl(
    spark: SparkSession,
    orders_path: str,
    output_dir: str,
    date_formats: Sequence[str] = (ISO_DATE,),
) -> DataFrame:
    """Clean shop orders and write them with three sales reports and a data quality report.

    Order dates are parsed with the first matching pattern in ``date_formats``, e.g. ``dd/MM/yyyy``.
    """
    raw_orders = read_input(spark, orders_path, INPUT)

    def write_clean_orders() -> tuple[DataFrame, DataFrame]:
        cleaned, get_profile = observe_columns(clean_orders(raw_orders, date_formats))
        return (
            save_parquet(cleaned, join_path(output_dir, "clean_orders.parquet")),
            get_profile(),
        )

    (orders, clean_profile), (raw_profile, raw_duplicates) = run_concurrently(
        spark, write_clean_orders, lambda: profile_with_duplicates(raw_orders)
    )
    duplicate_summaries = {
        "before": raw_duplicates,
        "after": zero_duplicate_summary(clean_profile),
    }
    outputs = {
        "clean_orders.csv": orders,
        "top_customers.csv": sales_by_customer(orders),
        "top_products.csv": quantity_by_product(orders),
        "sales_by_month.csv": sales_by_month(orders),
        "quality/columns.csv": union_with_label(
            {"before": raw_profile, "after": clean_profile}, "stage"
        ),
        "quality/duplicates.csv": union_with_label(duplicate_summaries, "stage"),
    }
    write_outputs(spark, output_dir, outputs)
    return orders
