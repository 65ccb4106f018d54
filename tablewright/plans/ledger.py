"""Build a monthly ledger of charges and refunds per customer, exact to the cent."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, isnan, trunc, when

from tablewright.filesystem import join_path
from tablewright.functions.dates import parse_iso_date
from tablewright.functions.numbers import total
from tablewright.operators.cleaning import screen
from tablewright.operators.profiling import DataQualityError
from tablewright.parallel import run_concurrently
from tablewright.sources.exports import write_outputs
from tablewright.sources.files import save_parquet
from tablewright.sources.inputs import read_input
from tablewright.sources.schemas import SHOP_ORDERS

INPUT = SHOP_ORDERS.only(
    "order_id", "customer_id", "order_date", "quantity", "unit_price"
)

PRICE_LIMIT = 10**12
MONEY_TYPE = "decimal(38,2)"


def rejection_reason() -> Column:
    """Return the reason an order fails validation, or null if it is valid."""
    price = col("unit_price")
    return (
        when(col("quantity").isNull(), "no_quantity")
        .when(price.isNull() | isnan(price), "no_price")
        .when(F.abs(price) >= PRICE_LIMIT, "price_out_of_range")
    )


def amount() -> Column:
    """Multiply the quantity by the unit price, rounding the price to whole cents first.

    The decimal cast uses a double's string representation, so 1.005 rounds half up to 1.01.
    """
    return col("quantity") * col("unit_price").try_cast("decimal(15,2)")


def build_monthly_ledger(orders: DataFrame) -> DataFrame:
    """Aggregate valid orders into charges, refunds and running sales per customer and month.

    Orders are not deduplicated. Guest orders (null ``customer_id``) are grouped as one account.
    Orders without a valid date are grouped under a null month, sorted last within each account.
    """
    month = trunc(parse_iso_date(col("order_date")), "month").alias("sales_month")
    order_amount = col("amount")
    monthly_totals = (
        orders.withColumn("amount", amount())
        .groupBy("customer_id", month)
        .agg(
            count("*").alias("n_orders"),
            total(when(order_amount > 0, order_amount))
            .cast(MONEY_TYPE)
            .alias("charged"),
            total(when(order_amount < 0, order_amount))
            .cast(MONEY_TYPE)
            .alias("refunded"),
        )
        .withColumn("net_sales", col("charged") + col("refunded"))
    )
    # One row per customer and month keeps window partitions small, even for high-volume customers.
    window = Window.partitionBy("customer_id").orderBy(asc_nulls_last("sales_month"))
    return monthly_totals.withColumn("running_sales", F.sum("net_sales").over(window))


def run_ledger(
    spark: SparkSession, orders_path: str, output_dir: str, price_type: str = "double"
) -> DataFrame:
    """Write the monthly customer ledger and reconcile its total with the accepted orders.

    Set ``price_type`` to a decimal such as ``decimal(18,4)`` to avoid floating-point prices.
    """
    orders = read_input(spark, orders_path, INPUT.with_columns(unit_price=price_type))
    accepted, rejected = screen(orders, rejection_reason())
    ledger = save_parquet(
        build_monthly_ledger(accepted), join_path(output_dir, "ledger.parquet")
    )
    outputs = {"ledger.csv": ledger, "rejected/orders.parquet": rejected}
    orders_total, ledger_total, _ = run_concurrently(
        spark,
        accepted.agg(total(amount())).first,
        ledger.agg(total("net_sales")).first,
        lambda: write_outputs(spark, output_dir, outputs),
    )
    if ledger_total[0] != orders_total[0]:
        raise DataQualityError(
            f"The ledger totals {ledger_total[0]}, but its orders {orders_total[0]}"
        )
    return ledger
