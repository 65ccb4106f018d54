"""Join supplement intakes to same-day health readings, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, trunc

from tablewright.filesystem import join_path
from tablewright.parallel import run_concurrently
from tablewright.plans.health import USER_DAY_KEY, filter_valid_dates, dosage_grams
from tablewright.sources.stored_tables import AppendTable
from tablewright.streaming.batches import load_batches


def match_intakes(
    health: DataFrame, usage: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Join readings to intakes on user and day, and append the matches to the ``pairs`` table.

    A matching row can arrive arbitrarily late, so all rows are retained in the ``arrivals`` table,
    partitioned by month. Each batch appends exactly the pairs in which at least one side is new.
    """
    spark = health.sparkSession
    arrivals_table = AppendTable(spark, join_path(output_dir, "arrivals"), "month")
    pairs_table = AppendTable(spark, join_path(output_dir, "pairs"), "month")
    reading = struct("average_heart_rate", "average_glucose", "activity_level").alias(
        "reading"
    )
    intake = struct("supplement_name", dosage_grams(), "is_placebo").alias("intake")
    events_df = (
        filter_valid_dates(health)
        .select(*USER_DAY_KEY, reading)
        .unionByName(
            filter_valid_dates(usage).select(*USER_DAY_KEY, intake),
            allowMissingColumns=True,
        )
        .withColumn("month", trunc("date", "month"))
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        existing_df = arrivals_table.possible_matches(batch_df, USER_DAY_KEY, load_id)
        matched_df = _join_readings_to_intakes(
            batch_df, existing_df.unionByName(batch_df)
        ).unionByName(_join_readings_to_intakes(existing_df, batch_df))
        run_concurrently(
            spark,
            lambda: arrivals_table.append(batch_df, load_id),
            lambda: pairs_table.append(matched_df, load_id),
        )

    load_batches(events_df, write_batch, join_path(output_dir, "progress"), interval)
    return pairs_table.read(
        _join_readings_to_intakes(events_df, events_df).schema
    ).drop("month", "load")


def _join_readings_to_intakes(
    readings_source: DataFrame, intakes_source: DataFrame
) -> DataFrame:
    readings_df = readings_source.filter(col("reading").isNotNull()).drop("intake")
    intakes_df = intakes_source.filter(col("intake").isNotNull()).select(
        *USER_DAY_KEY, "intake"
    )
    return readings_df.join(intakes_df, USER_DAY_KEY).select(
        *USER_DAY_KEY, "intake.*", "reading.*", "month"
    )
