"""Backfill incremental jobs by replaying a stored table, unchanged, in batches."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, when

from tablewright.scratch import scratch_path
from tablewright.sources.data_folder import load_table, table_path
from tablewright.sources.schemas import TableSchema
from tablewright.streaming.batches import read_stream

DEFAULT_NUM_BATCHES = 3


def replay_as_stream(
    spark: SparkSession,
    data_dir: str,
    schema: TableSchema,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream all rows of a table in ``data_dir`` in approximately ``num_batches`` micro-batches.

    Batches consist of whole files, so a table with too few files is first copied into smaller ones.
    """
    df = load_table(spark, data_dir, schema)
    if len(df.inputFiles()) < num_batches:
        data_dir = scratch_path(spark, "landing")
        writer = df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        )
        writer.parquet(table_path(data_dir, schema))
        df = load_table(spark, data_dir, schema)
    files_per_batch = math.ceil(len(df.inputFiles()) / num_batches)
    return read_stream(spark, table_path(data_dir, schema), schema, files_per_batch)


def split_into_batches(
    df: DataFrame, by: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split all rows into similarly sized batches covering ascending ranges of column ``by``."""
    probabilities = [i / num_batches for i in range(1, num_batches)]
    quantiles = percentile_approx(by, probabilities, 100).cast("array<string>")
    data_type = df.schema[by].dataType
    batch_index = lit(0)
    for boundary in df.agg(quantiles).first()[0] or []:
        batch_index += when(col(by) > lit(boundary).cast(data_type), 1).otherwise(0)
    return [df.filter(batch_index == i) for i in range(num_batches)]
