"""Stream files from a landing directory and load each micro-batch exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablewright.filesystem import get_extension
from tablewright.scratch import scratch_scope
from tablewright.sources.files import CSV_DIALECT, is_multiline
from tablewright.sources.inputs import conform_to_schema
from tablewright.sources.schemas import TableSchema


def read_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: TableSchema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing directory, oldest first.

    If the directory name ends in ``.csv``, files are read as CSV instead. They must have a header
    row and the declared columns in schema order.
    """
    # By default Spark ignores a file that is a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if get_extension(landing_dir) != "csv":
        return reader.schema(schema.ddl).parquet(str(landing_dir))
    multiline = is_multiline(spark, schema.multiline)
    reader = reader.options(**CSV_DIALECT, multiLine=multiline, mode="FAILFAST")
    return conform_to_schema(
        reader.schema(schema.as_text().ddl).csv(str(landing_dir)), schema
    )


def load_batches(
    stream: DataFrame,
    load_batch: Callable[[DataFrame, str], None],
    checkpoint_dir: str,
    interval: str | None = None,
) -> None:
    """Call ``load_batch(batch_df, load_id)`` per micro-batch, resuming from ``checkpoint_dir``.

    Without a trigger ``interval`` such as ``"5 minutes"``, this returns once all available data is
    loaded. An interrupted batch is retried with the same rows and the same load id.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(batch_df.sparkSession):
            load_batch(batch_df, f"{query_id}-{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    query = writer.option("checkpointLocation", str(checkpoint_dir)).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
