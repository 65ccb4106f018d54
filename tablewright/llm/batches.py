"""Helpers for running Python functions on executors over size-limited Arrow batches of text."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tablewright.executors import ship_library
from tablewright.functions.columns import column
from tablewright.llm.arrays import chunk_by_weight
from tablewright.llm.worker_memory import activate_stage_cache

# Working memory is a small multiple of this size or of the longest text, whichever is larger.
SLICE_BYTES = 4 << 20

Batches = Iterable[pa.RecordBatch]


def text_or_empty(name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def map_text_batches(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    texts: Column,
) -> Column:
    """Apply ``function`` to slices of ``texts`` as an Arrow UDF, returning one value per text."""
    ship_library(spark)

    def map_slices(batch: pa.Array) -> pa.Array:
        activate_stage_cache()
        return pa.concat_arrays(
            [function(batch[chunk]) for chunk in _slice_by_bytes(batch)]
        )

    return arrow_udf(map_slices, return_type)(texts)


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``function`` to the Arrow batches of each partition."""
    ship_library(df.sparkSession)

    def map_partition(batches: Batches) -> Batches:
        activate_stage_cache()
        return function(batches)

    return df.mapInArrow(map_partition, schema)


def split_text_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column. Individual texts are never split."""
    for batch in batches:
        for chunk in _slice_by_bytes(batch["text"]):
            yield batch[chunk]


def _slice_by_bytes(texts: pa.Array) -> Iterator[slice]:
    return chunk_by_weight(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
