"""Range-partition large ordered groups into slices of consecutive rows that each fit one task.

Range bounds come from a bounded sample, and a row's slice ID is the number of bounds less than or
equal to its sort key. Sampling only affects load balance: any bounds give the same results.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    concat,
    from_json,
    get,
    isnan,
    lit,
    monotonically_increasing_id,
    struct,
    timestamp_diff,
    to_json,
    translate,
    unix_date,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tablewright.functions.columns import column
from tablewright.operators.ordering import Order, to_sort_keys
from tablewright.scratch import materialize

MIN_SLICE_ROWS_CONF = "spark.tablewright.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 32

SLICE_COLUMN = "_slice"
SORT_KEY_COLUMN = "_place"


class SlicedGroups(NamedTuple):
    """Rows with a ``SLICE_COLUMN`` that is non-decreasing in sort order within each group.

    For groups where ``is_cut`` is true, sorting by ``SORT_KEY_COLUMN`` ascending gives the row
    order. Every other group is contained in a single slice.
    """

    rows: DataFrame
    slice_count: int
    is_cut: Column


def get_min_slice_rows(df: DataFrame) -> int:
    """Return the row count below which a group is not worth splitting."""
    return int(
        df.sparkSession.conf.get(MIN_SLICE_ROWS_CONF, str(DEFAULT_MIN_SLICE_ROWS))
    )


def slice_skewed_groups(
    df: DataFrame, keys: Sequence[str], order: Order, global_order: bool = False
) -> SlicedGroups | None:
    """Slice the groups that are too large for one task, or return ``None`` if there are none.

    With ``global_order``, slice the whole table instead, with groups ordered by their keys.
    """
    group_hash = xxhash64(lit(0), *map(column, keys))
    sort_key = _build_sort_key(df.schema, [*keys, *order])
    bounds = _sample_range_bounds(
        df.select(group_hash.alias("group"), sort_key.alias("place")), global_order
    )
    if not bounds:
        return None

    if len({bound.point for bound in bounds}) < len(bounds):
        # More rows share a sort key than fit in a slice, so a unique ID is needed as a tiebreaker.
        # Materialize it so that every scan and task retry sees the same IDs.
        with_ids = materialize(df.withColumn("_copy", monotonically_increasing_id()))
        return slice_skewed_groups(with_ids, keys, [*order, "_copy"], global_order)

    is_cut = group_hash.isin(sorted({bound.group for bound in bounds}))
    keyed_df = df.withColumn(
        SORT_KEY_COLUMN, sort_key if global_order else when(is_cut, sort_key)
    )
    return SlicedGroups(
        _with_slice_id(keyed_df, [bound.point for bound in bounds]),
        len(bounds) + 1,
        is_cut,
    )


def _sample_range_bounds(keys_df: DataFrame, global_order: bool) -> list[Row]:
    """Return ascending range bounds as JSON, capped in number by parallelism, not data size."""
    row_count = keys_df.count()
    num_partitions = int(keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_slice = max(
        get_min_slice_rows(keys_df), row_count / (num_partitions * SLICES_PER_PARTITION)
    )
    if row_count <= rows_per_slice:
        return []
    step = min(SAMPLES_PER_SLICE, math.ceil(rows_per_slice))
    window = Window.partitionBy(*[] if global_order else ["group"])
    row_number = F.row_number().over(window.orderBy("place"))
    return (
        keys_df.sample(fraction=min(1.0, step / rows_per_slice), seed=0)
        .repartition(1)
        .withColumn("number", row_number)
        .filter(col("number") % step == 0)
        .sortWithinPartitions("place")
        .select("group", to_json("place").alias("point"))
        .collect()
    )


def _with_slice_id(keyed_df: DataFrame, bounds: Sequence[str]) -> DataFrame:
    """Add each row's slice ID: the number of sorted bounds less than or equal to its sort key.

    The binary search resolves one bit of the ID per projection, which keeps it within whole-stage
    codegen. Each projection embeds only the bounds that can be pivots at that step.
    """
    bounds_type = ArrayType(keyed_df.schema[SORT_KEY_COLUMN].dataType)
    sliced_df = keyed_df.withColumn(SLICE_COLUMN, lit(0))
    for bit in reversed(range(len(bounds).bit_length())):
        stride = 1 << bit
        pivots = from_json(
            lit(f"[{','.join(bounds[stride - 1 :: 2 * stride])}]"), bounds_type
        )
        in_upper_half = get(pivots, SLICE_COLUMN) <= col(SORT_KEY_COLUMN)
        sliced_df = sliced_df.withColumn(
            SLICE_COLUMN, 2 * col(SLICE_COLUMN) + when(in_upper_half, 1).otherwise(0)
        )
    return sliced_df


def _build_sort_key(schema: StructType, order: Order) -> Column:
    """Build a struct whose ascending order matches ``order``, with mixed directions, nulls last."""
    fields = []
    for name, descending in to_sort_keys(order):
        value = column(name)
        fields.append(value.isNull())
        fields.append(
            _invert_sort_order(value, schema[name].dataType) if descending else value
        )
    return struct(*[field.alias(f"k{index}") for index, field in enumerate(fields)])


def _invert_sort_order(value: Column, data_type: DataType) -> Column:
    """Return an expression that sorts in the reverse order of ``value``."""
    match data_type:
        case IntegralType():
            return bitwise_not(value)
        case FractionalType():
            # Spark treats NaN as the largest number, so map it to null, which sorts first.
            return when(~isnan(value), -value)
        case BooleanType():
            return ~value
        case DateType():
            return bitwise_not(unix_date(value))
        case TimestampType():
            return bitwise_not(unix_micros(value))
        case TimestampNTZType():
            return timestamp_diff(
                "MICROSECOND", value, lit("1970-01-01").cast(data_type)
            )
        case StringType():
            # The "G" terminator sorts after every hex digit, so a prefix sorts after longer strings.
            inverted_hex = translate(
                F.hex(value), "0123456789ABCDEF", "FEDCBA9876543210"
            )
            return concat(inverted_hex, lit("G"))
    raise TypeError(f"Cannot slice by a descending {data_type.simpleString()} column")
