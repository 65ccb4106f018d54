"""Summary statistics and histograms of numeric columns, ignoring null, NaN and infinite values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    percentile_approx,
    sequence,
    stddev_samp,
    struct,
    try_element_at,
    when,
)

from tablewright.functions.values import finite_or_null
from tablewright.operators.profiling import pad_column_profile
from tablewright.operators.shaping import unpivot_columns, numeric_columns
from tablewright.operators.windows import RunningSum, with_window_columns
from tablewright.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# An approximate quantile has a relative rank error of at most 1 / SKETCH_ACCURACY. A bracket with
# five times that margin on each side therefore contains the true quantile and both adjacent values.
SKETCH_ACCURACY = 1_000
BRACKET_MARGIN = 5 / SKETCH_ACCURACY


def describe_numeric(
    df: DataFrame, columns: Sequence[str] | None = None, exact: bool = True
) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and quartiles of each column.

    Defaults to all numeric columns. Exact quartiles use linear interpolation and need a second pass
    over the table. Otherwise they are approximated in the first pass, within a rank error of 0.1%.
    """
    columns = columns or numeric_columns(df)
    values = _unpivot_finite_values(df, columns)
    probabilities = list(QUARTILES.values())
    if exact:
        probabilities = [
            p + sign * BRACKET_MARGIN for p in probabilities for sign in (-1, 1)
        ]
    summary = values.groupBy("column_name").agg(
        count("*").alias("n"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("std"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        percentile_approx("value", probabilities, SKETCH_ACCURACY).alias("sketched"),
    )
    if exact:
        summary = materialize(summary)
        summary = summary.join(_exact_quartiles(values, summary), "column_name")
    else:
        summary = summary.withColumns(
            {q: col("sketched")[i] for i, q in enumerate(QUARTILES)}
        )
    return (
        pad_column_profile(summary, columns)
        .fillna(0, ["n"])
        .select("column_name", "n", "mean", "std", "min_value", *QUARTILES, "max_value")
    )


def histogram(
    df: DataFrame, columns: Sequence[str] | None = None, bins: int = 100
) -> DataFrame:
    """Count values in equal-width bins over each column's range, including empty bins.

    The last bin includes the maximum. A constant column's range is padded by 0.5 on each side.
    """
    values = _unpivot_finite_values(df, columns or numeric_columns(df))
    padding = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges = values.groupBy("column_name").agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
    )
    low = col("low")
    range_width = col("high") - col("low")
    bin_index = col("bin")
    assigned_bin = least(
        floor(bins * (col("value") - low) / range_width), lit(bins - 1)
    )
    # Sizes are bounded: the broadcast has one row per column, each map at most ``bins`` entries.
    return (
        values.join(broadcast(ranges), "column_name")
        .groupBy("column_name", "low", "high", assigned_bin.alias("bin"))
        .count()
        .groupBy("column_name", "low", "high")
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("counts"))
        .withColumn("bin", explode(sequence(lit(0).cast("bigint"), lit(bins - 1))))
        .select(
            "column_name",
            "bin",
            (low + bin_index * range_width / bins).alias("bin_low"),
            (low + (bin_index + 1) * range_width / bins).alias("bin_high"),
            coalesce(try_element_at("counts", bin_index), lit(0)).alias("frequency"),
        )
    )


def _unpivot_finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return unpivot_columns(df, columns, "double").filter(
        finite_or_null(col("value")).isNotNull()
    )


def _exact_quartiles(values: DataFrame, summary: DataFrame) -> DataFrame:
    """Compute exact quartiles, shuffling and sorting only the values near them.

    Values outside the approximate quantile brackets are clamped to a bracket bound. This preserves
    the ordering and leaves values inside a bracket unchanged, so the quartiles stay the same, while
    partial aggregation reduces the clamped values to a few counts before the shuffle.
    """
    column_stats = broadcast(summary.select("column_name", "n", "sketched"))
    value, bounds = col("value"), col("sketched")
    clamped = when(col("n") < SKETCH_ACCURACY, value)
    for index in range(0, 2 * len(QUARTILES), 2):
        clamped = clamped.when(
            value <= bounds[index + 1], greatest(value, bounds[index])
        )
    clamped = clamped.otherwise(array_max(bounds)).alias("value")

    counts = (
        values.join(column_stats, "column_name")
        .groupBy("column_name", "n", clamped)
        .count()
    )
    cumulative_counts = with_window_columns(
        materialize(counts), ["column_name"], ["value"], through=RunningSum("count")
    )

    def interpolate_quantile(probability: float) -> Column:
        position = probability * (col("n") - 1)
        lower = F.min(when(col("through") > floor(position), value))
        upper = F.min(when(col("through") > ceil(position), value))
        return lower + (upper - lower) * (position - floor(position))

    quartiles = [interpolate_quantile(p).alias(name) for name, p in QUARTILES.items()]
    return cumulative_counts.groupBy("column_name", "n").agg(*quartiles).drop("n")
