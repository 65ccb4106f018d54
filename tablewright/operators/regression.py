"""Fixed-effects regression: ordinary least squares with one intercept per group."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, covar_pop

from tablewright.operators.joins import join_on
from tablewright.scratch import materialize

# Features that are linearly dependent to within this fraction of their variance count as collinear.
COLLINEARITY_TOLERANCE = 1e-12


def with_fitted_values(
    df: DataFrame,
    target_col: str,
    feature_cols: Sequence[str],
    group_col: str,
    output_col: str,
) -> DataFrame:
    """Add ordinary least squares fitted values for ``target_col``, sharing slopes across groups.

    Demeaning within each group eliminates the intercepts, so one aggregation yields the normal
    equations, whose size depends on the number of features and not on the number of groups.
    The target and features must not be null.
    """
    variables = [*feature_cols, target_col]
    pairs = list(combinations_with_replacement(range(len(variables)), 2))
    moments = [count("*") * covar_pop(variables[i], variables[j]) for i, j in pairs]
    group_stats = materialize(
        df.groupBy(group_col).agg(
            array(*map(avg, variables)).alias("_means"),
            array(*moments).alias("_moments"),
        )
    )
    pooled = group_stats.agg(
        *[F.sum(col("_moments")[k]) for k in range(len(pairs))]
    ).first()

    scatter = np.zeros((len(variables), len(variables)))
    for (i, j), moment in zip(pairs, pooled):
        scatter[i, j] = scatter[j, i] = moment or 0.0
    slopes = _solve_normal_equations(scatter[:-1, :-1], scatter[:-1, -1])

    means = col("_means")
    fitted = means[len(feature_cols)]
    for index, slope in enumerate(slopes):
        fitted += float(slope) * (col(feature_cols[index]) - means[index])
    joined_df = join_on(
        df, group_stats.select(group_col, "_means"), [group_col], null_safe=True
    )
    return joined_df.withColumn(output_col, fitted).drop("_means")


def _solve_normal_equations(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Solve the normal equations with unit-scaled features. Constant features get a slope of 0."""
    scale = np.sqrt(np.diag(gram))
    scale[scale == 0] = 1.0
    scaled_gram = gram / np.outer(scale, scale)
    return (
        np.linalg.lstsq(scaled_gram, moments / scale, rcond=COLLINEARITY_TOLERANCE)[0]
        / scale
    )
