"""DataFrame reshaping operators that do not require a shuffle."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import NumericType, StructType

from tablewright.functions.columns import column, typed_null, explode_rows


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def select_by_type(df: DataFrame, numeric: bool = True) -> DataFrame:
    """Select the numeric columns, or the non-numeric ones if ``numeric`` is false."""
    numeric_cols = numeric_columns(df)
    return df.select(
        *[column(name) for name in df.columns if (name in numeric_cols) == numeric]
    )


def split_table(
    df: DataFrame, key: str, columns_by_table: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    """Split a wide table into named narrow tables, each with ``key`` as its first column."""
    return {
        name: df.select(key, *columns) for name, columns in columns_by_table.items()
    }


def flatten_structs(df: DataFrame, separator: str = ".") -> DataFrame:
    """Recursively flatten structs into columns named by path. Arrays and maps are left intact."""

    def flatten(value: Column, dtype, path: str) -> Iterator[Column]:
        if not isinstance(dtype, StructType):
            yield value.alias(path)
            return
        for field in dtype:
            yield from flatten(
                value[field.name], field.dataType, path + separator + field.name
            )

    return df.select(
        *[c for f in df.schema for c in flatten(column(f.name), f.dataType, f.name)]
    )


def unpivot_columns(df: DataFrame, columns: Sequence[str], dtype: str) -> DataFrame:
    """Unpivot columns into ``column_name, value`` rows, casting to ``dtype`` and dropping nulls."""
    if not columns:
        return create_empty_df(
            df.sparkSession, StructType.fromDDL(f"column_name string, value {dtype}")
        )
    pairs = explode_rows(
        {"column_name": c, "value": column(c).cast(dtype)} for c in columns
    )
    return df.select(pairs).filter(col("value").isNotNull())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(
    tables: Mapping[str, DataFrame],
    label_col: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Transform each table and union the results, prepending the table name as ``label_col``."""
    return union_all(
        transform(df).select(lit(name).alias(label_col), "*")
        for name, df in tables.items()
    )


def create_literal_df(spark: SparkSession, *columns: Column) -> DataFrame:
    """Create a DataFrame from literal or generator expressions without using a Python worker."""
    return spark.range(1, numPartitions=1).select(*columns)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_literal_df(
        spark, *[typed_null(f.dataType).alias(f.name) for f in schema]
    ).limit(0)
