"""Helpers for referencing, casting and reshaping columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, inline, lit, struct
from pyspark.sql.types import DataType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, dashes and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this exact name, even if the name contains a dot."""
    return col(quoted(name))


def typed_null(data_type: str | DataType) -> Column:
    """Return a null literal of the given type."""
    return lit(None).cast(data_type)


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into one output row per mapping of names to columns or literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in r.items()]) for r in rows
    ]
    return inline(array(*structs))


def with_pushdown_barrier(expression: Column) -> Column:
    """Block predicate pushdown so an expensive expression is evaluated only once per row.

    Spark pushes filters below a projection by inlining the projected expression into each of
    them. It cannot push them below a generator.
    """
    return explode(array(expression))
