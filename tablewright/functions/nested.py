"""Strict JSON parsing, and nested value accessors that return null instead of failing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_values,
    when,
    xxhash64,
)

# Spark accepts 'single quotes' and a bare NaN by default, but neither is valid JSON.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_as(text: Column, schema: str) -> Column:
    """Parse JSON with an explicit schema. A type mismatch nulls only the affected field."""
    return from_json(text, schema, STRICT_JSON_OPTIONS)


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON value. Never returns null.

    Spark stops after the first value and ignores trailing content. To detect it, the text is parsed
    as the first element of an array, followed by a sentinel (a hash of the text). The sentinel is
    at index 1 only if there is no trailing content. Both are read as strings, since a struct or a
    map would let Spark skip over errors in their members.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',"'), sentinel, lit('"]'))
    return get(parse_json_as(wrapped, "array<string>"), 1).eqNullSafe(sentinel)


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON object. Never returns null."""
    return when(text.rlike(r"\A\s*\{"), is_json(text)).otherwise(False)


def array_first(values: Column) -> Column:
    """Return the first element, or null if the array is null or empty."""
    return get(values, 0)


def extract_json_name(value: Column) -> Column:
    """Extract the ``name`` field of a JSON object, returning null for any other value."""
    return when(value.startswith("{"), parse_json_as(value, "name string")["name"])


def map_first_value(map_col: Column) -> Column:
    """Return a string map's first value, or its ``name`` if it is a JSON object with that field.

    Maps parsed from JSON preserve the document's key order.
    """
    first_value = array_first(map_values(map_col))
    return coalesce(extract_json_name(first_value), first_value)
