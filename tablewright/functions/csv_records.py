"""Strict validation and parsing of individual CSV records in a string column.

``from_csv`` silently repairs stray quotes and pads short records, which hides the malformed
records that need to be quarantined.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    split,
    when,
)

from tablewright.functions.text import UNSIGNED_DECIMAL, is_full_match, replace_text

# Missing-value markers allowed in the incoming feeds.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_NUMBER_OR_MISSING = "(?:" + "|".join([f"-?{UNSIGNED_DECIMAL}", *MISSING_TOKENS]) + ")"
_NUMERIC_FIELD = f'(?:{_NUMBER_OR_MISSING}|"{_NUMBER_OR_MISSING}")'


def is_csv_record(
    record: Column, field_count: int, numeric_indices: Collection[int] = ()
) -> Column:
    """Check that the record has exactly ``field_count`` fields and no stray or unclosed quotes.

    Fields at the zero-based ``numeric_indices`` must also be plain decimals or missing.
    """
    patterns = [
        _NUMERIC_FIELD if i in numeric_indices else _FIELD for i in range(field_count)
    ]
    return is_full_match(record, ",".join(patterns))


def split_csv_record(record: Column) -> Column:
    """Split a well-formed record into fields, preserving their quotes."""
    regex_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"))
    return when(record.contains('"'), regex_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape its doubled quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace_text(inner, '""', '"')).otherwise(field)


def join_csv_record(values: Sequence[Column]) -> Column:
    """Join strings into a CSV record with every field quoted. Nulls become empty fields."""
    escaped = [coalesce(replace_text(value, '"', '""'), lit("")) for value in values]
    return concat(lit('"'), concat_ws('","', *escaped), lit('"'))


def is_plain_decimal(value: Column) -> Column:
    """Check for digits with an optional minus and fraction, but no exponent, plus or spaces."""
    return is_full_match(value, f"-?{UNSIGNED_DECIMAL}")


def is_plain_integer(value: Column) -> Column:
    """Check for an optional minus and at most 18 digits, so the value always fits a bigint."""
    return is_full_match(value, "-?[0-9]{1,18}")
