"""Date parsing and date part helpers, all independent of the session time zone.

The parsers return null for invalid input. Wrap one in ``values.require_parsed`` to fail instead.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    hour,
    lit,
    lower,
    overlay,
    regexp_replace,
    substring,
    timestamp_add,
    when,
)

from tablewright.functions.text import is_full_match

MONTH_ABBREVIATIONS = "jan feb mar apr may jun jul aug sep oct nov dec".split()
ISO_DATE = "yyyy-MM-dd"
CENTURY_PIVOT = 69

# The regex for each supported datetime pattern field.
FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "yy": "[0-9]{2}",
    "MMM": "[A-Za-z]{3}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
    "HH": "[01][0-9]|2[0-3]",
    "H": "[01]?[0-9]|2[0-3]",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
    "SSS": "[0-9]{3}",
    "SSSSSS": "[0-9]{6}",
}


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format, returning null for anything else.

    A plain cast would also accept ``2024-07``, ``2024-7-1`` and surrounding spaces.
    """
    is_iso_format = is_full_match(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return when(is_iso_format, text.try_cast("date"))


def parse_short_date(text: Column) -> Column:
    """Parse a valid date in strict ``dd-MM-yy`` format, returning null for anything else."""
    return parse_date(text, "dd-MM-yy")


def parse_date(text: Column, pattern: str) -> Column:
    """Parse a date using the same rules as ``parse_timestamp``."""
    if pattern == ISO_DATE:
        return parse_iso_date(text)
    return parse_timestamp(text, pattern).cast("date")


def parse_timestamp(text: Column, pattern: str) -> Column:
    """Parse the full, untrimmed text as a ``timestamp_ntz``, or return null if it is invalid.

    A pattern consists of ``FIELD_PATTERNS`` keys and literal text, with literal letters in single
    quotes. The year is required; other fields default to their minimum. Two-digit years at or above
    ``CENTURY_PIVOT`` map to the 1900s. Spark's built-in parser raises on some malformed input.
    """
    regex, groups, fields = "", {}, set()
    for match in re.finditer(r"'([^']*)'|([A-Za-z])\2*|.", pattern, re.DOTALL):
        field, letter = match[0], match[2]
        if not letter:
            regex += re.escape(match[1] or field[0])
        elif field in FIELD_PATTERNS and letter not in groups:
            groups[letter] = f"${len(groups) + 1}"
            fields.add(field)
            regex += f"({FIELD_PATTERNS[field]})"
        else:
            raise ValueError(
                f"Unknown or repeated field {field} in the pattern {pattern}"
            )
    if "y" not in groups:
        raise ValueError(f"The pattern {pattern} has no year")

    parts = {"M": 1, "d": 1, "H": 0, "m": 0, "s": 0, "S": 0} | groups
    iso = regexp_replace(
        text, rf"\A{regex}\z", "{y}-{M}-{d} {H}:{m}:{s}.{S}".format(**parts)
    )
    if "yy" in fields:
        iso = concat(when(iso >= str(CENTURY_PIVOT), "19").otherwise("20"), iso)
    if "MMM" in fields:
        month = array_position(lit(MONTH_ABBREVIATIONS), lower(substring(iso, 6, 3)))
        iso = overlay(iso, month.cast("string"), 6, 3)
    return when(is_full_match(text, regex), iso.try_cast("timestamp_ntz"))


def parse_first_matching_format(
    text: Column, patterns: Sequence[str]
) -> tuple[Column, Column]:
    """Return the first matching pattern and the parsed timestamp, or two nulls if none matches."""
    timestamps = {pattern: parse_timestamp(text, pattern) for pattern in patterns}
    matched_patterns = [
        when(ts.isNotNull(), pattern) for pattern, ts in timestamps.items()
    ]
    return coalesce(*matched_patterns), coalesce(*timestamps.values())


def date_from_parts(year: Column, month_name: Column, day: Column) -> Column:
    """Build a date from a year, English month abbreviation (any case) and day; null if invalid."""
    month = array_position(lit(MONTH_ABBREVIATIONS), lower(month_name))
    dash = lit("-")
    text = concat(
        year.cast("string"), dash, month.cast("string"), dash, day.cast("string")
    )
    return text.try_cast("date")


def year_month(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(date.cast("string"), 1, 7)


def start_of_hour(moment: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour.

    ``date_trunc`` converts through the session time zone, which would shift timestamps that fall
    in a daylight saving gap.
    """
    return timestamp_add(
        "HOUR", hour(moment), moment.cast("date").cast("timestamp_ntz")
    )
