"""String cleaning and number extraction from free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    regexp_substr,
    replace,
    substr,
    substring,
    try_add,
    try_multiply,
    upper,
    when,
)

UNSIGNED_DECIMAL = r"[0-9]++(?:\.[0-9]++)?"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches the entire text, including any trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def replace_text(text: Column, old: str, new: str = "") -> Column:
    """Replace every occurrence of a literal; by default, remove it."""
    return replace(text, lit(old), lit(new))


def capitalize(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest, including subsequent words."""
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))


def first_number(text: Column) -> Column:
    """Extract the first unsigned decimal, such as 7.5 from ``7.5H``, or null if there is none."""
    return regexp_substr(text, lit(UNSIGNED_DECIMAL)).cast("double")


def parse_stars(text: Column) -> Column:
    """The score that starts a text like ``4.5 out of 5 stars1,204 ratings``; else null."""
    return regexp_substr(text, lit(rf"\A{UNSIGNED_DECIMAL}")).cast("double")


def parse_rating_count(text: Column) -> Column:
    """The number of ratings in a text like ``4.5 out of 5 stars1,204 ratings``; else null."""
    return _extract_digits_before(replace_text(text, ","), " rating").cast("double")


def parse_price(text: Column) -> Column:
    """Parse a price like ``1,156.00`` or ``Free`` as a double, returning null for anything else."""
    cleaned = replace_text(text, ",")
    return when(cleaned == "Free", 0.0).when(
        is_full_match(cleaned, UNSIGNED_DECIMAL), cleaned.try_cast("double")
    )


def parse_minutes(text: Column) -> Column:
    """The minutes in a text like ``2 hrs and 5 mins``. An absent part, or null, counts 0."""
    hours, minutes = (
        coalesce(_extract_digits_before(text, unit), lit("0")).try_cast("bigint")
        for unit in (" hr", " min")
    )
    return try_add(try_multiply(hours, lit(60)), minutes)


def _extract_digits_before(text: Column, suffix: str) -> Column:
    return regexp_substr(text, lit(f"(?<![0-9])[0-9]++(?={suffix})"))
