"""Rounding and sums with explicit handling of ties and empty groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, nullifzero, rint, when

WIDE_INTEGER_TYPE = "decimal(30,0)"
WIDE_AMOUNT_TYPE = "decimal(34,4)"


def rounded_ratio(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """Divide an amount by a count, rounding half away from zero. Returns null if the count is 0.

    The division is exact for amounts with up to four decimal places. A double cannot represent a
    mean like 1.005, and rounding its approximation could change a row's rank.
    """
    scale = 10**digits
    numerator = numerator.cast(WIDE_AMOUNT_TYPE)
    bias = when(numerator < 0, -denominator).otherwise(denominator)
    scaled = call_function(
        "div", numerator * (2 * scale) + bias, nullifzero(denominator * 2)
    )
    return scaled / float(scale)


def round_half_even(number: Column, digits: int = 2) -> Column:
    """Round a double half to even (banker's rounding). Never returns ``-0.0``."""
    scale = float(10**digits)
    return rint(number * scale) / scale + 0.0


def round_half_away(number: Column, digits: int = 2) -> Column:
    """Round a double half away from zero. Never returns ``-0.0``."""
    scale = float(10**digits)
    return F.round(number * scale) / scale + 0.0


def total(values: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 instead of null if there are none."""
    return coalesce(F.sum(values), lit(0))
