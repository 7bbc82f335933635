"""Strict parsers from strings to numbers and booleans. Invalid input yields null.

Spark's casts are too lenient for this: they accept ``12d``, ``NaN`` and ``yes``.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted boolean literals.
TRUE_VALUES = ("True", "1")
FALSE_VALUES = ("False", "0")

# ASCII digits with an optional sign, decimal point, exponent and surrounding spaces or tabs.
_NUMBER_PATTERN = r"^[ \t]*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?[ \t]*+\z"
_INTEGER_PATTERN = r"^-?\d{1,18}+(?:\.0*+)?\z"
_BIGINT_DIGITS = 19


def as_double(text: Column) -> Column:
    """Parse text as a finite double."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(_NUMBER_PATTERN) & (F.abs(number) <= sys.float_info.max), number
    )


def as_bigint(text: Column) -> Column:
    """Parse text as a bigint, accepting 3, 3.0 or 3e0, but not 2.5.

    The result is never converted through a double, so 64-bit ids keep full precision. A bigint has
    at most 19 significant digits, and the decimal represents any such number >= 1 exactly.
    """
    digits = F.btrim(F.regexp_replace(text, "[eE].*|[^0-9]", ""), F.lit("0"))
    in_range = F.abs(text.try_cast("double")).between(1, 10.0**_BIGINT_DIGITS)
    decimal_value = text.try_cast(f"decimal({2 * _BIGINT_DIGITS}, {_BIGINT_DIGITS})")
    is_integer = (
        (F.length(digits) <= _BIGINT_DIGITS) & in_range & (decimal_value % 1 == 0)
    )
    fallback = F.when(digits == "", 0).when(
        is_integer, decimal_value.try_cast("bigint")
    )
    int_part = F.substring_index(text, ".", 1).try_cast("bigint")
    return F.when(text.rlike(_INTEGER_PATTERN), int_part).when(
        text.rlike(_NUMBER_PATTERN), fallback
    )


def as_flag(text: Column) -> Column:
    """Parse text as a boolean."""
    return F.when(text.isin(*TRUE_VALUES), True).when(text.isin(*FALSE_VALUES), False)


TYPE_PARSERS = {"double": as_double, "bigint": as_bigint, "boolean": as_flag}
