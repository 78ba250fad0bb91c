"""Numeric parsing and arithmetic helpers that return null for undefined results.

Spark orders NaN above every number, so a NaN would pass any minimum threshold. These functions
never return NaN.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, nanvl, substring, try_divide, when

# A signed ASCII decimal with an optional exponent, or infinity. A plain cast would also accept
# "1d", "0x1p3" and "NaN". Possessive quantifiers keep matching linear on long strings.
_NUMBER_PATTERN = (
    r"\A\s*+[+-]?+"
    r"(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|(?i:inf(?:inity)?+))"
    r"\s*+\z"
)


def parse_number(text: Column) -> Column:
    """Parse a string as a double, ignoring surrounding whitespace. Return null if it is invalid."""
    # Fast path: most values start with 1-9 and end in a digit. None of the extra formats the cast
    # accepts do, so these values can skip the regex, which costs more than the cast itself.
    is_plain = text.between("1", ":") & substring(text, -1, 1).between("0", "9")
    return when(is_plain | text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only ASCII whitespace."""
    return text.rlike(r"\A\s*+\z")


def is_finite(number: Column) -> Column:
    """Return whether the number is neither infinite nor NaN, or null for null input."""
    return F.abs(number) < math.inf


def is_finite_positive(number: Column) -> Column:
    """Return whether the number is finite and positive, or null for null input."""
    return (number > 0) & (number < math.inf)


def finite_or_null(number: Column) -> Column:
    """Return the number if it is finite, otherwise null."""
    return when(is_finite(number), number)


def divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns. Nonzero over zero is infinity with the numerator's sign; 0/0 is null."""
    quotient = when(denominator == 0, numerator * math.inf).otherwise(
        try_divide(numerator, denominator)
    )
    return nanvl(quotient, lit(None))


def growth_pct(current: Column, previous: Column) -> Column:
    """Percent change over the absolute base, so that a shrinking loss counts as growth.

    Limits are inclusive, which makes the order of operations part of the definition: this one
    gives exactly 10 from 100 to 110, and ``(now / before - 1) * 100`` does not.
    """
    return divide(current - previous, F.abs(previous)) * 100


def single_bit(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` set."""
    return call_function("shiftleft", lit(1).cast("long"), position)
