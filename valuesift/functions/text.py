"""Format screening matches as text."""

import math
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_repeat,
    array_size,
    bround,
    call_function,
    coalesce,
    col,
    concat,
    floor,
    format_string,
    get,
    lit,
    log2,
    ltrim,
    regexp_replace,
    sequence,
    transform,
    when,
)

from valuesift.config import DigestLabels

# One match: code, name and price on the first line, the five metrics on the second.
_ENTRY_FORMAT = "%s %s %s%s\n  PER:%s PBR:%s ROE:%s%% %s:%s%% %s:%s%%"

# Spark prints at most 17 significant digits of a double. Values this large need more.
_LARGE_NUMBER_THRESHOLD = 2.0**40
# Big integers are stored as 18-digit limbs. The largest double needs 18 limbs.
_LIMB_DIGITS = _N_LIMBS = 18
_LIMB = 10**_LIMB_DIGITS


def _format_large_double(magnitude: Column) -> Column:
    """Return the exact decimal digits of a double >= 1e18 by repeatedly doubling its mantissa."""

    def double_limbs(limbs: Column, _: Column) -> Column:
        def double_with_carry(limb: Column, index: Column) -> Column:
            return limb * 2 % _LIMB + when(
                get(limbs, index + 1) >= _LIMB // 2, 1
            ).otherwise(0)

        return transform(limbs, double_with_carry)

    exponent = floor(log2(magnitude)) - 55
    mantissa = (magnitude / F.pow(2.0, exponent)).cast("long")
    initial_limbs = array_append(array_repeat(lit(0).cast("long"), _N_LIMBS), mantissa)
    limbs = aggregate(sequence(lit(1), exponent), initial_limbs, double_limbs)
    padded = transform(limbs, lambda limb: format_string(f"%0{_LIMB_DIGITS}d", limb))
    return ltrim(array_join(padded, ""), lit("0"))


def format_metric(number: Column, decimals: int, grouped: bool = False) -> Column:
    """Format a number with up to two decimals and no exponent. Infinity is formatted as ``inf``.

    Rounds half to even using the exact binary value, at any magnitude: 12.25 becomes 12.2, and
    2.675, which is stored as slightly less, becomes 2.67.
    """
    magnitude = F.abs(number)
    decimal_suffix = "." + "0" * decimals if decimals else ""
    pattern = lit(("#,##0" if grouped else "0") + decimal_suffix)
    rounded = bround(
        number.cast("long") + (number % 1).cast("decimal(13,12)"), decimals
    )
    digits = _format_large_double(magnitude)
    if grouped:
        digits = regexp_replace(digits, r"\B(?=(\d{3})+$)", ",")
    large_text = when(magnitude == math.inf, "inf").otherwise(
        concat(digits, lit(decimal_suffix))
    )
    return (
        when(
            magnitude < _LARGE_NUMBER_THRESHOLD,
            call_function("format_number", number, pattern),
        )
        .when(
            magnitude < float(_LIMB), call_function("format_number", rounded, pattern)
        )
        .when(
            magnitude <= math.inf,
            concat(when(number < 0, "-").otherwise(""), large_text),
        )
    )


@lru_cache
def match_entry(labels: DigestLabels = DigestLabels()) -> Column:
    """Format a match as a two-line digest entry. A null company name becomes an empty string.

    Cached across runs because building the expression takes longer than formatting a day's matches.
    """
    return format_string(
        _ENTRY_FORMAT,
        col("code"),
        coalesce("company_name", lit("")),
        lit(labels.currency),
        format_metric(col("price"), 0, grouped=True),
        format_metric(col("per"), 1),
        format_metric(col("pbr"), 2),
        format_metric(col("roe"), 1),
        lit(labels.sales_growth),
        format_metric(col("sales_growth"), 1),
        lit(labels.op_growth),
        format_metric(col("op_growth"), 1),
    )


def format_digest_body(
    entries: Column, labels: DigestLabels = DigestLabels()
) -> Column:
    """Build the digest from an array of entries, or ``labels.no_matches`` if it is empty or null."""
    header = format_string(
        "%s%d%s\n\n", lit(labels.title), array_size(entries), lit(labels.count_unit)
    )
    return when(
        array_size(entries) > 0, concat(header, array_join(entries, "\n"))
    ).otherwise(labels.no_matches)
