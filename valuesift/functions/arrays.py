"""Helpers for array column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, lit, transform


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once; Spark would recompute it inside a lambda."""
    return transform(array(value), func)[0]


def array_sum(values: Column) -> Column:
    """Return the sum of an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
