"""The five screening metrics and their threshold conditions, over columns of the same names."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from valuesift.config import Thresholds
from valuesift.functions.numbers import divide, is_finite, is_finite_positive

PRICE_RATIOS = ("per", "pbr")
FUNDAMENTALS = ("roe", "sales_growth", "op_growth")
METRICS = PRICE_RATIOS + FUNDAMENTALS
# Maps each metric to its field in Thresholds.
THRESHOLD_FIELDS = {
    metric: f"{metric}_{'max' if metric in PRICE_RATIOS else 'min'}"
    for metric in METRICS
}


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(or_, conditions)


def price_ratios(price_col: str = "price") -> dict[str, Column]:
    """Compute price/earnings and price/book from the price column, ``eps`` and ``bps``."""
    return {
        "per": divide(col(price_col), col("eps")),
        "pbr": divide(col(price_col), col("bps")),
    }


def return_on_equity() -> Column:
    """Compute return on equity as a percentage from ``eps`` and ``bps``."""
    return divide(col("eps"), col("bps")) * 100


def metric_filters(thresholds: Thresholds = Thresholds()) -> dict[str, Column]:
    """Return each metric's threshold condition, which is null when the metric is null."""
    per, pbr = col("per"), col("pbr")
    return {
        "per": (per > 0) & (per <= thresholds.per_max),
        "pbr": (pbr > 0) & (pbr <= thresholds.pbr_max),
        "roe": col("roe") >= thresholds.roe_min,
        "sales_growth": col("sales_growth") >= thresholds.sales_growth_min,
        "op_growth": col("op_growth") >= thresholds.op_growth_min,
    }


def metric_pass_flags(thresholds: Thresholds = Thresholds()) -> dict[str, Column]:
    """Return each metric's pass/fail flag, which is false when the metric is null."""
    return {
        metric: condition.eqNullSafe(True)
        for metric, condition in metric_filters(thresholds).items()
    }


def meets_thresholds(
    thresholds: Thresholds = Thresholds(), metrics: Iterable[str] = METRICS
) -> Column:
    """Return a filter for rows that meet the thresholds of all the given metrics."""
    filters = metric_filters(thresholds)
    return all_of(filters[metric] for metric in metrics)


def is_candidate(thresholds: Thresholds = Thresholds()) -> Column:
    """Return a filter on the profitability and growth thresholds, which need no price data."""
    return meets_thresholds(thresholds, FUNDAMENTALS)


def is_comparable(metric: str) -> Column:
    """Check that the metric can be ranked or averaged: finite and, for price ratios, positive."""
    return (is_finite_positive if metric in PRICE_RATIOS else is_finite)(col(metric))


def comparable_or_null(metric: str) -> Column:
    """Return the metric if it is comparable, otherwise null."""
    return when(is_comparable(metric), col(metric))


def all_metrics_finite() -> Column:
    """Return a filter for rows whose five metrics are all finite."""
    return all_of(is_finite(col(metric)) for metric in METRICS)
