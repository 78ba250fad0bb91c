"""Detect screening results distorted by stock splits.

Prices reflect a split immediately, but per-share figures only update with the next filing. In
between, a two-for-one split makes a company look half as expensive as it is.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, product, when

from valuesift.config import CURRENT, Thresholds
from valuesift.functions.numbers import divide
from valuesift.operators.calendar import RunCalendar
from valuesift.operators.filings import get_daily_values
from valuesift.operators.history import metric_history
from valuesift.operators.joins import prefilter
from valuesift.operators.prices import get_latest_bars
from valuesift.operators.screening import with_criteria_flags
from valuesift.sources.scratch import materialize

_PER_SHARE = ("eps", "bps")
_JOIN_KEYS = ["run_date", "code"]


def _find_splits(bars: DataFrame) -> DataFrame:
    """Return each split's ``factor``, checking only days on which a delivery reports a split."""
    candidates = prefilter(
        bars, bars.filter(col("adj_factor") != 1), ["code", "bar_date"]
    )
    return (
        get_latest_bars(candidates)
        .filter(col("factor") != 1)
        .select("code", "bar_date", "factor")
    )


def _get_filing_dates(disclosures: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Return the latest ``eps`` and ``bps`` disclosure dates per run date and code."""
    daily = get_daily_values(
        disclosures.filter(calendar.covers("disc_date", CURRENT)), _PER_SHARE
    )
    requests = calendar.requests(CURRENT).withColumnRenamed("request_date", "disc_date")
    latest_dates = [
        F.max(when(col(name).isNotNull(), col("disc_date"))).alias(f"{name}_date")
        for name in _PER_SHARE
    ]
    return (
        daily.join(calendar.broadcast(requests), "disc_date")
        .groupBy(*_JOIN_KEYS)
        .agg(*latest_dates)
    )


def _factor_since_filing(figure: str) -> Column:
    after_filing = col("bar_date") > col(f"{figure}_date")
    return product(when(after_filing, col("factor")).otherwise(1.0)).alias(
        f"{figure}_factor"
    )


def find_split_distortions(
    disclosures: DataFrame,
    bars: DataFrame,
    calendar: RunCalendar,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Compare screened and adjusted results per run date for splits between filing and pricing."""
    splits = materialize(_find_splits(bars))
    filings = prefilter(disclosures, splits, ["code"])
    metrics = metric_history(
        filings, bars, calendar, thresholds=thresholds, price_if=lit(True)
    )
    comparison_cols = ("per", "pbr", "passes")
    eps_factor = col("eps_factor")
    bps_factor = col("bps_factor")
    adjusted = (
        metrics.join(_get_filing_dates(filings, calendar), _JOIN_KEYS)
        .join(splits, "code")
        .filter(col("bar_date") <= col("session_date"))
        .groupBy(*metrics.columns)
        .agg(*map(_factor_since_filing, _PER_SHARE))
        .filter((eps_factor != 1) | (bps_factor != 1))
        .withColumns({f"screened_{name}": col(name) for name in comparison_cols})
        .withColumn("per", divide(col("per"), eps_factor))
        .withColumn("pbr", divide(col("pbr"), bps_factor))
        .withColumn("roe", col("roe") * divide(eps_factor, bps_factor))
    )
    return with_criteria_flags(adjusted, thresholds).select(
        *_JOIN_KEYS,
        eps_factor,
        bps_factor,
        *[f"screened_{name}" for name in comparison_cols],
        *[col(name).alias(f"adjusted_{name}") for name in comparison_cols],
    )
