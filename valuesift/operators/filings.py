"""Derive each company's latest figures and growth rates from raw filings.

The latest value is selected per measure, not per row: if a newer filing leaves a measure blank,
the older value is retained. This always uses an aggregation rather than a window, so partial
aggregation reduces a company with many filings to one row per task before the shuffle.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from valuesift.config import CURRENT, PRIOR, Periods
from valuesift.functions.dates import in_period
from valuesift.functions.metrics import any_of
from valuesift.functions.numbers import growth_pct, parse_number

ACTUALS = ("sales", "op", "eps", "bps")
FORECASTS = ("forecast_sales", "forecast_op")
GROWTH_MEASURES = ("sales", "op")

# Arrival order breaks ties between filings on the same date.
FILING_ORDER = ("disc_date", "seq")


def parse_measures(filings: DataFrame, measures: Sequence[str] = ACTUALS) -> DataFrame:
    """Parse the measure columns as numbers; non-numeric values become null."""
    return filings.withColumns(
        {measure: parse_number(col(measure)) for measure in measures}
    )


def _order_key_if(condition: Column, order: Sequence[str]) -> Column:
    # Avoid wrapping a single column in a struct, which would prevent hash aggregation.
    return when(condition, struct(*order) if len(order) > 1 else col(order[0]))


def last_non_null(
    measure: str, order: Sequence[str] = FILING_ORDER, period: str | None = None
) -> Column:
    """Aggregate a measure to its last non-null value, optionally within one period."""
    is_eligible = col(measure).isNotNull()
    if period:
        is_eligible &= col("period") == period
    return max_by(measure, _order_key_if(is_eligible, order))


def filter_to_periods(
    filings: DataFrame,
    run_date: Column,
    periods: Periods = Periods(),
    wanted: Sequence[str] = (CURRENT, PRIOR),
    day: str = "disc_date",
) -> DataFrame:
    """Filter filings to a run's periods, returning one row per filing and matching ``period``."""
    filters = {
        period: in_period(col(day), run_date, period, periods) for period in wanted
    }
    labels = array(*[when(condition, period) for period, condition in filters.items()])
    return (
        filings.filter(any_of(filters.values()))
        .withColumn("period", explode(labels))
        .filter(col("period").isNotNull())
    )


def get_latest_values(
    filings: DataFrame,
    group: Sequence[str] = (),
    measures: Sequence[str] = ACTUALS,
    order: Sequence[str] = FILING_ORDER,
) -> DataFrame:
    """Return the latest non-null measures, their ``seq`` and a filing count per group and code."""
    source_seq_cols = [
        max_by("seq", _order_key_if(col(measure).isNotNull(), order)).alias(
            f"{measure}_seq"
        )
        for measure in measures
    ]
    return (
        parse_measures(filings.filter(col("code").isNotNull()), measures)
        .groupBy(*group, "code")
        .agg(
            *[last_non_null(measure, order).alias(measure) for measure in measures],
            *source_seq_cols,
            count("*").alias("n_filings"),
        )
    )


def get_daily_values(
    filings: DataFrame, measures: Sequence[str] = ACTUALS, group: Sequence[str] = ()
) -> DataFrame:
    """Apply ``get_latest_values`` per day, leaving at most one row per group, company and day."""
    return get_latest_values(filings, [*group, "disc_date"], measures, ["seq"])


def period_aggregates(order: Sequence[str] = FILING_ORDER) -> list[Column]:
    """Build aggregates for the latest current actuals and prior values (``<measure>_prev``)."""
    return [
        *[last_non_null(measure, order, CURRENT).alias(measure) for measure in ACTUALS],
        *[
            last_non_null(measure, order, PRIOR).alias(f"{measure}_prev")
            for measure in GROWTH_MEASURES
        ],
    ]


def with_growth(figures: DataFrame) -> DataFrame:
    """Add ``sales_growth`` and ``op_growth`` to ``period_aggregates``, ignoring fiscal periods."""
    return figures.withColumns(
        {
            f"{name}_growth": growth_pct(col(name), col(f"{name}_prev"))
            for name in GROWTH_MEASURES
        }
    )


def compute_year_on_year(
    filings: DataFrame,
    run_keys: Sequence[str] = (),
    order: Sequence[str] = FILING_ORDER,
) -> DataFrame:
    """Compute the latest actuals, prior values and growth per run and code with a current filing.

    Expects parsed filings with a ``period`` column. Both periods are reduced in one aggregation to
    avoid a self-join.
    """
    return with_growth(
        filings.filter(col("code").isNotNull())
        .groupBy(*run_keys, "code")
        .agg(
            *period_aggregates(order),
            bool_or(col("period") == CURRENT).alias("files_now"),
        )
        .filter("files_now")
        .drop("files_now")
    )


def period_growth(
    disclosures: DataFrame, run_date: date, periods: Periods = Periods()
) -> DataFrame:
    """Apply ``compute_year_on_year`` to raw filings for a single run date."""
    return compute_year_on_year(
        parse_measures(filter_to_periods(disclosures, lit(run_date), periods))
    )


def forecast_growth(
    disclosures: DataFrame, run_date: date, periods: Periods = Periods()
) -> DataFrame:
    """Return the latest figures and forecast-implied growth per code with a current filing."""
    current_filings = filter_to_periods(disclosures, lit(run_date), periods, [CURRENT])
    growth_cols = [
        growth_pct(col(f"forecast_{measure}"), col(measure)).alias(f"{measure}_growth")
        for measure in GROWTH_MEASURES
    ]
    latest = get_latest_values(current_filings, measures=ACTUALS + FORECASTS)
    return latest.select("code", *ACTUALS, *FORECASTS, *growth_cols)
