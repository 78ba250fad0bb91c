"""Screen stocks for a single run date."""

from datetime import date

from pyspark.sql import DataFrame

from valuesift.config import CURRENT, PRIOR, Periods, Thresholds
from valuesift.functions.metrics import (
    METRICS,
    PRICE_RATIOS,
    all_of,
    is_candidate,
    meets_thresholds,
    price_ratios,
    return_on_equity,
    metric_pass_flags,
)
from valuesift.operators.checks import require_inputs
from valuesift.operators.filings import forecast_growth, period_growth
from valuesift.operators.joins import salted_left_join
from valuesift.operators.listing import attach_names
from valuesift.operators.sessions import get_closing_prices, get_session_bars

MATCH_COLUMNS = ("code", "company_name", "price", *METRICS)


def with_ratios(companies: DataFrame) -> DataFrame:
    """Add ``per``, ``pbr`` and ``roe`` to rows with a ``price``, ``eps`` and ``bps``."""
    return companies.withColumns({**price_ratios(), "roe": return_on_equity()})


def filter_candidates(
    fundamentals: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add ``roe`` and keep the companies that meet the profitability and growth thresholds.

    This filter is highly selective, so screens apply it before any join.
    """
    return fundamentals.withColumn("roe", return_on_equity()).filter(
        is_candidate(thresholds)
    )


def filter_by_valuation(
    candidates: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add ``per`` and ``pbr`` to priced candidates and keep those within the thresholds."""
    return candidates.withColumns(price_ratios()).filter(
        meets_thresholds(thresholds, PRICE_RATIOS)
    )


def attach_names_and_prices(
    companies: DataFrame, listing: DataFrame, bars: DataFrame, session_date: date | None
) -> DataFrame:
    """Return one row per company, listing row and session bar; the price is null without a bar."""
    prices = get_session_bars(bars, session_date).select("code", "price")
    return salted_left_join(attach_names(companies, listing), prices, ["code"])


def screen(
    disclosures: DataFrame,
    bars: DataFrame,
    listing: DataFrame,
    run_date: date,
    thresholds: Thresholds = Thresholds(),
    periods: Periods = Periods(),
    on_forecasts: bool = False,
) -> DataFrame:
    """Return one run date's matches, unordered. Duplicate bars and listing rows fan out the result.

    Growth is measured against the same weeks a year earlier or, with ``on_forecasts``, from the
    latest actual to the company's own forecast. Raises ``MissingInputError`` if the run has no
    filings or no prices.
    """
    required_periods = (CURRENT,) if on_forecasts else (CURRENT, PRIOR)
    inputs = require_inputs(
        disclosures, bars, listing, run_date, periods, required_periods
    )
    fundamentals = (forecast_growth if on_forecasts else period_growth)(
        disclosures, run_date, periods
    )
    prices = get_session_bars(bars, inputs.session).select("code", "price")
    candidates = salted_left_join(
        filter_candidates(fundamentals, thresholds), prices, ["code"], inputs.n_bars
    )
    matches = attach_names(
        filter_by_valuation(candidates, thresholds), listing, inputs.n_listed
    )
    return matches.select(*MATCH_COLUMNS)


def with_criteria_flags(
    companies: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add non-null flags: ``<metric>_ok`` for each criterion and ``passes`` for all five."""
    conditions = metric_pass_flags(thresholds)
    flags = {f"{metric}_ok": condition for metric, condition in conditions.items()}
    return companies.withColumns({**flags, "passes": all_of(conditions.values())})


def company_metrics(
    disclosures: DataFrame,
    bars: DataFrame,
    run_date: date,
    thresholds: Thresholds = Thresholds(),
    periods: Periods = Periods(),
) -> DataFrame:
    """Return exactly one row of fundamentals, metrics and pass flags per current-period filer.

    The price comes from the company's latest bar in the session. Missing inputs give null metrics.
    """
    prices = get_closing_prices(bars, run_date, periods)
    companies = period_growth(disclosures, run_date, periods).join(
        prices, "code", "left"
    )
    return with_criteria_flags(with_ratios(companies), thresholds)
