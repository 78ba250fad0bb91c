"""Jobs for a single run date: the screen, its digest, and intermediate steps for inspection."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from valuesift.config import (
    CURRENT,
    DEFAULT_RUN_DATE,
    DigestLabels,
    Periods,
    Thresholds,
)
from valuesift.functions.dates import date_key
from valuesift.functions.metrics import METRICS
from valuesift.operators import filings, screening, sessions
from valuesift.operators.filings import ACTUALS, FORECASTS
from valuesift.operators.listing import attach_listing_column
from valuesift.operators.ordering import sort_evenly
from valuesift.sources.store import Store
from valuesift.sources.tables import MarketData
from valuesift.warehouse import publishing


def _screen(
    market: MarketData, run_date: date, thresholds: Thresholds, periods: Periods
) -> DataFrame:
    return screening.screen(
        market.disclosures, market.bars, market.listing, run_date, thresholds, periods
    )


def value_growth_screen(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    thresholds: Thresholds = Thresholds(),
    periods: Periods = Periods(),
) -> DataFrame:
    """Return companies meeting the value, profitability and growth criteria, sorted by code.

    Raises ``MissingInputError`` if the run has no current filings, prior filings or prices.
    """
    matches = _screen(MarketData(spark, data_dir), run_date, thresholds, periods)
    return sort_evenly(matches, "code", "company_name", "price")


def forecast_screen(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    thresholds: Thresholds = Thresholds(),
    periods: Periods = Periods(),
) -> DataFrame:
    """Run the screen using each company's forecast growth over its latest actuals."""
    market = MarketData(spark, data_dir)
    inputs = market.disclosures, market.bars, market.listing
    matches = screening.screen(
        *inputs, run_date, thresholds, periods, on_forecasts=True
    )
    return sort_evenly(matches, "code", "company_name", "price")


def screen_digest(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    thresholds: Thresholds = Thresholds(),
    periods: Periods = Periods(),
    labels: DigestLabels = DigestLabels(),
    output: str | None = None,
) -> DataFrame:
    """Run the screen, publish its matches and digest, and return the match count and digest body."""
    matches = _screen(MarketData(spark, data_dir), run_date, thresholds, periods)
    store = Store(spark, output)
    publishing.publish(store, matches, run_date, labels)
    return publishing.read_published_summary(store, [run_date]).select(
        "n_matches", "body"
    )


_DAY_BEFORE = DEFAULT_RUN_DATE - timedelta(1)
# Two run dates, then an identical rerun of the second, then a rerun of the first with no matches.
RUNS_WITH_RERUNS = (
    (_DAY_BEFORE, Thresholds()),
    (DEFAULT_RUN_DATE, Thresholds()),
    (DEFAULT_RUN_DATE, Thresholds()),
    (_DAY_BEFORE, Thresholds(per_max=0.0)),
)


def publish_screen_results(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[tuple[date, Thresholds]] = RUNS_WITH_RERUNS,
    periods: Periods = Periods(),
    output: str | None = None,
) -> DataFrame:
    """Publish runs in order, each overwriting only its own date, and return the stored summary."""
    market = MarketData(spark, data_dir)
    store = Store(spark, output)
    for run_date, thresholds in runs:
        publishing.publish(
            store, _screen(market, run_date, thresholds, periods), run_date
        )
    return publishing.read_published_summary(store)


def parse_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each filing's measures as numbers; unparseable values become null."""
    measures = ACTUALS + FORECASTS
    parsed = filings.parse_measures(MarketData(spark, data_dir).disclosures, measures)
    return parsed.select("seq", "code", "disc_date", *measures)


def disclosure_windows(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    periods: Periods = Periods(),
) -> DataFrame:
    """Return the raw filings in a run's current period and the same period a year earlier."""
    period_filings = filings.filter_to_periods(
        MarketData(spark, data_dir).disclosures, lit(run_date), periods
    )
    date_key_col = date_key(col("disc_date")).alias("date_key")
    return period_filings.select(
        "seq", "period", date_key_col, "code", "disc_date", *ACTUALS
    )


def latest_values(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    periods: Periods = Periods(),
) -> DataFrame:
    """Return the latest values per company and period, with the source filing of each value."""
    return filings.get_latest_values(
        disclosure_windows(spark, data_dir, run_date, periods), ["period"]
    )


def latest_session(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    periods: Periods = Periods(),
) -> DataFrame:
    """Return all bars from the latest trading session available to a run."""
    bars = MarketData(spark, data_dir).bars
    return sessions.get_session_bars(
        bars, sessions.find_session(bars, run_date, periods)
    )


def period_growth(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    periods: Periods = Periods(),
) -> DataFrame:
    """Compute year-over-year sales and operating profit growth for each filing company."""
    return (
        filings.period_growth(
            MarketData(spark, data_dir).disclosures, run_date, periods
        )
        .withColumnsRenamed({"sales": "sales_now", "op": "op_now"})
        .select(
            "code",
            "sales_now",
            "sales_prev",
            "op_now",
            "op_prev",
            "sales_growth",
            "op_growth",
        )
    )


def forecast_growth(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    periods: Periods = Periods(),
) -> DataFrame:
    """Compare each filing company's sales and operating profit forecasts with its latest actuals."""
    disclosures = MarketData(spark, data_dir).disclosures
    return filings.forecast_growth(disclosures, run_date, periods).drop("eps", "bps")


def valuation_ratios(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    periods: Periods = Periods(),
) -> DataFrame:
    """Return each filing company's name, price and ratios, before any criteria are applied."""
    market = MarketData(spark, data_dir)
    current_filings = filings.filter_to_periods(
        market.disclosures, lit(run_date), periods, [CURRENT]
    )
    session = sessions.find_session(market.bars, run_date, periods)
    priced_companies = screening.attach_names_and_prices(
        filings.get_latest_values(current_filings), market.listing, market.bars, session
    )
    return screening.with_ratios(priced_companies).select(
        "code", "company_name", "price", "eps", "bps", "per", "pbr", "roe"
    )


def company_metrics(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    thresholds: Thresholds = Thresholds(),
    periods: Periods = Periods(),
) -> DataFrame:
    """Return each filing company's five screening metrics and their pass/fail flags."""
    market = MarketData(spark, data_dir)
    metrics = screening.company_metrics(
        market.disclosures, market.bars, run_date, thresholds, periods
    )
    return attach_listing_column(metrics, market.listing, "sector_name").select(
        "code",
        "sector_name",
        "price",
        *METRICS,
        *[f"{metric}_ok" for metric in METRICS],
        "passes",
    )
