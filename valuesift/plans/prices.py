"""Jobs that analyze the daily price series."""

from pyspark.sql import DataFrame, SparkSession

from valuesift.config import Periods
from valuesift.operators import prices, sketches, suspensions
from valuesift.sources.tables import MarketData


def adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned, split-adjusted closing price per company and trading day."""
    return prices.adjusted_closes(MarketData(spark, data_dir).bars)


def daily_valuation_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's daily valuation from the latest figures disclosed before that day."""
    market = MarketData(spark, data_dir)
    return prices.compute_daily_valuations(market.bars, market.disclosures)


def approx_valuation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market-wide quantiles of daily valuations per month, to compare with thresholds."""
    return sketches.estimate_valuation_quantiles(
        daily_valuation_series(spark, data_dir)
    )


def missing_bar_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trading suspensions and feed gaps, during which a company drops out of the screen."""
    return suspensions.find_missing_bar_spans(MarketData(spark, data_dir).bars)


def price_trend_and_liquidity(
    spark: SparkSession, data_dir: str, recent_days: int = 30, peak_days: int = 365
) -> DataFrame:
    """Compute each company's daily price trend, drawdown and traded value."""
    return prices.compute_trend_and_liquidity(
        MarketData(spark, data_dir).bars, recent_days, peak_days
    )


def filing_price_reaction(
    spark: SparkSession, data_dir: str, delay_days: int = Periods.delay_days
) -> DataFrame:
    """Measure the immediate price reaction to earnings and the drift during the feed delay."""
    market = MarketData(spark, data_dir)
    return prices.compute_filing_reactions(market.disclosures, market.bars, delay_days)
