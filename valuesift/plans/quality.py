"""Data quality jobs that report on the completeness and plausibility of the input tables."""

from pyspark.sql import DataFrame, SparkSession

from valuesift.config import Periods, Thresholds
from valuesift.operators import quality, sketches, splits
from valuesift.operators.calendar import RunCalendar
from valuesift.sources.tables import MarketData


def daily_coverage(
    spark: SparkSession, data_dir: str, periods: Periods = Periods()
) -> DataFrame:
    """Count filings and bars for every date the schedule requires, including dates with no data."""
    market = MarketData(spark, data_dir)
    calendar = RunCalendar(market.schedule, periods)
    return quality.daily_coverage(market.disclosures, market.bars, calendar)


def measure_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable, infinite, zero and negative raw values per month."""
    market = MarketData(spark, data_dir)
    return quality.profile_measure_quality(market.disclosures, market.bars)


def code_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes whose rows would be dropped or duplicated when joining filings, prices and names."""
    market = MarketData(spark, data_dir)
    return quality.code_coverage_gaps(market.disclosures, market.bars, market.listing)


def respelled_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelled codes of listed companies and count the filings and bars left unmatched."""
    market = MarketData(spark, data_dir)
    return quality.find_misspelled_codes(
        market.disclosures, market.bars, market.listing
    )


def split_distortions(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = Thresholds(),
    periods: Periods = Periods(),
) -> DataFrame:
    """Find valuations distorted by a stock split on each run date, with corrected screen results."""
    market = MarketData(spark, data_dir)
    calendar = RunCalendar(market.schedule, periods)
    return splits.find_split_distortions(
        market.disclosures, market.bars, calendar, thresholds
    )


def filing_season_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile filing seasonality: peak days, and low-volume months that yield few candidates."""
    return quality.compute_filing_seasonality(MarketData(spark, data_dir).disclosures)


def approx_window_companies(
    spark: SparkSession, data_dir: str, periods: Periods = Periods()
) -> DataFrame:
    """Estimate the distinct company count in each run's filing periods and price lookback window."""
    market = MarketData(spark, data_dir)
    calendar = RunCalendar(market.schedule, periods)
    return sketches.estimate_window_companies(market.disclosures, market.bars, calendar)
