"""Jobs that account for fiscal periods, which the daily screen ignores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from valuesift.config import Periods, Thresholds
from valuesift.operators import fiscal
from valuesift.sources.tables import MarketData


def fiscal_quarter_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive quarterly and trailing-year figures from cumulative filings and their corrections."""
    return fiscal.compute_quarter_figures(MarketData(spark, data_dir).disclosures)


def fiscal_aligned_growth(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute year-over-year growth per fiscal quarter and the length of each growth streak."""
    return fiscal.compute_aligned_growth(
        MarketData(spark, data_dir).disclosures, thresholds
    )


def trailing_year_screen(
    spark: SparkSession,
    data_dir: str,
    run_date: date = date(2024, 11, 15),
    thresholds: Thresholds = Thresholds(),
    periods: Periods = Periods(),
) -> DataFrame:
    """Screen on trailing-year figures to avoid penalizing companies early in their fiscal year."""
    market = MarketData(spark, data_dir)
    return fiscal.trailing_year_screen(
        market.disclosures, market.bars, run_date, thresholds, periods
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find upward and downward revisions to each company's full-year forecast."""
    return fiscal.forecast_revisions(MarketData(spark, data_dir).disclosures)


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of each company's first and last forecasts against full-year actuals."""
    return fiscal.forecast_accuracy(MarketData(spark, data_dir).disclosures)


def restated_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported figures that were restated in later filings."""
    return fiscal.restated_figures(MarketData(spark, data_dir).disclosures)
