"""Jobs that fit models to market data instead of applying fixed thresholds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from valuesift.config import DEFAULT_RUN_DATE, Periods, Thresholds
from valuesift.models import anomalies, fair_value, odds, peers, styles
from valuesift.operators.listing import attach_listing_column
from valuesift.operators.prices import with_forward_returns
from valuesift.operators.screening import company_metrics
from valuesift.plans.study import Study
from valuesift.sources.tables import MarketData


def similar_companies(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    thresholds: Thresholds = Thresholds(),
    periods: Periods = Periods(),
    n_peers: int = 5,
) -> DataFrame:
    """Find each match's nearest neighbors by screening metrics, as additional candidates."""
    market = MarketData(spark, data_dir)
    companies = company_metrics(
        market.disclosures, market.bars, run_date, thresholds, periods
    )
    return peers.similar_companies(companies, n_peers)


def fair_pbr_regression(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    periods: Periods = Periods(),
) -> DataFrame:
    """Compare each company's price/book with the ratio predicted by its sector and profitability."""
    market = MarketData(spark, data_dir)
    companies = company_metrics(
        market.disclosures, market.bars, run_date, periods=periods
    )
    return fair_value.fair_pbr(
        attach_listing_column(companies, market.listing, "sector_name")
    )


def company_style_clusters(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    thresholds: Thresholds = Thresholds(),
    periods: Periods = Periods(),
    n_styles: int = 5,
) -> DataFrame:
    """Cluster companies by their five metrics into investment styles, such as value or growth."""
    market = MarketData(spark, data_dir)
    companies = company_metrics(
        market.disclosures, market.bars, run_date, thresholds, periods
    )
    return styles.cluster_by_style(companies, n_styles)


def forecast_miss_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Predict each company's probability of a profit forecast miss, training on pre-cutoff data."""
    return odds.predict_forecast_misses(MarketData(spark, data_dir).disclosures, cutoff)


def outperformance_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 8, 1),
    periods: Periods = Periods(),
) -> DataFrame:
    """Predict each company's probability of beating the market, training on pre-cutoff data."""
    study = Study(MarketData(spark, data_dir), periods=periods)
    return odds.predict_outperformance(
        with_forward_returns(study.metrics(), study.held_bars()), cutoff
    )


def filing_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each filing's anomaly score relative to the company's history and its sector."""
    market = MarketData(spark, data_dir)
    return anomalies.anomaly_scores(market.disclosures, market.listing)
