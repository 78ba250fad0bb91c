"""Jobs that analyze the screen across the full run schedule.

Each job computes the metric history from the input tables. The underlying operators accept any
DataFrame with that schema, so they can also run on a precomputed history table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, lit

from valuesift.config import Periods, Thresholds
from valuesift.functions.metrics import METRICS, is_candidate
from valuesift.operators import (
    backtest,
    clipping,
    matches,
    prices,
    risk,
    sectors,
    sweep,
    tuning,
)
from valuesift.plans.study import Study
from valuesift.sources.tables import MarketData


def screen_funnel(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = Thresholds(),
    periods: Periods = Periods(),
) -> DataFrame:
    """Count the companies remaining after each criterion, to explain dates with few matches."""
    study = Study(MarketData(spark, data_dir), thresholds, periods)
    return matches.compute_funnel(study.metrics(), study.calendar.run_dates, thresholds)


def near_misses(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = Thresholds(),
    periods: Periods = Periods(),
) -> DataFrame:
    """Build a watch list of companies that fail exactly one criterion on each run date."""
    study = Study(MarketData(spark, data_dir), thresholds, periods)
    return matches.near_misses(
        study.metrics(matches.is_near_miss_candidate(thresholds)), thresholds
    )


def top_matches(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = Thresholds(),
    periods: Periods = Periods(),
    places: int = 20,
) -> DataFrame:
    """Return each run date's lowest-valuation matches, limited to fit a mobile message."""
    study = Study(MarketData(spark, data_dir), thresholds, periods)
    return matches.get_top_matches(study.passing(), study.market.listing, places)


def screen_changes(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = Thresholds(),
    periods: Periods = Periods(),
) -> DataFrame:
    """Report matches added or removed since the previous successful run, with the reason."""
    study = Study(MarketData(spark, data_dir), thresholds, periods)
    metrics = study.metrics(matches.is_ever_candidate(thresholds))
    return matches.find_match_changes(metrics, study.checks(), thresholds)


def match_streaks(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = Thresholds(),
    periods: Periods = Periods(),
) -> DataFrame:
    """Find the streaks of consecutive runs in which each company passes the screen."""
    study = Study(MarketData(spark, data_dir), thresholds, periods)
    return matches.find_match_streaks(study.passing(), study.checks())


def profile_screens(
    spark: SparkSession, data_dir: str, periods: Periods = Periods()
) -> DataFrame:
    """Return the matches for each saved threshold profile and run date."""
    market = MarketData(spark, data_dir)
    candidates = Study(
        market, tuning.get_loosest_thresholds(market.profiles), periods
    ).passing()
    return tuning.match_profiles(
        candidates.select("run_date", "code", *METRICS), market.profiles
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, periods: Periods = Periods()
) -> DataFrame:
    """Count matches across a grid of 675 threshold combinations."""
    grid = sweep.ThresholdGrid()
    return sweep.sweep_thresholds(
        Study(MarketData(spark, data_dir), grid.loosest, periods).passing(), grid
    )


def relax_thresholds(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = Thresholds(),
    periods: Periods = Periods(),
) -> DataFrame:
    """Return each run date's matches after relaxing thresholds until 10% of its companies pass."""
    study = Study(MarketData(spark, data_dir), thresholds, periods)
    return tuning.screen_with_relaxation(
        study.metrics(is_candidate(tuning.relaxed(thresholds))), thresholds
    )


def sector_summary(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = Thresholds(),
    periods: Periods = Periods(),
) -> DataFrame:
    """Summarize matches and median valuation per run date, by sector and market-wide."""
    study = Study(MarketData(spark, data_dir), thresholds, periods)
    return sectors.summarize_sectors(study.sector_metrics())


def sector_relative_ranks(
    spark: SparkSession, data_dir: str, periods: Periods = Periods()
) -> DataFrame:
    """Rank each company's valuation and profitability within its sector."""
    return sectors.rank_within_sectors(
        Study(MarketData(spark, data_dir), periods=periods).sector_metrics()
    )


def clipped_sector_per(
    spark: SparkSession,
    data_dir: str,
    periods: Periods = Periods(),
    sigmas: float = 3.0,
) -> DataFrame:
    """Compute sigma-clipped price/earnings per sector, excluding outliers from near-zero earnings."""
    study = Study(MarketData(spark, data_dir), periods=periods)
    return clipping.sigma_clip_per(study.sector_metrics(), sigmas)


def forward_returns(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = Thresholds(),
    periods: Periods = Periods(),
) -> DataFrame:
    """Compute the split-adjusted four-week forward return per screened company and run date."""
    study = Study(MarketData(spark, data_dir), thresholds, periods)
    returns = study.returns(study.metrics(is_candidate(thresholds)))
    return returns.select(
        "run_date", "code", "passes", "entry_date", "exit_date", "gross_return"
    )


def screen_backtest(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = Thresholds(),
    periods: Periods = Periods(),
) -> DataFrame:
    """Backtest the matches against all screened companies, compounding forward returns monthly."""
    study = Study(MarketData(spark, data_dir), thresholds, periods)
    return backtest.backtest(study.returns(study.metrics(is_candidate(thresholds))))


def metric_quintile_returns(
    spark: SparkSession, data_dir: str, periods: Periods = Periods()
) -> DataFrame:
    """Compute forward returns by quintile to assess each metric's standalone predictive power."""
    study = Study(MarketData(spark, data_dir), periods=periods)
    return backtest.compute_quintile_returns(study.returns(study.metrics()))


def walk_forward_profiles(
    spark: SparkSession, data_dir: str, periods: Periods = Periods()
) -> DataFrame:
    """Select the best threshold profile before each month and test it out of sample on that month."""
    market = MarketData(spark, data_dir)
    study = Study(market, tuning.get_loosest_thresholds(market.profiles), periods)
    returns = prices.compute_subset_forward_returns(study.passing(), study.held_bars())
    return backtest.walk_forward(returns, market.profiles, study.calendar.run_dates)


def market_risk(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = Thresholds(),
    periods: Periods = Periods(),
) -> DataFrame:
    """Compute each screened company's volatility and beta over the last year available to each run."""
    study = Study(MarketData(spark, data_dir), thresholds, periods)
    cutoff_date = date_sub(lit(study.calendar.last_run), periods.delay_days)
    available_bars = study.market.bars.filter(col("bar_date") <= cutoff_date)
    return risk.market_risk(
        study.metrics(is_candidate(thresholds)), available_bars, periods.delay_days
    )
