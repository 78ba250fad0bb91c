"""Jobs that run the screen for every date in the run schedule."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from valuesift.config import DigestLabels, Periods, Thresholds
from valuesift.operators import as_known, checks, digest, history
from valuesift.operators.calendar import RunCalendar
from valuesift.sources.store import Store, Table
from valuesift.sources.tables import MarketData
from valuesift.warehouse import publishing

BACKFILL = Table("backfilled_matches", publishing.MATCHES.schema, partition="run_date")
FAILED_RUNS = Table("failed_runs", "run_date date, status string", partition="run_date")
METRIC_HISTORY = Table(
    "metric_history",
    "run_date date, code string, sector_name string, session_date date, "
    f"{publishing.METRICS_SCHEMA}, passes boolean",
    partition="run_date",
)

# By default the first pass stops early, the second completes the backfill, and the third is a no-op.
BACKFILL_STOP_DATES = (date(2024, 6, 1), None, None)


def request_calendar(
    spark: SparkSession, data_dir: str, periods: Periods = Periods()
) -> DataFrame:
    """List the weekdays each run requires for its two filing periods and price lookback window."""
    return RunCalendar(MarketData(spark, data_dir).schedule, periods).requests()


def run_input_checks(
    spark: SparkSession, data_dir: str, periods: Periods = Periods()
) -> DataFrame:
    """Count filings and bars per run date and check that all required inputs are present."""
    market = MarketData(spark, data_dir)
    calendar = RunCalendar(market.schedule, periods)
    return checks.check_run_inputs(market.disclosures, market.bars, calendar)


def _compute_matches(
    market: MarketData, calendar: RunCalendar, thresholds: Thresholds
) -> DataFrame:
    return history.screen_history(
        market.disclosures, market.bars, market.listing, calendar, thresholds
    )


def screen_history(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = Thresholds(),
    periods: Periods = Periods(),
    output: str | None = None,
) -> DataFrame:
    """Backfill matches for every run date and record the dates with missing inputs."""
    market = MarketData(spark, data_dir)
    store = Store(spark, output)
    calendar = RunCalendar(market.schedule, periods)
    run_dates = calendar.dates
    statuses = checks.check_run_inputs(market.disclosures, market.bars, calendar)
    with store.transaction() as txn:
        txn.replace(BACKFILL, _compute_matches(market, calendar, thresholds), run_dates)
        txn.replace(FAILED_RUNS, statuses.filter(col("status") != checks.OK), run_dates)
    return store.read(BACKFILL, run_dates)


def metric_history(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = Thresholds(),
    periods: Periods = Periods(),
    output: str | None = None,
) -> DataFrame:
    """Write the metric history used for research, with one row per run date and filing company."""
    market = MarketData(spark, data_dir)
    store = Store(spark, output)
    calendar = RunCalendar(market.schedule, periods)
    run_dates = calendar.dates
    metrics = history.metric_history(
        market.disclosures, market.bars, calendar, market.listing, thresholds
    )
    with store.transaction() as txn:
        txn.replace(METRIC_HISTORY, metrics, run_dates)
    return store.read(METRIC_HISTORY, run_dates)


def digest_entries(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = Thresholds(),
    periods: Periods = Periods(),
    labels: DigestLabels = DigestLabels(),
) -> DataFrame:
    """Format each run date's matches as numbered text entries, for output exceeding one message."""
    market = MarketData(spark, data_dir)
    matches = _compute_matches(
        market, RunCalendar(market.schedule, periods), thresholds
    )
    return digest.digest_entries(matches, labels)


def resume_scheduled_runs(
    spark: SparkSession,
    data_dir: str,
    starts: Sequence[date | None] = BACKFILL_STOP_DATES,
    thresholds: Thresholds = Thresholds(),
    periods: Periods = Periods(),
    labels: DigestLabels = DigestLabels(),
    output: str | None = None,
) -> DataFrame:
    """Publish each scheduled date exactly once, resuming from the store's run log.

    Each item in ``starts`` is the exclusive stop date of a separate pass; None runs to the end.
    """
    market = MarketData(spark, data_dir)
    store = Store(spark, output)
    for start_no, stop_date in enumerate(starts, publishing.get_next_start_no(store)):
        publishing.publish_pending_dates(
            store, market, start_no, stop_date, thresholds, periods, labels
        )
    return publishing.read_run_log(store)


def screen_as_known(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = Thresholds(),
    periods: Periods = Periods(),
) -> DataFrame:
    """Return each run's point-in-time matches, excluding rows received after the run started."""
    market = MarketData(spark, data_dir)
    calendar = RunCalendar(market.schedule, periods)
    return as_known.screen_as_known(
        market.disclosures, market.bars, calendar, thresholds
    )
