"""Streaming screening jobs: live matches for one run date, and alerts on incoming prices."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from valuesift.config import DEFAULT_RUN_DATE, PRICE, Periods, Thresholds
from valuesift.functions.dates import in_period, is_weekday, month_start
from valuesift.operators import filings
from valuesift.operators.joins import lookup_join
from valuesift.operators.screening import filter_candidates, filter_by_valuation
from valuesift.operators.sessions import with_price
from valuesift.sources.scratch import materialize
from valuesift.sources.store import Store, Table, Transaction
from valuesift.sources.tables import DAILY_BARS, DISCLOSURES, MarketData, union_batches
from valuesift.streaming.runner import (
    TriggerConfig,
    code_bucket,
    require_same_settings,
    run_stream_to_table,
    read_matching_days,
)
from valuesift.warehouse.merging import upsert
from valuesift.warehouse.publishing import METRICS_SCHEMA

COMPANIES = Table(
    "live_companies",
    "code string, sales double, op double, eps double, bps double, sales_prev double, "
    "op_prev double, session_date date, price double, bucket int",
    partition="bucket",
)
LIVE_MATCHES = Table(
    "live_matches",
    f"code string, session_date date, {METRICS_SCHEMA}, bucket int",
    partition="bucket",
)
WATCH_LIST = Table("watch_list", "code string, eps double, bps double")
ALERTS = Table(
    "alert_outbox",
    "code string, bar_date date, eps double, bps double, month date",
    partition="month",
)


def stream_screen(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    thresholds: Thresholds = Thresholds(),
    periods: Periods = Periods(),
    pace: TriggerConfig = TriggerConfig(),
    output: str | None = None,
) -> DataFrame:
    """Incrementally update one run date's matches as its filings and prices arrive.

    The state holds one row per code with its latest financials and bar. The trading session is the
    latest date across those rows, including the row with a null code. A micro-batch rewrites only
    the buckets of its own codes, unless it advances the session, which affects every code's price.
    """

    def write_matches(txn: Transaction, batch_df: DataFrame) -> None:
        updates = materialize(batch_df.withColumn("bucket", code_bucket()))
        bucket_sessions = dict(
            updates.groupBy("bucket")
            .agg(F.max("session_date").cast("string"))
            .collect()
        )
        upsert(txn, COMPANIES, updates, ["code"])
        previous_session = txn.notes.get(COMPANIES.name, {}).get("session")
        session = max(
            filter(None, [previous_session, *bucket_sessions.values()]), default=None
        )
        txn.notes[COMPANIES.name] = {"session": session}
        buckets = list(bucket_sessions) if session == previous_session else None
        in_session = col("session_date") == lit(session).cast("date")
        priced = txn.read(COMPANIES, buckets).filter(
            col("code").isNotNull() & in_session
        )
        candidates = filter_candidates(filings.with_growth(priced), thresholds)
        txn.replace(LIVE_MATCHES, filter_by_valuation(candidates, thresholds), buckets)

    market = MarketData(spark, data_dir)
    filings_stream = market.stream(DISCLOSURES, pace.files_per_batch)
    financials = filings.parse_measures(
        filings.filter_to_periods(filings_stream, lit(run_date), periods)
    )
    in_price_period = in_period(col("bar_date"), lit(run_date), PRICE, periods)
    prices = with_price(
        market.stream(DAILY_BARS, pace.files_per_batch).filter(in_price_period)
    )
    companies = (
        union_batches([financials, prices.select("seq", "code", "bar_date", "price")])
        .groupBy("code")
        .agg(
            *filings.period_aggregates(),
            F.max("bar_date").alias("session_date"),
            max_by("price", struct("bar_date", "seq")).alias("price"),
        )
    )
    store = Store(spark, output)
    settings = (run_date, thresholds, periods)
    matches = run_stream_to_table(
        store, LIVE_MATCHES, companies, write_matches, pace, "update", settings
    )
    return matches.drop("bucket")


def stream_price_alerts(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    thresholds: Thresholds = Thresholds(),
    periods: Periods = Periods(),
    pace: TriggerConfig = TriggerConfig(),
    output: str | None = None,
) -> DataFrame:
    """Emit one alert for each day a profitable, growing company meets the valuation thresholds.

    The watch list is computed for the run date and persisted on first startup. It then stays fixed,
    so late-arriving filings cannot make a restart inconsistent with alerts already sent.
    """

    def append_alerts(txn: Transaction, batch_df: DataFrame) -> None:
        watched_bars = lookup_join(with_price(batch_df), txn.read(WATCH_LIST), ["code"])
        matches = filter_by_valuation(watched_bars, thresholds)
        alerts = matches.select("code", "bar_date", "eps", "bps").distinct()
        existing_alerts = read_matching_days(txn, ALERTS, batch_df, "bar_date")
        new_alerts = alerts.join(existing_alerts, ["code", "bar_date"], "left_anti")
        txn.append(ALERTS, new_alerts.withColumn("month", month_start(col("bar_date"))))

    market = MarketData(spark, data_dir)
    store = Store(spark, output)
    settings = run_date, thresholds, periods
    require_same_settings(store, WATCH_LIST, settings)
    if not store.has(WATCH_LIST):
        financials = filings.period_growth(market.disclosures, run_date, periods)
        with store.transaction() as txn:
            txn.notes[WATCH_LIST.name] = {"settings": repr(settings)}
            txn.append(WATCH_LIST, filter_candidates(financials, thresholds))
    bar_date = col("bar_date")
    anchor_date = run_date - timedelta(periods.delay_days)
    bars = market.stream(DAILY_BARS, pace.files_per_batch).filter(
        is_weekday(bar_date) & (bar_date > anchor_date)
    )
    closes = bars.select("code", "bar_date", "c")
    return run_stream_to_table(store, ALERTS, closes, append_alerts, pace).drop("month")
