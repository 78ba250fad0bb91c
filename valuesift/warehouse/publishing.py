"""Publish matches and messages by run date. Each date's outputs are committed atomically."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, left, length, lit

from valuesift.config import DigestLabels, Periods, Thresholds
from valuesift.operators.calendar import RunCalendar
from valuesift.operators.checks import OK, check_run_inputs
from valuesift.operators.digest import digest, build_run_digests
from valuesift.operators.history import screen_history
from valuesift.sources.scratch import materialize
from valuesift.sources.store import Store, Table
from valuesift.sources.tables import MarketData
from valuesift.warehouse.merging import collect_distinct_values

logger = logging.getLogger(__name__)

METRICS_SCHEMA = "price double, per double, pbr double, roe double, sales_growth double, op_growth double"
MATCHES = Table(
    "matches",
    f"run_date date, code string, company_name string, {METRICS_SCHEMA}",
    partition="run_date",
)
DIGESTS = Table(
    "digests", "run_date date, body string", partition="run_date", file_format="text"
)
RUNS = Table("runs", "run_date date, status string, n_matches bigint, start_no int")


def publish(
    store: Store,
    matches: DataFrame,
    run_date: date,
    labels: DigestLabels = DigestLabels(),
) -> None:
    """Write a run's matches and message, overwriting any previous output for that date."""
    with store.transaction() as txn:
        txn.replace_partition(MATCHES, run_date, matches)
        message = digest(txn.read_written(MATCHES), labels)
        txn.replace_partition(DIGESTS, run_date, message)


def _read_messages(store: Store, run_dates: Sequence[date] | None = None) -> DataFrame:
    """Read the stored messages, stripping each text file's trailing newline."""
    body = left("body", length("body") - 1)
    return store.read(DIGESTS, run_dates).withColumn("body", body)


def read_published_summary(
    store: Store, run_dates: Sequence[date] | None = None
) -> DataFrame:
    """Read back the match count, distinct code count and message for each published date."""
    counts = (
        store.read(MATCHES, run_dates)
        .groupBy("run_date")
        .agg(count("*").alias("n_matches"), count_distinct("code").alias("n_codes"))
    )
    return counts.join(_read_messages(store, run_dates), "run_date", "right").fillna(0)


def get_next_start_no(store: Store) -> int:
    """Return the next job attempt number: the highest recorded ``start_no`` plus one."""
    return (store.read(RUNS).agg(F.max("start_no")).first()[0] or 0) + 1


def publish_pending_dates(
    store: Store,
    market: MarketData,
    start_no: int,
    before: date | None = None,
    thresholds: Thresholds = Thresholds(),
    periods: Periods = Periods(),
    labels: DigestLabels = DigestLabels(),
    dates_per_commit: int = 183,
) -> None:
    """Publish all unprocessed scheduled dates, optionally only those earlier than ``before``.

    Dates are screened in batches, oldest first. Each batch commits its matches, messages and run
    log entries atomically, so an interruption loses only uncommitted work and a restart creates no
    duplicate messages. A date that fails input validation is recorded with a status but no message.
    """
    pending_runs = market.schedule.join(store.read(RUNS), "run_date", "left_anti")
    if before:
        pending_runs = pending_runs.filter(col("run_date") < before)
    pending_dates = sorted(collect_distinct_values(pending_runs, "run_date"))
    for offset in range(0, len(pending_dates), dates_per_commit):
        run_dates = pending_dates[offset : offset + dates_per_commit]
        in_batch = col("run_date").between(run_dates[0], run_dates[-1])
        calendar = RunCalendar(materialize(pending_runs.filter(in_batch)), periods)
        checks = check_run_inputs(market.disclosures, market.bars, calendar)
        matches = screen_history(
            market.disclosures, market.bars, market.listing, calendar, thresholds
        )
        with store.transaction() as txn:
            txn.replace(MATCHES, matches, run_dates)
            stored_matches = txn.read(MATCHES, run_dates)
            runs = materialize(
                build_run_digests(checks, stored_matches, ["run_date"], labels)
            )
            txn.replace(DIGESTS, runs.filter(col("status") == OK), run_dates)
            txn.append(RUNS, runs.withColumn("start_no", lit(start_no)))
        logger.info("finished the run dates from %s to %s", run_dates[0], run_dates[-1])


def read_run_log(store: Store) -> DataFrame:
    """Return the status, match count, message and job attempt number per processed run date."""
    return (
        store.read(RUNS)
        .join(_read_messages(store), "run_date", "left")
        .select("run_date", "status", "n_matches", "body", "start_no")
    )
