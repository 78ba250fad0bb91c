"""Incrementally refresh the match history when late filings and price corrections arrive."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros, when

from valuesift.config import CURRENT, PRICE, PRIOR, Thresholds
from valuesift.functions.dates import is_in_dates
from valuesift.functions.metrics import METRICS
from valuesift.operators.calendar import RunCalendar
from valuesift.operators.history import compute_passing_history
from valuesift.operators.sessions import find_run_sessions
from valuesift.sources.scratch import materialize
from valuesift.sources.store import Store, Table
from valuesift.warehouse.merging import collect_distinct_values
from valuesift.warehouse.publishing import METRICS_SCHEMA

HISTORY = Table(
    "match_history",
    f"run_date date, code string, {METRICS_SCHEMA}",
    partition="run_date",
)
# The run dates that the history covers, including those without matches.
COVERED_RUNS = Table("covered_runs", "run_date date")


def _filter_received_after(rows: DataFrame, micros: int) -> DataFrame:
    return rows.filter(col("received_at") > timestamp_micros(lit(micros)))


def _get_high_watermark(rows: DataFrame, known: int) -> int:
    """Return the latest ``received_at`` in microseconds, reading only rows after ``known``."""
    return (
        _filter_received_after(rows, known)
        .agg(F.max(unix_micros("received_at")))
        .first()[0]
        or known
    )


def find_affected_runs(
    new_filings: DataFrame, new_bars: DataFrame, bars: DataFrame, calendar: RunCalendar
) -> set[date]:
    """Return run dates with a new filing in either period or a new bar in their trading session.

    This also covers runs whose session changes, since it can only move to a date with new bars.
    """
    filing_counts = calendar.rows_per_day(new_filings, "disc_date", CURRENT, PRIOR)
    bar_counts = calendar.rows_per_day(new_bars, "bar_date", PRICE)
    return {
        run_date
        for run_date, session in find_run_sessions(bars, calendar).items()
        if session in bar_counts
        or any(
            filing_counts.keys() & calendar.periods.days(period, run_date)
            for period in (CURRENT, PRIOR)
        )
    }


def refresh_history(
    store: Store,
    disclosures: DataFrame,
    bars: DataFrame,
    calendar: RunCalendar,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Refresh the history to equal a full recomputation, and return each match's change type.

    The store tracks the settings and a high watermark per source table. If the settings are
    unchanged, only run dates that are newly scheduled or affected by new data are computed.
    Otherwise, all dates are. Dates that are no longer scheduled are deleted from the history.
    """
    settings = repr((thresholds, calendar.periods))
    metadata = store.notes.get(HISTORY.name, {})
    covered_dates = set(collect_distinct_values(store.read(COVERED_RUNS), "run_date"))
    scheduled_dates = set(calendar.dates)
    watermarks = metadata.get("last_arrivals", [0, 0])
    sources = (disclosures, bars)
    stale_dates = scheduled_dates
    if metadata.get("settings") == settings:
        affected_dates = find_affected_runs(
            *map(_filter_received_after, sources, watermarks), bars, calendar
        )
        stale_dates = affected_dates | (scheduled_dates - covered_dates)
    dates_to_replace = stale_dates | (covered_dates - scheduled_dates)
    old_df = materialize(store.read(HISTORY, dates_to_replace))
    refresh_calendar = RunCalendar(
        calendar.schedule.filter(is_in_dates("run_date", stale_dates)), calendar.periods
    )
    with store.transaction() as txn:
        txn.replace(
            HISTORY,
            compute_passing_history(disclosures, bars, refresh_calendar, thresholds),
            dates_to_replace,
        )
        txn.replace(COVERED_RUNS, calendar.run_dates)
        new_watermarks = list(map(_get_high_watermark, sources, watermarks))
        txn.notes[HISTORY.name] = {
            "settings": settings,
            "last_arrivals": new_watermarks,
        }
    unchanged_df = store.read(HISTORY, scheduled_dates - stale_dates).withColumn(
        "change", lit("same")
    )
    return diff_histories(old_df, store.read(HISTORY, stale_dates)).unionByName(
        unchanged_df
    )


def diff_histories(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the ``change`` type and new values for each run date and code in either history."""
    join_keys = ["run_date", "code"]
    values = struct("price", *METRICS)
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(col("old") != col("new"), "updated")
        .otherwise("same")
    )
    return (
        old_df.select(*join_keys, values.alias("old"))
        .join(new_df.select(*join_keys, values.alias("new")), join_keys, "full")
        .select(*join_keys, change_type.alias("change"), "new.*")
    )
