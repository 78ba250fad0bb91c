"""Point-in-time screening that excludes rows received after each run started."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc_nulls_last,
    col,
    collect_set,
    lead,
    max_by,
)

from valuesift.config import CURRENT, PRICE, PRIOR, Thresholds
from valuesift.functions.metrics import METRICS
from valuesift.operators.calendar import RunCalendar, get_requested_dates
from valuesift.operators.filings import ACTUALS, get_daily_values, compute_year_on_year
from valuesift.operators.joins import prefilter
from valuesift.operators.partitioning import estimate_num_partitions
from valuesift.operators.screening import filter_candidates, filter_by_valuation
from valuesift.operators.sessions import with_price
from valuesift.sources.scratch import materialize

_RUN_COLUMNS = ["run_id", "run_date", "started_at"]


def _build_daily_versions(
    disclosures: DataFrame, requested_dates: DataFrame, calendar: RunCalendar
) -> DataFrame:
    """Version each company's daily figures with a validity interval ``[seen_from, seen_until)``.

    Filings that first become visible to the same run are aggregated together, so a company has at
    most one row per day and run that reads that day, regardless of its filing count. Partitions are
    sized for the downstream join, which fans each day's filings out to the runs that read them.
    """
    rows_per_day = calendar.rows_per_day(disclosures, "disc_date", CURRENT, PRIOR)
    runs_per_day = requested_dates.groupBy("disc_date").count().collect()
    n_joined_rows = sum(
        rows_per_day.get(day, 0) * n_runs for day, n_runs in runs_per_day
    )
    run_starts = requested_dates.groupBy("disc_date").agg(
        collect_set("started_at").alias("starts")
    )
    seen_from = array_min(F.filter("starts", lambda start: start >= col("received_at")))
    filings = (
        disclosures.filter(calendar.covers("disc_date", CURRENT, PRIOR))
        .join(calendar.broadcast(run_starts), "disc_date")
        .withColumn("seen_from", seen_from)
    )
    version_window = Window.partitionBy("code", "disc_date").orderBy(
        asc_nulls_last("seen_from")
    )
    return (
        get_daily_values(filings, group=["seen_from"])
        .repartition(
            estimate_num_partitions(disclosures.sparkSession, n_joined_rows), "code"
        )
        .withColumns(
            {name: max_by(name, f"{name}_seq").over(version_window) for name in ACTUALS}
        )
        .withColumn("seen_until", lead("seen_from").over(version_window))
    )


def _compute_run_figures(disclosures: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Apply ``compute_year_on_year`` per ``run_id``, with no shuffle after the per-run fan-out."""
    requested_dates = get_requested_dates(
        calendar.schedule.select(*_RUN_COLUMNS), calendar.periods, CURRENT, PRIOR
    )
    requested_dates = requested_dates.withColumnsRenamed(
        {"purpose": "period", "request_date": "disc_date"}
    )
    started_at = col("started_at")
    seen_until = col("seen_until")
    visible_versions = (
        _build_daily_versions(disclosures, requested_dates, calendar)
        .join(calendar.broadcast(requested_dates), "disc_date")
        .filter(
            (col("seen_from") <= started_at)
            & (seen_until.isNull() | (started_at < seen_until))
        )
    )
    return compute_year_on_year(visible_versions, ["run_id"], order=["disc_date"])


def _get_session_bars(bars: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Return, per ``run_id``, the bars received by run start for the latest day that had any."""
    bars_in_range = bars.filter(calendar.covers("bar_date", PRICE))
    is_visible = col("received_at") <= col("started_at")
    requested_dates = get_requested_dates(
        calendar.schedule.select(*_RUN_COLUMNS), calendar.periods, PRICE
    )
    sessions = (
        bars_in_range.groupBy(col("bar_date").alias("request_date"))
        .agg(F.min("received_at").alias("received_at"))
        .join(calendar.broadcast(requested_dates), "request_date")
        .filter(is_visible)
        .groupBy(*_RUN_COLUMNS)
        .agg(F.max("request_date").alias("bar_date"))
    )
    return with_price(
        bars_in_range.join(calendar.broadcast(sessions), "bar_date").filter(is_visible)
    )


def screen_as_known(
    disclosures: DataFrame,
    bars: DataFrame,
    calendar: RunCalendar,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return the passing companies per ``run_id``, using only rows received by the run's start."""
    join_keys = ["run_id", "code"]
    candidates = materialize(
        filter_candidates(_compute_run_figures(disclosures, calendar), thresholds)
    )
    prices = (
        prefilter(_get_session_bars(bars, calendar), candidates, join_keys)
        .groupBy(*join_keys)
        .agg(
            F.max("run_date").alias("run_date"),
            F.max("bar_date").alias("session_date"),
            max_by("price", "seq").alias("price"),
        )
    )
    return filter_by_valuation(candidates.join(prices, join_keys), thresholds).select(
        *join_keys, "run_date", "session_date", "price", *METRICS
    )
