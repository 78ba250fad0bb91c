"""Run the screen for every date in a schedule as one batch.

A company's figures only change between runs when a filing enters or leaves the current or prior
period, so they are computed once per validity interval and then exploded to run dates. Jobs that
need prices for only some companies filter out the other bars on read.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    last,
    lead,
    lit,
    max_by,
    sequence,
    unix_date,
    when,
)

from valuesift.config import CURRENT, PRIOR, Thresholds
from valuesift.functions.dates import is_in_dates
from valuesift.functions.metrics import (
    FUNDAMENTALS,
    METRICS,
    is_candidate,
    return_on_equity,
)
from valuesift.operators.calendar import RunCalendar
from valuesift.operators.filings import (
    ACTUALS,
    GROWTH_MEASURES,
    get_daily_values,
    with_growth,
)
from valuesift.operators.joins import lookup_join, prefilter
from valuesift.operators.listing import attach_names, attach_listing_column
from valuesift.operators.resends import get_latest_deliveries
from valuesift.operators.reshape import create_literal_df
from valuesift.operators.screening import (
    MATCH_COLUMNS,
    filter_by_valuation,
    with_ratios,
    with_criteria_flags,
)
from valuesift.operators.sessions import find_run_sessions, with_price
from valuesift.sources.scratch import materialize, materialize_and_measure

_BAR_KEYS = ["code", "session_date"]


def build_figure_intervals(disclosures: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Return figures valid from ``first_run`` to ``last_run`` for companies with a current filing.

    Filings are first reduced to one row per company and day, which bounds the window partitions.
    Each row then adds four boundary dates to the company's timeline: the run dates on which it
    enters or leaves each period. Each boundary takes the latest values filed within its periods.
    """
    age_ranges = {period: calendar.periods.ages(period) for period in (CURRENT, PRIOR)}
    boundary_ages = [
        age
        for min_age, max_age in age_ranges.values()
        for age in (min_age, max_age + 1)
    ]
    company_window = Window.partitionBy("code").orderBy("day_no")
    is_filing = col("age") == 0

    def get_latest_in_period(period: str, column: str) -> Column:
        min_age, max_age = age_ranges[period]
        filed_value = when(is_filing, col(column))
        return last(filed_value, ignorenulls=True).over(
            company_window.rangeBetween(-max_age, -min_age)
        )

    # No interval is longer than a period, so one that starts earlier cannot cover the first run.
    earliest_start = date_sub(lit(calendar.first_run), calendar.periods.window_days)
    interval_end = date_sub(lead("first_run").over(company_window), 1)
    intervals = (
        get_daily_values(
            disclosures.filter(calendar.covers("disc_date", CURRENT, PRIOR))
        )
        .withColumn("age", explode(lit([0, *boundary_ages])))
        .withColumn("first_run", date_add("disc_date", "age"))
        .filter(is_filing | col("first_run").between(earliest_start, calendar.last_run))
        .withColumn("day_no", unix_date("first_run"))
        .withColumns(
            {
                name: get_latest_in_period(CURRENT, name)
                for name in ("disc_date", *ACTUALS)
            }
            | {
                f"{name}_prev": get_latest_in_period(PRIOR, name)
                for name in GROWTH_MEASURES
            }
        )
        .filter(~is_filing)
        .withColumn("last_run", coalesce(interval_end, lit(calendar.last_run)))
        .filter(col("disc_date").isNotNull() & (col("first_run") <= col("last_run")))
        .withColumn("roe", return_on_equity())
    )
    return with_growth(intervals).select(
        "code", "first_run", "last_run", "eps", "bps", *FUNDAMENTALS
    )


def _explode_run_dates(
    intervals: DataFrame, bars: DataFrame, calendar: RunCalendar
) -> DataFrame:
    """Explode each interval to one row per ``run_date``, with that run's ``session_date``."""
    exploded = intervals.withColumn(
        "run_date", explode(sequence("first_run", "last_run"))
    )
    sessions = find_run_sessions(bars, calendar).items()
    runs = create_literal_df(
        bars.sparkSession, sessions, "run_date date, session_date date"
    )
    return exploded.join(calendar.broadcast(runs), "run_date")


def _filter_session_bars(bars: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Filter bars to the runs' session dates, so prices for other dates are not read."""
    sessions = sorted(set(find_run_sessions(bars, calendar).values()) - {None})
    session_bars = bars.filter(is_in_dates("bar_date", sessions))
    return session_bars.select(
        "code", col("bar_date").alias("session_date"), "seq", "c"
    )


def _with_all_prices(
    intervals: DataFrame, bars: DataFrame, calendar: RunCalendar
) -> DataFrame:
    """Co-partition intervals with their bars, then explode to run dates and add ``price``."""
    session_bars = with_price(_filter_session_bars(bars, calendar))
    prices, n_partitions = get_latest_deliveries(
        session_bars, "session_date", ["price"]
    )
    run_figures = _explode_run_dates(
        intervals.repartition(n_partitions, "code"), bars, calendar
    )
    return (
        prices.unionByName(run_figures, allowMissingColumns=True)
        .withColumn("price", F.max("price").over(Window.partitionBy(*_BAR_KEYS)))
        .filter(col("run_date").isNotNull())
    )


def _with_required_prices(
    intervals: DataFrame, bars: DataFrame, calendar: RunCalendar
) -> DataFrame:
    """Explode intervals to run dates and add ``price`` to the rows flagged as ``wanted``."""
    run_figures = _explode_run_dates(materialize(intervals), bars, calendar)
    session_bars = prefilter(
        _filter_session_bars(bars, calendar), run_figures.filter("wanted"), _BAR_KEYS
    )
    prices = (
        with_price(session_bars)
        .groupBy(*_BAR_KEYS)
        .agg(max_by("price", "seq").alias("price"))
    )
    # Force a sort-merge join: bars compress so well that Spark would broadcast a million prices.
    return run_figures.join(prices.hint("merge"), _BAR_KEYS, "left").withColumn(
        "price", when(col("wanted"), col("price"))
    )


def metric_history(
    disclosures: DataFrame,
    bars: DataFrame,
    calendar: RunCalendar,
    listing: DataFrame | None = None,
    thresholds: Thresholds = Thresholds(),
    price_if: Column | None = None,
) -> DataFrame:
    """Return metrics and ``passes`` for each run date and company with a current filing.

    The price comes from the company's last bar in the run's session. Missing inputs produce null
    metrics. If ``listing`` is provided, the output also includes ``sector_name``.

    Price lookups dominate the cost. ``price_if`` restricts them with a condition on ``roe`` and the
    two growth columns; rows that fail it are retained with a null price.
    """
    intervals = build_figure_intervals(disclosures, calendar)
    sector_cols = []
    if listing is not None:
        intervals = attach_listing_column(intervals, listing, "sector_name")
        sector_cols = ["sector_name"]
    if price_if is None:
        priced = _with_all_prices(intervals, bars, calendar)
    else:
        priced = _with_required_prices(
            intervals.withColumn("wanted", price_if), bars, calendar
        )
    return with_criteria_flags(with_ratios(priced), thresholds).select(
        "run_date", "code", *sector_cols, "session_date", "price", *METRICS, "passes"
    )


def compute_passing_history(
    disclosures: DataFrame,
    bars: DataFrame,
    calendar: RunCalendar,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return the rows of ``metric_history`` that pass the screen."""
    return metric_history(
        disclosures,
        bars,
        calendar,
        thresholds=thresholds,
        price_if=is_candidate(thresholds),
    ).filter("passes")


def screen_history(
    disclosures: DataFrame,
    bars: DataFrame,
    listing: DataFrame,
    calendar: RunCalendar,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return the single-date screen's rows for every run date; runs missing inputs yield none."""
    intervals = build_figure_intervals(disclosures, calendar).filter(
        is_candidate(thresholds)
    )
    candidates = materialize_and_measure(_explode_run_dates(intervals, bars, calendar))
    session_bars = _filter_session_bars(bars, calendar)
    if not candidates.is_small:
        session_bars = prefilter(session_bars, candidates.rows, _BAR_KEYS)
    priced = with_price(lookup_join(session_bars, candidates, _BAR_KEYS))
    matches = attach_names(filter_by_valuation(priced, thresholds), listing)
    return matches.select("run_date", *MATCH_COLUMNS)
