"""Resolve a run's price session: the latest weekday in its search range with at least one bar.

The session date applies to the whole market. A company with no bar on that date does not fall back
to an earlier price, and a date qualifies even if none of its prices can be parsed.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from valuesift.config import PRICE, Periods
from valuesift.functions.dates import in_period
from valuesift.functions.numbers import parse_number
from valuesift.operators.calendar import RunCalendar


def with_price(bars: DataFrame) -> DataFrame:
    """Add ``price``: the raw close parsed as a number, or null if it is unparseable."""
    return bars.withColumn("price", parse_number(col("c")))


def find_session(
    bars: DataFrame, run_date: date, periods: Periods = Periods()
) -> date | None:
    """Return the run's session date, if any. Only the date column is scanned."""
    bars_in_range = bars.filter(
        in_period(col("bar_date"), lit(run_date), PRICE, periods)
    )
    return bars_in_range.agg(F.max("bar_date")).first()[0]


def get_session_bars(bars: DataFrame, session_date: date | None) -> DataFrame:
    """Return one session's bars with parsed prices. The date filter is pushed down to the scan."""
    return with_price(bars.filter(col("bar_date") == lit(session_date))).select(
        col("bar_date").alias("session_date"), "seq", "code", "price"
    )


def get_closing_prices(
    bars: DataFrame, run_date: date, periods: Periods = Periods()
) -> DataFrame:
    """Return the ``price`` of each code's latest bar in the run's session, even if it is null."""
    session_bars = get_session_bars(bars, find_session(bars, run_date, periods))
    return session_bars.groupBy("code").agg(max_by("price", "seq").alias("price"))


def find_run_sessions(
    bars: DataFrame, calendar: RunCalendar
) -> dict[date, date | None]:
    """Map each run date to its session date, or ``None`` if it has no session."""
    trading_days = calendar.rows_per_day(bars, "bar_date", PRICE)
    return {
        run: next(
            (day for day in calendar.periods.days(PRICE, run) if day in trading_days),
            None,
        )
        for run in calendar.dates
    }
