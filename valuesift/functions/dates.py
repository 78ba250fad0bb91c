"""Date expressions that are independent of the session time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_format,
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    lit,
    month,
    pmod,
    sequence,
    timestamp_micros,
    transform,
    trunc,
    unix_micros,
    unix_seconds,
    weekday,
    when,
    year,
)

from valuesift.config import Periods

_MICROS_PER_MINUTE = 60_000_000
_SECONDS_PER_DAY = 86_400


def is_weekday(date_col: Column) -> Column:
    """Return whether the date falls on Monday to Friday, including holidays."""
    return weekday(date_col) < 5


def in_period(
    date_col: Column, run_date: Column, purpose: str, periods: Periods
) -> Column:
    """Return whether the date is a weekday in the run's window for ``purpose``.

    A literal run date allows predicate pushdown.
    """
    min_age, max_age = periods.ages(purpose)
    return date_col.between(
        date_sub(run_date, max_age), date_sub(run_date, min_age)
    ) & is_weekday(date_col)


def is_in_dates(col_name: str, dates: Iterable[date]) -> Column:
    """Build an IN predicate for the dates. Unlike ``isin``, this avoids a JVM call per value."""
    date_literals = ", ".join(f"DATE'{value.isoformat()}'" for value in dates)
    return expr(f"{col_name} IN ({date_literals})") if date_literals else lit(False)


def date_key(date_col: Column) -> Column:
    """Format the date as the yyyyMMdd key used in feed requests."""
    return date_format(date_col, "yyyyMMdd")


def month_start(date_col: Column) -> Column:
    """Truncate the date to the first day of its month."""
    return trunc(date_col, "month")


def month_sequence(start_month: Column, end_month: Column) -> Column:
    """Return an array of month-start dates between two month-start dates, inclusive."""
    month_diff = (
        (year(end_month) - year(start_month)) * 12
        + month(end_month)
        - month(start_month)
    )
    return transform(
        sequence(lit(0), month_diff), lambda offset: add_months(start_month, offset)
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null for invalid input."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def utc_date(timestamp: Column) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def minute_start(timestamp: Column) -> Column:
    """Truncate the timestamp to the minute."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(_MICROS_PER_MINUTE)))
