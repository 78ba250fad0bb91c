"""Input validation that distinguishes runs with missing data from runs with no matches."""

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from valuesift.config import CURRENT, PRICE, PRIOR, Periods
from valuesift.errors import MissingInputError
from valuesift.functions.dates import in_period
from valuesift.functions.metrics import any_of
from valuesift.operators.calendar import RunCalendar
from valuesift.operators.reshape import create_literal_df
from valuesift.operators.sessions import find_run_sessions

OK = "ok"
# Run status for each missing input, in validation order.
MISSING_INPUT_STATUSES = {
    CURRENT: "no_current_filings",
    PRIOR: "no_prior_filings",
    PRICE: "no_prices",
}


def _missing_input_error(
    purpose: str, run_date: date, periods: Periods
) -> MissingInputError:
    start, end = periods.span(purpose, run_date)
    detail = (
        f"the run of {run_date} found no rows on the weekdays from {start} to {end}"
    )
    return MissingInputError(MISSING_INPUT_STATUSES[purpose], detail)


class RunInputs(NamedTuple):
    """A run's price session date, that session's bar count, and the listing's row count."""

    session: date
    n_bars: int
    n_listed: int


def require_inputs(
    disclosures: DataFrame,
    bars: DataFrame,
    listing: DataFrame,
    run_date: date,
    periods: Periods,
    filing_periods: Sequence[str] = (CURRENT, PRIOR),
) -> RunInputs:
    """Count a run's inputs by date in one job; raise ``MissingInputError`` if any is missing."""

    def select_dates(
        df: DataFrame, date_col: str, purposes: Sequence[str]
    ) -> DataFrame:
        filters = (
            in_period(col(date_col), lit(run_date), p, periods) for p in purposes
        )
        return df.filter(any_of(filters)).select(
            lit(date_col).alias("kind"), col(date_col).alias("day")
        )

    inputs = (
        select_dates(disclosures, "disc_date", filing_periods)
        .union(select_dates(bars, "bar_date", [PRICE]))
        .union(listing.select(lit("listing"), lit(None)))
    )
    counts = {
        (kind, day): n
        for kind, day, n in inputs.groupBy("kind", "day").count().collect()
    }

    def require_latest_date(kind: str, purpose: str) -> date:
        for day in periods.days(purpose, run_date):
            if (kind, day) in counts:
                return day
        raise _missing_input_error(purpose, run_date, periods)

    for period in filing_periods:
        require_latest_date("disc_date", period)
    session = require_latest_date("bar_date", PRICE)
    return RunInputs(
        session, counts["bar_date", session], counts.get(("listing", None), 0)
    )


def input_failure_reason() -> Column:
    """Derive the failure status from ``n_current``, ``n_prior`` and ``session_date``, or null."""
    return (
        when(col("n_current") == 0, MISSING_INPUT_STATUSES[CURRENT])
        .when(col("n_prior") == 0, MISSING_INPUT_STATUSES[PRIOR])
        .when(col("session_date").isNull(), MISSING_INPUT_STATUSES[PRICE])
    )


def check_run_inputs(
    disclosures: DataFrame, bars: DataFrame, calendar: RunCalendar
) -> DataFrame:
    """Return the filing and bar counts, price session and ``status`` for each run date."""
    filing_counts = calendar.rows_per_day(disclosures, "disc_date", CURRENT, PRIOR)
    bar_counts = calendar.rows_per_day(bars, "bar_date", PRICE)
    periods = calendar.periods
    rows = [
        (
            run,
            run - timedelta(periods.delay_days),
            *(
                sum(filing_counts.get(day, 0) for day in periods.days(p, run))
                for p in (CURRENT, PRIOR)
            ),
            session,
            bar_counts.get(session, 0),
        )
        for run, session in find_run_sessions(bars, calendar).items()
    ]
    schema = (
        "run_date date, anchor date, n_current bigint, n_prior bigint, session_date date, "
        "n_bars bigint"
    )
    input_counts = create_literal_df(bars.sparkSession, rows, schema)
    return input_counts.withColumn("status", input_failure_reason().otherwise(OK))
