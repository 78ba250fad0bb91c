"""Determine which dates each scheduled run reads.

Enumerating the dates turns "filings of the 30 days before each run" from a range join into an
equi-join on the date, against a table that scales with the schedule rather than the market data.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    explode,
    inline,
    lit,
    sequence,
    struct,
)

from valuesift.config import PURPOSES, Periods
from valuesift.functions.dates import date_key, is_weekday
from valuesift.functions.metrics import any_of

MAX_BROADCAST_REQUESTS = 1_000_000


def get_requested_dates(runs: DataFrame, periods: Periods, *purposes: str) -> DataFrame:
    """Return one row per run, purpose and requested weekday. Defaults to all purposes."""
    lookbacks = [
        struct(
            lit(purpose).alias("purpose"),
            date_sub("run_date", periods.anchor_age(purpose)).alias("anchor"),
            sequence(*map(lit, periods.days_back(purpose))).alias("offsets"),
        )
        for purpose in purposes or PURPOSES
    ]
    request_date = date_sub("anchor", "days_back")
    return (
        runs.select("*", inline(array(*lookbacks)))
        .withColumn("days_back", explode("offsets"))
        .filter(is_weekday(request_date))
        .select(
            *runs.columns,
            "purpose",
            request_date.alias("request_date"),
            "anchor",
            "days_back",
            date_key(request_date).alias("date_key"),
        )
    )


class RunCalendar:
    """Run dates and date filters for a schedule, which is any table with a ``run_date`` column."""

    def __init__(self, schedule: DataFrame, periods: Periods = Periods()):
        self.schedule = schedule
        self.periods = periods
        self.run_dates = schedule.select("run_date").distinct()
        run_counts = dict(schedule.groupBy("run_date").count().dropna().collect())
        self.n_runs = sum(run_counts.values())
        self.dates = sorted(run_counts)
        self.first_run = min(run_counts, default=None)
        self.last_run = max(run_counts, default=None)
        self._rows_per_day = {}

    def broadcast(self, df: DataFrame) -> DataFrame:
        """Broadcast a table with at most one row per run and date, if the schedule is small."""
        dates_per_run = 2 * self.periods.window_days + self.periods.lookback_days
        can_broadcast = self.n_runs * dates_per_run <= MAX_BROADCAST_REQUESTS
        return F.broadcast(df) if can_broadcast else df

    def near_runs(self, day: str, *age_ranges: tuple[int, int]) -> Column:
        """Build a scan filter for dates within any (min, max) range of days before a run.

        Overlapping ranges are merged, and gaps between distant runs are excluded.
        """
        spans = [
            (run - timedelta(hi), run - timedelta(lo))
            for run in self.dates
            for lo, hi in age_ranges
        ]
        merged = []
        for start, end in sorted(spans):
            if merged and start <= merged[-1][1] + timedelta(1):
                start = merged[-1][0]
                end = max(merged.pop()[1], end)
            merged.append((start, end))
        return any_of([lit(False), *(col(day).between(*span) for span in merged)])

    def covers(self, day: str, *purposes: str) -> Column:
        """Build a scan filter for the weekdays that any run needs for the given purposes."""
        return self.near_runs(day, *map(self.periods.ages, purposes)) & is_weekday(
            col(day)
        )

    def rows_per_day(self, df: DataFrame, day: str, *purposes: str) -> dict[date, int]:
        """Return the row count for each covered date that has data. Results are cached."""
        cache_key = df, day, purposes
        if cache_key not in self._rows_per_day:
            counts = df.filter(self.covers(day, *purposes)).groupBy(day).count()
            self._rows_per_day[cache_key] = dict(counts.collect())
        return self._rows_per_day[cache_key]

    def requests(self, *purposes: str) -> DataFrame:
        """Apply ``get_requested_dates`` to the distinct run dates."""
        return get_requested_dates(self.run_dates, self.periods, *purposes)
