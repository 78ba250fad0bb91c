"""Configuration for screening thresholds, date windows and digest labels."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column

# Jobs default to this date and never read the system clock, so results are reproducible.
DEFAULT_RUN_DATE = date(2024, 8, 14)

# Each purpose identifies a date window: current filings, prior-year filings or the price lookback.
CURRENT = "current"
PRIOR = "prior"
PRICE = "price"
PURPOSES = (CURRENT, PRIOR, PRICE)


@dataclass(frozen=True)
class Thresholds:
    """Inclusive thresholds for the five screening criteria; the three minimums are percentages.

    Pass a Column to use a different threshold for each row.
    """

    per_max: float | Column = 20.0
    pbr_max: float | Column = 3.0
    roe_min: float | Column = 10.0
    sales_growth_min: float | Column = 10.0
    op_growth_min: float | Column = 10.0

    def __post_init__(self):
        # Stores compare settings as strings, so 20 and 20.0 must serialize identically.
        for name, threshold in vars(self).items():
            if isinstance(threshold, int):
                object.__setattr__(self, name, float(threshold))


@dataclass(frozen=True)
class Periods:
    """Offsets and lengths, in days, that define a run's input date windows.

    The feed lags by ``delay_days``, so the anchor date is that many days before the run date. The
    current filing window covers the ``window_days`` before the anchor, and the prior window is
    exactly ``shift_days`` earlier, regardless of leap years. The price window covers
    ``lookback_days`` up to and including the anchor.
    """

    delay_days: int = 90
    shift_days: int = 365
    window_days: int = 30
    lookback_days: int = 30

    def __post_init__(self):
        if (
            self.delay_days < 0
            or min(self.shift_days, self.window_days, self.lookback_days) < 1
        ):
            raise ValueError(
                f"the delay cannot be negative nor another count below 1: {self}"
            )

    def anchor_age(self, purpose: str) -> int:
        """Return the number of days between the window's anchor date and the run date."""
        return self.delay_days + (self.shift_days if purpose == PRIOR else 0)

    def days_back(self, purpose: str) -> tuple[int, int]:
        """Return the window's minimum and maximum offsets in days before its anchor date."""
        return (
            (0, self.lookback_days - 1) if purpose == PRICE else (1, self.window_days)
        )

    def ages(self, purpose: str) -> tuple[int, int]:
        """Return the window's minimum and maximum offsets in days before the run date."""
        min_offset, max_offset = self.days_back(purpose)
        return (
            self.anchor_age(purpose) + min_offset,
            self.anchor_age(purpose) + max_offset,
        )

    def span(self, purpose: str, run_date: date) -> tuple[date, date]:
        """Return the window's inclusive start and end dates for a run."""
        min_age, max_age = self.ages(purpose)
        return run_date - timedelta(max_age), run_date - timedelta(min_age)

    def days(self, purpose: str, run_date: date) -> list[date]:
        """Return all dates in ``span``, newest first."""
        min_age, max_age = self.ages(purpose)
        return [run_date - timedelta(age) for age in range(min_age, max_age + 1)]


@dataclass(frozen=True)
class DigestLabels:
    """Labels for the daily digest. Defaults use the Japanese wording familiar to its readers."""

    title: str = "【割安成長株スクリーニング】"
    count_unit: str = "銘柄"
    no_matches: str = "本日の該当銘柄なし"
    currency: str = "¥"
    sales_growth: str = "売上成長"
    op_growth: str = "営業利益成長"
