"""Shared input DataFrames for research jobs."""

from pyspark.sql import Column, DataFrame

from valuesift.config import Periods, Thresholds
from valuesift.operators.calendar import RunCalendar
from valuesift.operators.checks import check_run_inputs
from valuesift.operators.history import metric_history, compute_passing_history
from valuesift.operators.prices import GRACE_DAYS, HOLDING_DAYS, forward_returns
from valuesift.sources.tables import MarketData


class Study:
    """Builds research DataFrames by screening a market on every scheduled run date."""

    def __init__(
        self,
        market: MarketData,
        thresholds: Thresholds = Thresholds(),
        periods: Periods = Periods(),
    ):
        self.market = market
        self.calendar = RunCalendar(self.market.schedule, periods)
        self.thresholds = thresholds
        self._inputs = self.market.disclosures, self.market.bars, self.calendar

    def checks(self) -> DataFrame:
        """Return one row per run date with the ``status`` of its inputs."""
        return check_run_inputs(*self._inputs)

    def metrics(self, price_if: Column | None = None) -> DataFrame:
        """Return one row of metrics per run date and filing company; see ``metric_history``."""
        return metric_history(
            *self._inputs, thresholds=self.thresholds, price_if=price_if
        )

    def passing(self) -> DataFrame:
        """Return the ``metrics`` rows that meet the thresholds."""
        return compute_passing_history(*self._inputs, self.thresholds)

    def sector_metrics(self) -> DataFrame:
        """Return ``metrics`` with each company's ``sector_name``."""
        return metric_history(*self._inputs, self.market.listing, self.thresholds)

    def held_bars(self) -> DataFrame:
        """Return the bars in each run's holding period; splits outside it do not affect returns."""
        in_holding_period = self.calendar.near_runs(
            "bar_date", (-HOLDING_DAYS - GRACE_DAYS, 0)
        )
        return self.market.bars.filter(in_holding_period)

    def returns(self, metrics: DataFrame) -> DataFrame:
        """Add the four-week forward return to ``metrics``, dropping rows without one."""
        return forward_returns(metrics, self.held_bars())
