"""Figures by fiscal period: quarters, trailing twelve months (TTM), forecasts and restatements.

Filings report sales, profit and earnings as fiscal year-to-date (YTD) totals. Non-finite values are
ignored. Windows partitioned by company run on one row per fiscal period, never on raw filings.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lead,
    lit,
    max_by,
    min_by,
    replace,
    struct,
    when,
)

from valuesift.config import Periods, Thresholds
from valuesift.functions.metrics import METRICS, meets_thresholds
from valuesift.functions.numbers import finite_or_null, growth_pct
from valuesift.operators.filings import (
    ACTUALS,
    FILING_ORDER,
    FORECASTS,
    GROWTH_MEASURES,
    last_non_null,
    parse_measures,
)
from valuesift.operators.ordering import with_previous
from valuesift.operators.reshape import unpivot
from valuesift.operators.screening import filter_candidates, filter_by_valuation
from valuesift.operators.sessions import get_closing_prices

QUARTER_KEYS = ["code", "fiscal_year", "fiscal_quarter"]
_CUMULATIVE_MEASURES = ("sales", "op", "eps")


def _quarter_no() -> Column:
    """Return a continuous quarter index, so Q4 directly precedes Q1 of the next fiscal year."""
    return col("fiscal_year").cast("long") * 4 + col("fiscal_quarter")


def _company_quarter_window() -> WindowSpec:
    return Window.partitionBy("code").orderBy("quarter_no")


def _lag_quarters(column: Column | str, quarters: int) -> Column:
    """Return the company's value exactly ``quarters`` quarters earlier, or null if missing."""
    return F.max(column).over(
        _company_quarter_window().rangeBetween(-quarters, -quarters)
    )


def parse_finite_measures(filings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Apply ``parse_measures`` and replace infinite values with null."""
    parsed = parse_measures(filings, measures)
    return parsed.withColumns(
        {measure: finite_or_null(col(measure)) for measure in measures}
    )


def get_quarterly_filings(disclosures: DataFrame) -> DataFrame:
    """Return filings with a company code, a disclosure date and a valid fiscal period."""
    complete_filings = disclosures.dropna(subset=["code", "disc_date", "fiscal_year"])
    return complete_filings.filter(col("fiscal_quarter").between(1, 4))


def get_reported_quarters(disclosures: DataFrame) -> DataFrame:
    """Return the first filing date and latest reported figures per company and fiscal quarter."""
    return (
        parse_finite_measures(get_quarterly_filings(disclosures), ACTUALS)
        .groupBy(*QUARTER_KEYS)
        .agg(
            F.min("disc_date").alias("first_date"),
            *[
                last_non_null(measure).alias(f"ytd_{measure}")
                for measure in _CUMULATIVE_MEASURES
            ],
            last_non_null("bps").alias("bps"),
        )
    )


def get_full_year_results(disclosures: DataFrame) -> DataFrame:
    """Return the fiscal year-end (Q4) rows of ``get_reported_quarters``."""
    return get_reported_quarters(disclosures.filter(col("fiscal_quarter") == 4))


def compute_quarter_figures(disclosures: DataFrame) -> DataFrame:
    """Add single-quarter and TTM figures to ``get_reported_quarters``; gaps produce nulls."""
    quarter = col("fiscal_quarter")

    def ytd_to_quarter(ytd: Column) -> Column:
        return when(quarter == 1, ytd).otherwise(ytd - _lag_quarters(ytd, 1))

    def ytd_to_ttm(ytd: Column) -> Column:
        year_end = F.max(when(quarter == 4, ytd)).over(
            _company_quarter_window().rangeBetween(-3, -1)
        )
        return when(quarter == 4, ytd).otherwise(ytd + year_end - _lag_quarters(ytd, 4))

    derived_cols = {
        f"quarter_{m}": ytd_to_quarter(col(f"ytd_{m}")) for m in GROWTH_MEASURES
    }
    derived_cols |= {
        f"ttm_{m}": ytd_to_ttm(col(f"ytd_{m}")) for m in _CUMULATIVE_MEASURES
    }
    indexed_quarters = get_reported_quarters(disclosures).withColumn(
        "quarter_no", _quarter_no()
    )
    return indexed_quarters.withColumns(derived_cols).drop("quarter_no")


def _with_yearly_growth(quarters: DataFrame, basis: str) -> DataFrame:
    """Add the growth of the ``ytd`` or ``ttm`` figures over the same quarter a year earlier."""
    growth_cols = {
        f"{m}_growth": growth_pct(col(f"{basis}_{m}"), _lag_quarters(f"{basis}_{m}", 4))
        for m in GROWTH_MEASURES
    }
    return quarters.withColumn("quarter_no", _quarter_no()).withColumns(growth_cols)


def compute_aligned_growth(
    disclosures: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute year-on-year growth per fiscal quarter and the ``streak`` of passing quarters."""
    passes = col("good")
    quarter_no = col("quarter_no")
    is_streak_start = passes & ~col("was_good").eqNullSafe(True)
    streak_start = F.max(when(is_streak_start, quarter_no)).over(
        _company_quarter_window()
    )
    return (
        _with_yearly_growth(get_reported_quarters(disclosures), "ytd")
        .withColumn("good", meets_thresholds(thresholds, ["sales_growth", "op_growth"]))
        .withColumn("was_good", _lag_quarters(passes, 1))
        .withColumn(
            "streak",
            when(passes, quarter_no - streak_start + 1).otherwise(0).cast("int"),
        )
        .select(*QUARTER_KEYS, "sales_growth", "op_growth", "streak")
    )


def trailing_year_screen(
    disclosures: DataFrame,
    bars: DataFrame,
    run_date: date,
    thresholds: Thresholds = Thresholds(),
    periods: Periods = Periods(),
) -> DataFrame:
    """Run the screen on TTM figures as of each company's latest reported quarter."""
    available_filings = disclosures.filter(
        col("disc_date") < run_date - timedelta(periods.delay_days)
    )
    latest = (
        _with_yearly_growth(compute_quarter_figures(available_filings), "ttm")
        .withColumn(
            "is_newest", lead("quarter_no").over(_company_quarter_window()).isNull()
        )
        .filter("is_newest")
        .withColumnRenamed("ttm_eps", "eps")
    )
    priced = filter_candidates(latest, thresholds).join(
        get_closing_prices(bars, run_date, periods), "code"
    )
    return filter_by_valuation(priced, thresholds).select(
        *QUARTER_KEYS, "price", *METRICS
    )


def _unpivot_measures(
    filings: DataFrame, id_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per filing and ``measure`` with a finite ``value``."""
    values = {measure: col(measure) for measure in measures}
    return unpivot(
        parse_finite_measures(filings, measures),
        [*id_cols, *FILING_ORDER],
        values,
        "measure",
    )


def _get_forecasts(disclosures: DataFrame) -> DataFrame:
    complete_filings = disclosures.dropna(subset=["code", "disc_date", "forecast_year"])
    return _unpivot_measures(complete_filings, ["code", "forecast_year"], FORECASTS)


def forecast_revisions(disclosures: DataFrame) -> DataFrame:
    """Return every revision to a full-year forecast, with the old and new values."""
    partition_cols = ["code", "forecast_year", "measure"]
    keys = disclosures.select("code", "forecast_year").dropna()
    return (
        with_previous(
            _get_forecasts(disclosures), partition_cols, FILING_ORDER, "value", keys
        )
        .filter(col("value") != col("previous"))
        .select(
            "seq",
            "measure",
            "code",
            "forecast_year",
            "disc_date",
            col("previous").alias("old_value"),
            col("value").alias("new_value"),
            growth_pct(col("value"), col("previous")).alias("change_pct"),
        )
    )


def forecast_accuracy(disclosures: DataFrame) -> DataFrame:
    """Compare full-year actuals with the first and last forecasts made before their release."""
    join_keys = ["code", "fiscal_year", "measure"]
    actuals = unpivot(
        get_full_year_results(disclosures),
        ["code", "fiscal_year", "first_date"],
        {measure: col(f"ytd_{measure}") for measure in GROWTH_MEASURES},
        "measure",
    )
    daily_forecasts = (
        _get_forecasts(disclosures)
        .groupBy(
            "code",
            col("forecast_year").alias("fiscal_year"),
            replace("measure", lit("forecast_")).alias("measure"),
            "disc_date",
        )
        .agg(
            min_by("value", "seq").alias("first"), max_by("value", "seq").alias("last")
        )
    )

    def error_pct(forecast_col: str) -> Column:
        return when(
            col(forecast_col) != 0, growth_pct(col("actual"), col(forecast_col))
        )

    return (
        actuals.join(daily_forecasts, join_keys)
        .filter(col("disc_date") < col("first_date"))
        .groupBy(*join_keys)
        .agg(
            F.max("value").alias("actual"),
            min_by("first", "disc_date").alias("first_forecast"),
            max_by("last", "disc_date").alias("last_forecast"),
        )
        .withColumn("first_error_pct", error_pct("first_forecast"))
        .withColumn("last_error_pct", error_pct("last_forecast"))
    )


def restated_figures(disclosures: DataFrame) -> DataFrame:
    """Return figures whose latest value differs from the original, with the number of changes."""
    group_cols = [*QUARTER_KEYS, "measure"]
    order_key = struct(*FILING_ORDER)
    reported_values = _unpivot_measures(
        get_quarterly_filings(disclosures), QUARTER_KEYS, ACTUALS
    )
    keys = disclosures.select(*QUARTER_KEYS).dropna()
    return (
        with_previous(reported_values, group_cols, FILING_ORDER, "value", keys)
        .groupBy(*group_cols)
        .agg(
            min_by("value", order_key).alias("original_value"),
            max_by("value", order_key).alias("final_value"),
            F.min("disc_date").alias("original_date"),
            F.max("disc_date").alias("final_date"),
            count_if(col("value") != col("previous")).alias("n_changes"),
        )
        .filter(col("original_value") != col("final_value"))
    )
