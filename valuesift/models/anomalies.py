"""Anomaly scoring for filings, to catch unit errors early.

Magnitudes are compared with the company's other filings. Ratios within a filing are compared with
its sector, which also works for a company without history. All values are compared on a log10
scale against medians and quartiles, which are robust to the errors being detected.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnull,
    lit,
    log10,
    max_by,
    rint,
    struct,
    when,
)

from valuesift.operators.filings import ACTUALS, FORECASTS, parse_measures
from valuesift.operators.joins import lookup_join
from valuesift.operators.listing import deduplicate_by_code
from valuesift.operators.reshape import unpivot
from valuesift.sources.scratch import materialize

# Filings with a robust z-score at or above this threshold are flagged as suspect.
ANOMALY_THRESHOLD = 6.0
# Minimum number of values needed to estimate a baseline.
MIN_VALUES = 4

# Values are bucketed in steps of 0.01 on a log10 scale. This bounds the histogram size regardless
# of the number of filings per company or sector, so a plain aggregate gives exact quartiles.
_STEPS = 100
_IQR_PER_STDDEV = 1.349

# Direction of deviation from the baseline that counts as anomalous.
TOO_SMALL, EITHER, TOO_LARGE = -1, 0, 1


class Signal(NamedTuple):
    """A SQL expression to score, its minimum spread in log10 units, and its anomaly direction.

    Profits can cross zero, so only values that are too large are anomalous. A value that is too
    small is caught by its ratio to the same filing's earnings, which also fall at true break-even.
    """

    value: str
    min_spread: float
    telling: int = EITHER


COMPANY_SIGNALS = {
    "sales": Signal("try_divide(sales * 4, quarters)", 0.15),
    "op": Signal("try_divide(op * 4, quarters)", 0.35, TOO_LARGE),
    "eps": Signal("try_divide(eps * 4, quarters)", 0.35, TOO_LARGE),
    "bps": Signal("bps", 0.25),
    "forecast_sales": Signal("forecast_sales", 0.15),
    "forecast_op": Signal("forecast_op", 0.35, TOO_LARGE),
    "op_to_eps": Signal("try_divide(op, eps)", 0.35, TOO_SMALL),
}
SECTOR_SIGNALS = {
    "sales_to_forecast": Signal(
        "try_divide(sales * 4, quarters * forecast_sales)", 0.15
    ),
    "op_to_sales": Signal("try_divide(op, sales)", 0.3, TOO_LARGE),
    "eps_to_bps": Signal("try_divide(eps * 4, quarters * bps)", 0.3, TOO_LARGE),
    "margin_to_roe": Signal(
        "try_divide(op * quarters * bps, sales * eps * 4)", 0.35, TOO_SMALL
    ),
}


def _deduplicate_filings(filings: DataFrame) -> DataFrame:
    """Keep the latest record per filing so that duplicated errors cannot skew the baseline.

    Records without a filing number are deduplicated by disclosure date.
    """
    filing_key = (
        "code",
        "sector_name",
        "disc_no",
        when(isnull("disc_no"), col("disc_date")),
    )
    latest_values = [
        max_by(name, "seq").alias(name) for name in COMPANY_SIGNALS | SECTOR_SIGNALS
    ]
    return filings.groupBy(*filing_key).agg(*latest_values)


def _compute_baselines(
    filings: DataFrame, group_col: str, signals: Mapping[str, Signal]
) -> DataFrame:
    """Return one row per group with a ``<signal>_usual`` struct of median and spread per signal."""
    window = Window.partitionBy(group_col, "signal")
    cdf = F.sum("count").over(window.orderBy("value")) / F.sum("count").over(window)

    def compute_baseline(name: str) -> Column:
        is_signal = col("signal") == name
        q1, median, q3 = (
            F.min(when(is_signal & (col("share") >= quantile), col("value")))
            for quantile in (0.25, 0.5, 0.75)
        )
        spread = greatest(
            (q3 - q1) / _IQR_PER_STDDEV, lit(signals[name].min_spread * _STEPS)
        )
        has_min_values = F.sum(when(is_signal, col("count"))) >= MIN_VALUES
        return when(
            has_min_values, struct(median.alias("median"), spread.alias("spread"))
        )

    return (
        unpivot(filings, [group_col], {name: col(name) for name in signals}, "signal")
        .groupBy(group_col, "signal", "value")
        .count()
        .withColumn("share", cdf)
        .groupBy(group_col)
        .agg(*[compute_baseline(name).alias(f"{name}_usual") for name in signals])
    )


def _most_anomalous_signal(signals: Mapping[str, Signal]) -> Column:
    """Return the highest-scoring signal among those with both a value and a baseline."""
    candidates = []
    for name, signal in signals.items():
        deviation = col(name) - col(f"{name}_usual.median")
        anomalous_deviation = when(deviation * signal.telling < 0, 0).otherwise(
            F.abs(deviation)
        )
        candidate = struct(
            (anomalous_deviation / col(f"{name}_usual.spread")).alias("score"),
            lit(name).alias("signal"),
            F.pow(10, deviation / _STEPS).alias("times_usual"),
        )
        candidates.append(when(deviation.isNotNull(), candidate))
    return greatest(*candidates)


def anomaly_scores(disclosures: DataFrame, listing: DataFrame) -> DataFrame:
    """Return one row per company filing, with a robust z-score in ``score``.

    ``signal`` names the signal behind the score and ``times_usual`` is its ratio to the baseline
    median, e.g. about 1000 for yen reported instead of thousands. The score is null if no signal
    can be evaluated. Companies without a sector are compared with each other.
    """
    magnitudes = [
        rint(log10(F.abs(expr(signal.value))) * _STEPS).try_cast("int").alias(name)
        for name, signal in (COMPANY_SIGNALS | SECTOR_SIGNALS).items()
    ]
    quarter = col("fiscal_quarter")
    signal_values = (
        parse_measures(disclosures.filter(col("code").isNotNull()), ACTUALS + FORECASTS)
        .withColumn("quarters", when(quarter.between(1, 4), quarter))
        .select("seq", "disc_no", "code", "disc_date", *magnitudes)
    )
    sectors = deduplicate_by_code(listing, "sector_name")
    enriched = filings = materialize(
        lookup_join(signal_values, sectors, ["code"], "left")
    )
    for group_col, signals in {
        "sector_name": SECTOR_SIGNALS,
        "code": COMPANY_SIGNALS,
    }.items():
        baselines = _compute_baselines(
            _deduplicate_filings(filings), group_col, signals
        )
        enriched = lookup_join(enriched, baselines, [group_col], "left")
    return (
        enriched.withColumns(
            {
                "own": _most_anomalous_signal(COMPANY_SIGNALS),
                "sector": _most_anomalous_signal(SECTOR_SIGNALS),
            }
        )
        .withColumn("worst", greatest("own", "sector"))
        .select(
            "seq",
            "code",
            "disc_date",
            "sector_name",
            col("own.score").alias("history_score"),
            col("sector.score").alias("sector_score"),
            "worst.*",
            (col("worst.score") >= ANOMALY_THRESHOLD)
            .eqNullSafe(True)
            .alias("is_suspect"),
        )
    )
