"""Logistic regression models for forecast misses and market outperformance.

Both train only on data known before a cutoff date and score data from that date onward. Ratios of
small numbers are heavy-tailed, so every feature is soft-clipped to [-1, 1].
"""

from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    struct,
    tanh,
    when,
)

from valuesift.functions.metrics import METRICS, all_metrics_finite
from valuesift.functions.numbers import divide, growth_pct
from valuesift.operators.filings import FORECASTS, GROWTH_MEASURES
from valuesift.operators.fiscal import (
    parse_finite_measures,
    get_full_year_results,
    get_quarterly_filings,
)
from valuesift.sources.scratch import broadcast_if_small, materialize

# A small ridge penalty makes the optimum unique, so that row order cannot change the model.
_REG_PARAM = 1e-3
_TOLERANCE = 1e-7


def _soft_clip(value: Column, scale: float) -> Column:
    """Apply tanh scaling: nearly linear up to ``scale``, saturating beyond it. Nulls become 0."""
    return coalesce(tanh(value / scale), lit(0.0))


def fit_probability(
    training_data: DataFrame, label_col: str, features: Mapping[str, Column]
) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Falls back to the Laplace-smoothed positive rate if either class has no examples.
    """
    examples = materialize(
        training_data.filter(col(label_col).isNotNull()).select(
            col(label_col).cast("double").alias("label"),
            *[feature.alias(name) for name, feature in features.items()],
        )
    )
    n_total, n_positive = examples.agg(count("*"), count_if(col("label") == 1)).first()
    if n_positive in (0, n_total):
        return lit((n_positive + 1) / (n_total + 2))
    vectors = examples.select(
        "label", array_to_vector(array(*features)).alias("features")
    )
    model = LogisticRegression(regParam=_REG_PARAM, tol=_TOLERANCE).fit(vectors)
    terms = (
        feature * float(w) for feature, w in zip(features.values(), model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def predict_forecast_misses(disclosures: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability of a full-year profit miss for Q3 reports on or after the cutoff.

    Features measure the gap between annualized nine-month figures and the forecast. They come from
    the report itself, so no later filing can leak into its score.
    """
    year_key = ["code", "fiscal_year"]
    measures = [*GROWTH_MEASURES, *FORECASTS]
    q3_filings = get_quarterly_filings(disclosures).filter(col("fiscal_quarter") == 3)
    examples = (
        parse_finite_measures(q3_filings, measures)
        .dropna(subset=["op", "forecast_op"])
        .groupBy(*year_key)
        .agg(F.min(struct("disc_date", "seq", *measures)).alias("first"))
        .select(*year_key, "first.*")
    )

    def label_examples(condition: Column, known_filings: DataFrame) -> DataFrame:
        outcomes = get_full_year_results(known_filings).select(*year_key, "ytd_op")
        missed = col("ytd_op") < col("forecast_op")
        return (
            examples.filter(condition)
            .join(outcomes, year_key, "left")
            .withColumn("missed", missed)
        )

    def forecast_gap_pct(measure: str) -> Column:
        return growth_pct(col(measure) * 4 / 3, col(f"forecast_{measure}"))

    features = {
        "op_lead": _soft_clip(forecast_gap_pct("op"), 20),
        "large_op_lead": _soft_clip(forecast_gap_pct("op"), 100),
        "sales_lead": _soft_clip(forecast_gap_pct("sales"), 10),
    }
    before_cutoff = col("disc_date") < cutoff
    probability = fit_probability(
        label_examples(before_cutoff, disclosures.filter(before_cutoff)),
        "missed",
        features,
    )
    return label_examples(~before_cutoff, disclosures).select(
        *year_key,
        "disc_date",
        "forecast_op",
        "missed",
        probability.alias("probability"),
    )


def predict_outperformance(history: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability of an above-average return per company and run date from the cutoff.

    ``history`` is a metric history with forward returns where available. Both the training set and
    its market benchmark use only positions closed before the cutoff.
    """
    returns = materialize(
        history.select("run_date", "code", *METRICS, "exit_date", "gross_return")
    )
    gross_return = col("gross_return")
    is_closed = col("exit_date") < cutoff
    market_returns = returns.groupBy("run_date").agg(
        avg(gross_return).alias("market_return"),
        avg(when(is_closed, gross_return)).alias("known_market_return"),
    )
    examples = (
        returns.filter(all_metrics_finite())
        .join(broadcast_if_small(market_returns), "run_date")
        .withColumn("beat_market", gross_return > col("market_return"))
        .withColumn(
            "known_to_beat", when(is_closed, gross_return > col("known_market_return"))
        )
    )
    # Invert price ratios into yields, which are continuous across negative and positive values.
    features = {
        "earnings_yield": _soft_clip(divide(lit(1.0), col("per")), 0.1),
        "book_yield": _soft_clip(divide(lit(1.0), col("pbr")), 1),
        "profitability": _soft_clip(col("roe"), 20),
        "sales_trend": _soft_clip(col("sales_growth"), 20),
        "profit_trend": _soft_clip(col("op_growth"), 50),
    }
    probability = fit_probability(examples, "known_to_beat", features)
    return examples.filter(col("run_date") >= cutoff).select(
        "run_date", "code", "beat_market", probability.alias("probability")
    )
