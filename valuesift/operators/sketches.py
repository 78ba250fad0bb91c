"""Approximate market-wide statistics using fixed-size, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)

from valuesift.config import CURRENT, PRICE, PRIOR
from valuesift.functions.dates import month_start
from valuesift.functions.metrics import PRICE_RATIOS, comparable_or_null
from valuesift.operators.calendar import RunCalendar
from valuesift.operators.reshape import unpivot

# Limits a quantile's relative rank error to 1/1000.
QUANTILE_ACCURACY = 1000
# 2**13 HyperLogLog registers give distinct counts with a standard error of about 1.1%.
HLL_REGISTER_BITS = 13


def estimate_valuation_quantiles(
    valuations: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Estimate monthly percentiles of the daily price/earnings and price/book ratios."""
    ratio_values = unpivot(
        valuations.withColumn("month_start", month_start(col("bar_date"))),
        ["month_start"],
        {ratio: comparable_or_null(ratio) for ratio in PRICE_RATIOS},
        "metric",
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        ratio_values.groupBy("month_start", "metric")
        .agg(
            count("*").alias("n_values"),
            percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select("*", posexplode("estimates").alias("position", "estimate"))
        .withColumn("percentile", get(lit(list(percentiles)), "position"))
        .select("month_start", "metric", "percentile", "n_values", "estimate")
    )


def estimate_window_companies(
    disclosures: DataFrame, bars: DataFrame, calendar: RunCalendar
) -> DataFrame:
    """Return exact row counts and approximate distinct code counts per run date and purpose.

    Codes are sketched once per day; overlapping windows merge sketches instead of rescanning rows.
    """

    def build_daily_sketches(df: DataFrame, date_col: str, *purposes: str) -> DataFrame:
        # Hash first, because the sketch ignores empty strings, which are valid codes.
        code_hash = when(col("code").isNotNull(), xxhash64("code"))
        return (
            df.filter(calendar.covers(date_col, *purposes))
            .groupBy(col(date_col).alias("request_date"))
            .agg(
                count("*").alias("n_rows"),
                hll_sketch_agg(code_hash, HLL_REGISTER_BITS).alias("codes"),
            )
            .withColumn("purpose", explode(lit(list(purposes))))
        )

    sketches = build_daily_sketches(
        disclosures, "disc_date", CURRENT, PRIOR
    ).unionByName(build_daily_sketches(bars, "bar_date", PRICE))
    return (
        calendar.requests()
        .join(sketches, ["purpose", "request_date"], "left")
        .groupBy("run_date", "purpose")
        .agg(
            zeroifnull(F.sum("n_rows")).alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("codes")).alias("n_companies"),
        )
    )
