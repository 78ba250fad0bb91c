"""Fair price-to-book ratios from a per-sector regression on profitability."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    exp,
    ln,
    regr_intercept,
    regr_slope,
)

from valuesift.functions.metrics import is_comparable
from valuesift.functions.numbers import divide
from valuesift.sources.scratch import broadcast_if_small, materialize

# A regression on two points always fits perfectly, so it is uninformative.
MIN_DISTINCT_ROE = 3


def fair_pbr(companies: DataFrame) -> DataFrame:
    """Regress ``ln(pbr)`` on ``roe`` per sector (OLS); ``pbr_to_fair`` below 1 is undervalued."""
    is_valid = (
        col("sector_name").isNotNull() & is_comparable("pbr") & is_comparable("roe")
    )
    valid_companies = materialize(
        companies.filter(is_valid).select("code", "sector_name", "pbr", "roe")
    )
    sector_fits = (
        valid_companies.groupBy("sector_name")
        .agg(
            count("*").alias("n_fitted"),
            regr_intercept(ln("pbr"), "roe").alias("intercept"),
            regr_slope(ln("pbr"), "roe").alias("slope"),
            count_distinct("roe").alias("n_distinct"),
        )
        .filter(col("n_distinct") >= MIN_DISTINCT_ROE)
    )
    return (
        valid_companies.join(broadcast_if_small(sector_fits), "sector_name")
        .withColumn("fair_pbr", exp(col("intercept") + col("slope") * col("roe")))
        .withColumn("pbr_to_fair", divide(col("pbr"), col("fair_pbr")))
        .select(
            "code",
            "sector_name",
            "n_fitted",
            "intercept",
            "slope",
            "fair_pbr",
            "pbr_to_fair",
        )
    )
