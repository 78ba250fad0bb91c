"""Backtest the screen against the forward returns of its matches.

The inputs are metric rows with forward returns. Picks are equally weighted, and transaction costs
and dividends are ignored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    product,
    row_number,
    when,
    zeroifnull,
)

from valuesift.functions.dates import month_start, month_sequence
from valuesift.functions.metrics import METRICS, comparable_or_null
from valuesift.operators.ordering import with_tile
from valuesift.operators.reshape import unpivot
from valuesift.operators.tuning import match_profiles
from valuesift.sources.scratch import materialize

# Training returns within this tolerance of the best one are treated as ties.
TIE_TOLERANCE = 1e-9


def backtest(returns: DataFrame) -> DataFrame:
    """Compute mean match and universe returns per run date, and compound them monthly."""
    # An unpartitioned window is safe here: there is only one row per run date.
    run_date_window = Window.orderBy("run_date")
    month = month_start(col("run_date"))

    def compound_returns(return_col: str) -> Column:
        rebalance_return = when(col("rebalances"), col(return_col))
        return product(coalesce(rebalance_return, lit(1.0))).over(run_date_window)

    return (
        returns.groupBy("run_date")
        .agg(
            count("*").alias("n_codes"),
            count_if("passes").alias("n_matches"),
            avg(when(col("passes"), col("gross_return"))).alias("match_return"),
            avg("gross_return").alias("universe_return"),
        )
        .withColumn("rebalances", ~month.eqNullSafe(lag(month).over(run_date_window)))
        .withColumn("match_wealth", compound_returns("match_return"))
        .withColumn("universe_wealth", compound_returns("universe_return"))
        .drop("rebalances")
    )


def compute_quintile_returns(returns: DataFrame) -> DataFrame:
    """Compute the mean return per run date, metric and quintile (1 holds the lowest values)."""
    id_cols = ["run_date", "code", "gross_return"]
    metric_values = unpivot(
        materialize(returns.select(*id_cols, *METRICS), "zstd"),
        id_cols,
        {metric: comparable_or_null(metric) for metric in METRICS},
        "metric",
    )
    return (
        with_tile(metric_values, ["run_date", "metric"], ["value", "code"], 5)
        .groupBy("run_date", "metric", col("tile").alias("quintile"))
        .agg(
            count("*").alias("n_codes"),
            F.min("value").alias("low_value"),
            F.max("value").alias("high_value"),
            avg("gross_return").alias("mean_return"),
        )
    )


def walk_forward(
    returns: DataFrame, profiles: DataFrame, run_dates: DataFrame
) -> DataFrame:
    """Select each month's best profile on picks sold earlier, and test it on that month's picks.

    Picks are pre-aggregated by profile, entry month and exit month; later steps use those totals.
    """
    months = run_dates.select(
        month_start(col("run_date")).alias("month_start")
    ).distinct()
    monthly_totals = (
        match_profiles(returns, profiles)
        .groupBy(
            "profile_id",
            month_start(col("run_date")).alias("bought"),
            month_start(col("exit_date")).alias("sold"),
        )
        .agg(count("*").alias("n_picks"), F.sum("gross_return").alias("total"))
    )

    def build_split_aggregates(split: str, in_split: Column) -> list[Column]:
        n_picks = F.sum(when(in_split, col("n_picks")))
        mean = F.sum(when(in_split, col("total"))) / n_picks
        return [zeroifnull(n_picks).alias(f"n_{split}"), mean.alias(f"{split}_return")]

    month_window = Window.partitionBy("month_start")
    return (
        monthly_totals.withColumn(
            "last_month", months.agg(F.max("month_start")).scalar()
        )
        .withColumn(
            "month_start", explode(month_sequence(col("bought"), col("last_month")))
        )
        .join(months, "month_start", "left_semi")
        .groupBy("month_start", "profile_id")
        .agg(
            *build_split_aggregates("train", col("sold") < col("month_start")),
            *build_split_aggregates("test", col("bought") == col("month_start")),
        )
        .withColumn(
            "shortfall", F.max("train_return").over(month_window) - col("train_return")
        )
        .filter(col("shortfall") <= TIE_TOLERANCE)
        .withColumn("choice", row_number().over(month_window.orderBy("profile_id")))
        .filter(col("choice") == 1)
        .drop("shortfall", "choice")
    )
