"""How much a company's price swings, and how closely it follows the market.

Spark would rescan a year of returns for every row of a sliding frame, and differences of running
sums lose their digits after one wild price. So the calendar is cut into blocks of a year. The year
before any day is then the start of that day's block and the end of the block before it, each a
running aggregate, and the two sets of moments are merged. A company's returns and run dates are
shuffled once, as narrow rows; the market's returns and the moments are only added in its task.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    desc,
    explode_outer,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
    zeroifnull,
)

from valuesift.functions.numbers import divide
from valuesift.operators.partitioning import estimate_num_partitions
from valuesift.operators.prices import adjusted_closes
from valuesift.sources.scratch import broadcast_if_small, materialize

MIN_RETURNS = 20


def compute_session_returns(bars: DataFrame) -> DataFrame:
    """Per code and session, given as its ``day_no``, the code's ``own`` return.

    A return needs a close in both this session and the one before, so gaps are never bridged.
    """
    newest_first = Window.partitionBy("code").orderBy(desc("day_no"))
    previous = {
        "gap": col("day_no") - lead("day_no").over(newest_first),
        "previous_close": lead("adj_close").over(newest_first),
    }
    day_no = unix_date("bar_date").alias("day_no")
    dated = adjusted_closes(bars).select("code", day_no, "adj_close")
    closes = materialize(dated.withColumns(previous), "zstd")
    # This window has one row per trading day.
    gap = col("day_no") - lag("day_no").over(Window.orderBy("day_no"))
    sessions = broadcast_if_small(
        closes.select("day_no").distinct().withColumn("gap", gap)
    )
    own = divide(col("adj_close"), col("previous_close")) - 1
    returns = closes.join(sessions, ["day_no", "gap"]).select(
        "code", "day_no", own.alias("own")
    )
    return returns.filter(col("own").isNotNull())


def _build_timelines(
    runs: DataFrame, returns: DataFrame, delay_days: int, days: int
) -> DataFrame:
    """Partitioned by code: the returns with the ``market``'s, and the two ends of each run's year.

    ``is_older`` tells the ends apart, and is null for a return.
    """
    market = broadcast_if_small(
        returns.groupBy("day_no").agg(avg("own").alias("market"))
    )
    n_tasks = estimate_num_partitions(
        runs.sparkSession, returns.count() + 2 * runs.count()
    )
    is_return = col("own").isNotNull()
    is_older = col("is_older")
    last_day = unix_date("run_date") - delay_days
    end = when(is_older, last_day - (days - 1)).otherwise(last_day)
    return (
        returns.unionByName(runs, allowMissingColumns=True)
        .repartition(n_tasks, "code")
        .join(market, "day_no", "left")
        .withColumn("is_older", explode_outer(when(~is_return, lit([False, True]))))
        .withColumn("day_no", coalesce("day_no", end))
        .filter(is_return | ~is_older | (col("day_no") % days != 0))
    )


def _moments(frame: WindowSpec) -> Column:
    moments = {
        "n": count("own"),
        "own": avg("own"),
        "market": avg("market"),
        "own_own": var_pop("own"),
        "own_market": covar_pop("own", "market"),
        "market_market": var_pop("market"),
        "low": F.min("market"),
        "high": F.max("market"),
    }
    return struct(*(moment.over(frame).alias(name) for name, moment in moments.items()))


def _merge_comoments(x: str, y: str) -> Column:
    """The sum of the products of two returns' deviations, over both parts of a year."""
    older, newer = col("older"), col("newer")
    weight = try_divide(older["n"] * newer["n"], older["n"] + newer["n"])
    between = (older[x] - newer[x]) * (older[y] - newer[y]) * weight
    within = (part["n"] * part[f"{x}_{y}"] for part in (older, newer))
    return sum(zeroifnull(term) for term in (*within, between))


def market_risk(
    metrics: DataFrame, bars: DataFrame, delay_days: int, days: int = 365
) -> DataFrame:
    """Per run date and code, the ``volatility`` and ``beta`` of the ``days`` up to the anchor.

    Both need ``MIN_RETURNS`` returns, and beta also needs a market that has moved.
    """
    key = ["run_date", "code", "passes"]
    runs = materialize(metrics.select(key), "zstd")
    is_older = col("is_older")
    block = Window.partitionBy("code", "block")
    parts = {
        "newer": when(~is_older, _moments(block.orderBy("day_no"))),
        "older": when(is_older, _moments(block.orderBy(desc("day_no")))),
    }
    n_returns = zeroifnull("older.n") + col("newer.n")
    has_moved = least("older.low", "newer.low") < greatest("older.high", "newer.high")
    volatility = sqrt(divide(_merge_comoments("own", "own"), n_returns - 1))
    beta = divide(
        _merge_comoments("own", "market"), _merge_comoments("market", "market")
    )
    return (
        _build_timelines(runs, compute_session_returns(bars), delay_days, days)
        .withColumn("block", floor(col("day_no") / days))
        .withColumns(parts)
        .filter(is_older.isNotNull())
        .groupBy(*key)
        .agg(*(any_value(part, True).alias(part) for part in parts))
        .select(
            *key,
            n_returns.alias("n_returns"),
            when(n_returns >= MIN_RETURNS, volatility).alias("volatility"),
            when((n_returns >= MIN_RETURNS) & has_moved, beta).alias("beta"),
        )
    )
