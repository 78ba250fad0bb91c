"""Daily price series: split adjustment, trends, valuation, and returns around events.

Every series starts from ``get_latest_bars``, an aggregate that deduplicates resent bars to one row
per company and day. Downstream per-company windows are therefore bounded by the number of calendar
days. As-of joins union the lookup rows into that same timeline instead of using a range join.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    datediff,
    desc,
    first,
    floor,
    greatest,
    last,
    lit,
    product,
    struct,
    unix_date,
    when,
)

from valuesift.functions.dates import is_weekday
from valuesift.functions.metrics import price_ratios
from valuesift.functions.numbers import divide, is_finite_positive
from valuesift.operators.filings import get_daily_values
from valuesift.operators.joins import prefilter
from valuesift.operators.resends import CodePartitionedRows, get_latest_deliveries
from valuesift.operators.sessions import with_price
from valuesift.sources.scratch import materialize

# Price lookups cover the target date and six days beyond it, which spans most market holidays.
GRACE_DAYS = 6
HOLDING_DAYS = 28


def _partition_latest_bars(bars: DataFrame) -> CodePartitionedRows:
    priced_bars = with_price(bars.filter(is_weekday(col("bar_date"))))
    latest_deliveries, n_partitions = get_latest_deliveries(
        priced_bars, "bar_date", ["price", "volume", "adj_factor"]
    )
    price = col("price")
    factor = col("adj_factor")
    latest_bars = latest_deliveries.select(
        "code",
        "bar_date",
        unix_date("bar_date").alias("day_no"),
        when(is_finite_positive(price), price).alias("close_price"),
        "volume",
        when(is_finite_positive(factor), factor).otherwise(1.0).alias("factor"),
    )
    return CodePartitionedRows(latest_bars, n_partitions)


def get_latest_bars(bars: DataFrame) -> DataFrame:
    """Return the latest bar per code and weekday: ``close_price`` if valid, volume, split factor."""
    return _partition_latest_bars(bars).rows


def _newest_first_window() -> WindowSpec:
    """Return a per-company window, newest first. Windows reuse this order to avoid extra sorts."""
    return Window.partitionBy("code").orderBy(desc("day_no"))


def _day_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-company frame from ``start_offset`` to ``end_offset`` days after the current row."""
    return _newest_first_window().rangeBetween(-end_offset, -start_offset)


def _with_adj_close(timeline: DataFrame) -> DataFrame:
    later_rows_window = _newest_first_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    cumulative_factor = coalesce(product("factor").over(later_rows_window), lit(1.0))
    return timeline.withColumn("adj_close", col("close_price") * cumulative_factor)


def _get_valid_closes(bars: DataFrame) -> DataFrame:
    return _with_adj_close(get_latest_bars(bars)).filter(col("close_price").isNotNull())


def adjusted_closes(bars: DataFrame) -> DataFrame:
    """Return one valid close per code and trading day, both unadjusted and split-adjusted."""
    return _get_valid_closes(bars).select(
        "code", "bar_date", "close_price", "adj_close", "volume"
    )


def _with_peak(closes: DataFrame, lookback_days: int) -> DataFrame:
    """Add ``peak``, the rolling maximum of ``adj_close`` over the last ``lookback_days`` days.

    Spark would rescan such a long sliding frame for every row. Splitting the calendar into blocks
    of that length turns the frame into a prefix of the current block and a suffix of the previous
    one, each of which is a running maximum.
    """
    block = floor(col("day_no") / lookback_days)
    suffix_window = _newest_first_window().rangeBetween(
        Window.unboundedPreceding, lookback_days - 1
    )
    prefix_window = Window.partitionBy("code", "block").orderBy("day_no")
    oldest_block_peak = F.max(struct((-block).alias("age"), "adj_close")).over(
        suffix_window
    )
    return (
        closes.withColumns({"block": block, "oldest": oldest_block_peak})
        .withColumn(
            "earlier", when(col("oldest.age") > -block, col("oldest.adj_close"))
        )
        .withColumn("peak", greatest("earlier", F.max("adj_close").over(prefix_window)))
    )


def compute_trend_and_liquidity(
    bars: DataFrame, recent_days: int = 30, peak_days: int = 365
) -> DataFrame:
    """Compute moving averages of adjusted close and turnover, and the ratio to the rolling peak."""
    recent_window = _day_range_window(1 - recent_days, 0)
    rolling_stats = {
        "n_recent": count("*").over(recent_window),
        "mean_close": avg("adj_close").over(recent_window),
        "mean_turnover": avg(col("close_price") * col("volume")).over(recent_window),
    }
    return _with_peak(
        _get_valid_closes(bars).withColumns(rolling_stats), peak_days
    ).select(
        "code",
        "bar_date",
        *rolling_stats,
        divide(col("adj_close"), col("peak")).alias("to_peak"),
    )


def compute_daily_valuations(bars: DataFrame, disclosures: DataFrame) -> DataFrame:
    """Compute price ratios per valid close from the last ``eps`` and ``bps`` disclosed before that day."""
    per_share_cols = ["eps", "bps"]
    latest_bars, n_partitions = _partition_latest_bars(bars)
    closes = latest_bars.filter(col("close_price").isNotNull())
    fundamentals = get_daily_values(
        disclosures.filter(col("disc_date").isNotNull()), per_share_cols
    )
    fundamentals = fundamentals.repartition(n_partitions, "code")
    timeline = closes.select("code", "bar_date", "close_price").unionByName(
        fundamentals.select(
            "code", col("disc_date").alias("bar_date"), *per_share_cols
        ),
        allowMissingColumns=True,
    )
    # Sort each close before same-day filings so the forward fill does not apply them to it.
    as_of_window = (
        Window.partitionBy("code")
        .orderBy("bar_date", asc_nulls_last("close_price"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumns(
            {name: last(name, True).over(as_of_window) for name in per_share_cols}
        )
        .filter(col("close_price").isNotNull())
        .withColumns(price_ratios("close_price"))
    )


def attach_nearest_closes(
    events: DataFrame, date_col: str, bars: DataFrame, **search_ranges: tuple[int, int]
) -> DataFrame:
    """Add ``<name>_date`` and ``<name>_close`` to each event, for each ``name=(start, stop)``.

    Each range is searched forwards or backwards, from ``start`` to ``stop`` days after the event
    date, for the code's first adjusted close. Both columns are null if there is none. Assumes
    each code has only a few events per day.
    """
    latest_bars, n_partitions = _partition_latest_bars(bars)
    partitioned_events = events.repartition(n_partitions, "code").withColumn(
        "day_no", unix_date(date_col)
    )
    timeline = latest_bars.unionByName(partitioned_events, allowMissingColumns=True)
    result_columns = {}
    for name, (start, stop) in search_ranges.items():
        if start <= stop:
            # Leave the far end unbounded so Spark grows the frame instead of rescanning it.
            nearest_fn = last
            frame = _newest_first_window().rangeBetween(
                Window.unboundedPreceding, -start
            )
        else:
            nearest_fn = first
            frame = _day_range_window(stop, start)
        nearest_date = nearest_fn("priced_date", ignorenulls=True).over(frame)
        nearest_close = nearest_fn("adj_close", ignorenulls=True).over(frame)
        is_in_range = datediff(nearest_date, date_col) <= max(start, stop)
        result_columns[f"{name}_date"] = when(is_in_range, nearest_date)
        result_columns[f"{name}_close"] = when(is_in_range, nearest_close)
    return (
        _with_adj_close(timeline)
        .withColumn(
            "priced_date", when(col("close_price").isNotNull(), col("bar_date"))
        )
        .withColumns(result_columns)
        .filter(col("bar_date").isNull())
        .select(*events.columns, *result_columns)
    )


def with_forward_returns(
    metrics: DataFrame, bars: DataFrame, holding_days: int = HOLDING_DAYS
) -> DataFrame:
    """Add ``entry_date``, ``exit_date`` and, if both exist, ``gross_return`` to a metric history.

    The holding period starts on the run date, when a user could trade, not the delayed anchor date.
    """
    return (
        attach_nearest_closes(
            metrics,
            "run_date",
            bars,
            entry=(0, GRACE_DAYS),
            exit=(holding_days, holding_days + GRACE_DAYS),
        )
        .withColumn("gross_return", divide(col("exit_close"), col("entry_close")))
        .drop("entry_close", "exit_close")
    )


def forward_returns(
    metrics: DataFrame, bars: DataFrame, holding_days: int = HOLDING_DAYS
) -> DataFrame:
    """Apply ``with_forward_returns`` and keep rows that have both an entry and an exit date."""
    returns = with_forward_returns(metrics, bars, holding_days)
    return returns.dropna(subset=["entry_date", "exit_date"])


def compute_subset_forward_returns(metrics: DataFrame, bars: DataFrame) -> DataFrame:
    """Run ``forward_returns`` for a small set of codes, prefiltering bars to those codes."""
    materialized_metrics = materialize(metrics)
    return forward_returns(
        materialized_metrics, prefilter(bars, materialized_metrics, ["code"])
    )


def compute_filing_reactions(
    disclosures: DataFrame, bars: DataFrame, delay_days: int
) -> DataFrame:
    """Compute the price reaction to each results filing and the drift until the feed releases it."""
    results_filings = disclosures.filter(col("doc_type") == "results").select(
        "code", "disc_date"
    )
    return (
        attach_nearest_closes(
            results_filings.dropna().distinct(),
            "disc_date",
            bars,
            before=(0, -GRACE_DAYS),
            after=(1, 1 + GRACE_DAYS),
            release=(delay_days, delay_days + GRACE_DAYS),
        )
        .dropna(subset=["before_date", "after_date"])
        .select(
            "code",
            "disc_date",
            "before_date",
            "after_date",
            "release_date",
            divide(col("after_close"), col("before_close")).alias("reaction"),
            divide(col("release_close"), col("after_close")).alias("delay_drift"),
        )
    )
