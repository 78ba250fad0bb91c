"""Detect trading gaps: market sessions in which a company has no bar.

Each company's sessions are encoded as a bitmap, which reduces its bars to a few 64-bit words before
the shuffle. Only sessions that may start or end a consecutive sequence are then examined.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    col,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
)

from valuesift.functions.dates import is_weekday
from valuesift.functions.numbers import single_bit
from valuesift.sources.scratch import broadcast_if_small


def _number_sessions(bars: DataFrame) -> DataFrame:
    # The unpartitioned window is safe: it has only one row per trading day.
    date_window = Window.orderBy("bar_date")
    trading_days = (
        bars.filter(is_weekday(col("bar_date"))).select("bar_date").distinct()
    )
    return trading_days.select(
        "bar_date",
        row_number().over(date_window).cast("long").alias("session_no"),
        lag("bar_date").over(date_window).alias("session_before"),
        lead("bar_date").over(date_window).alias("session_after"),
    )


def _find_boundary_sessions(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Find each code's possible gap boundaries; ``goes_on`` means the word's next bit is set."""
    present_mask = col("present")
    next_present_mask = shiftrightunsigned(present_mask, 1)
    interior_mask = next_present_mask.bitwiseAND(shiftleft(present_mask, 1))
    return (
        bars.filter(col("code").isNotNull())
        .join(sessions, "bar_date")
        .withColumn("bit", (col("session_no") % 64).cast("int"))
        .groupBy("code", (col("session_no") - col("bit")).alias("word_start"))
        .agg(bit_or(single_bit(col("bit"))).alias("present"))
        .withColumn("bit", explode(sequence(lit(0), lit(63))))
        .filter(
            (bit_get(present_mask, "bit") == 1) & (bit_get(interior_mask, "bit") == 0)
        )
        .select(
            "code",
            (col("word_start") + col("bit")).alias("session_no"),
            (bit_get(next_present_mask, "bit") == 1).alias("goes_on"),
        )
    )


def find_missing_bar_spans(bars: DataFrame) -> DataFrame:
    """Find each range of consecutive market sessions missing between two bars of the same code."""
    sessions = broadcast_if_small(_number_sessions(bars))
    code_window = Window.partitionBy("code").orderBy("session_no")
    return (
        _find_boundary_sessions(bars, sessions)
        .join(sessions, "session_no")
        .select(
            "code",
            col("session_after").alias("first_missing"),
            lead("session_before").over(code_window).alias("last_missing"),
            (lead("session_no").over(code_window) - col("session_no") - 1).alias(
                "n_sessions"
            ),
            "goes_on",
        )
        .filter(~col("goes_on") & (col("n_sessions") > 0))
        .drop("goes_on")
    )
