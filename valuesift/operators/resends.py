"""Deduplicate resent bars, keeping the latest delivery, with minimal shuffling.

Duplicates are rare, so map-side aggregation of all bars fills task memory and removes almost no
rows. Only hot keys, the few codes with a large share of the rows, are pre-aggregated. All other
bars are shuffled once, directly to their target partition.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from valuesift.operators.partitioning import estimate_num_partitions

# A code with more than this fraction of the rows would skew its partition and cause a straggler.
HOT_SHARE = 0.005


def _deduplicate_by_day(
    bars: DataFrame, date_col: str, value_cols: Sequence[str]
) -> DataFrame:
    latest_values = [max_by(name, "seq").alias(name) for name in value_cols]
    return bars.groupBy("code", date_col).agg(F.max("seq").alias("seq"), *latest_values)


def deduplicate_hot_codes(
    bars: DataFrame, date_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Drop bars with a null code and, for hot codes only, keep the latest delivery per day."""
    valid_bars = bars.filter(col("code").isNotNull()).select(
        "code", date_col, "seq", *value_cols
    )
    is_hot = col("code").isin(valid_bars.freqItems(["code"], HOT_SHARE).first()[0])
    return _deduplicate_by_day(
        valid_bars.filter(is_hot), date_col, value_cols
    ).unionByName(valid_bars.filter(~is_hot))


class CodePartitionedRows(NamedTuple):
    """Rows partitioned by ``code``, with the partition count needed to co-partition other data."""

    rows: DataFrame
    n_tasks: int


def get_latest_deliveries(
    bars: DataFrame, date_col: str, value_cols: Sequence[str]
) -> CodePartitionedRows:
    """Return the latest delivery per code and day. Windows by code need no further shuffle."""
    n_partitions = estimate_num_partitions(bars.sparkSession, bars.count())
    partitioned = deduplicate_hot_codes(bars, date_col, value_cols).repartition(
        n_partitions, "code"
    )
    return CodePartitionedRows(
        _deduplicate_by_day(partitioned, date_col, value_cols), n_partitions
    )
