"""Estimate each sector's typical price/earnings ratio by iterative sigma clipping.

A sector's retained values are always those between two bounds, so the iteration state is one
summary per sector and the values themselves are never rewritten.
"""

from collections.abc import Callable, Iterator
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    avg,
    col,
    collect_list,
    inline,
    lit,
    sequence,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    transform,
    try_divide,
    when,
)

from valuesift.functions.arrays import array_sum, let
from valuesift.functions.metrics import is_comparable
from valuesift.functions.numbers import is_finite_positive
from valuesift.operators.joins import join_null_safe
from valuesift.operators.ordering import MAX_GROUP_ROWS
from valuesift.operators.sectors import SECTOR_KEYS
from valuesift.sources.scratch import broadcast_if_small, materialize
from valuesift.sources.tables import union_batches

# Squaring values above this threshold, or below its reciprocal, could overflow or underflow a
# double. Such values are rescaled by a power of two, which keeps the division exact.
_RESCALE_THRESHOLD = 2.0**400
_SCALE_FACTOR = 2.0**600


def _summarize_with_scaling(
    max_value: Column, summarize: Callable[[float], Column]
) -> Column:
    return (
        when(max_value > _RESCALE_THRESHOLD, summarize(_SCALE_FACTOR))
        .when(max_value < 1 / _RESCALE_THRESHOLD, summarize(1 / _SCALE_FACTOR))
        .otherwise(summarize(1.0))
    )


def _summarize_rows(sigmas: float) -> Column:
    """Aggregate ``per`` into its count, mean, min, max and allowed deviation (``reach``)."""

    def summarize(scale: float) -> Column:
        return struct(
            F.count("*").alias("n"),
            (avg(col("per") / scale) * scale).alias("mean"),
            F.min("per").alias("min"),
            F.max("per").alias("max"),
            (sigmas * stddev_samp(col("per") / scale) * scale).alias("reach"),
        )

    return _summarize_with_scaling(F.max("per"), summarize)


def _summarize_array(values: Column, sigmas: float) -> Column:
    """Compute the same summary as ``_summarize_rows`` for an array column."""
    size = F.size(values).cast("long")

    def summarize(scale: Column) -> Column:
        def build_summary(mean: Column) -> Column:
            sum_squares = array_sum(
                transform(values, lambda value: (value / scale - mean) ** 2)
            )
            return struct(
                size.alias("n"),
                (mean * scale).alias("mean"),
                array_min(values).alias("min"),
                array_max(values).alias("max"),
                (sigmas * sqrt(try_divide(sum_squares, size - 1)) * scale).alias(
                    "reach"
                ),
            )

        return let(
            array_sum(transform(values, lambda value: value / scale)) / size,
            build_summary,
        )

    return let(_summarize_with_scaling(array_max(values), lit), summarize)


def _is_inlier(value: Column, summary: Column) -> Column:
    """Check that the value is within the summary's bounds and is not an outlier."""
    within_limit = (F.abs(value - summary["mean"]) <= summary["reach"]).eqNullSafe(True)
    has_spread = is_finite_positive(summary["reach"]).eqNullSafe(True)
    return value.between(summary["min"], summary["max"]) & (within_limit | ~has_spread)


def _has_converged(summary: Column) -> Column:
    return _is_inlier(summary["min"], summary) & _is_inlier(summary["max"], summary)


def _clip_small_sectors(
    values: DataFrame, sectors: DataFrame, sigmas: float
) -> DataFrame:
    """Collect each small sector's values into an array and clip it until convergence."""

    def clip(state: Column, iteration: Column) -> Column:
        inliers = F.filter("values", lambda value: _is_inlier(value, state["summary"]))
        summary = let(inliers, lambda remaining: _summarize_array(remaining, sigmas))
        next_state = struct(summary.alias("summary"), iteration.alias("n_rounds"))
        return when(_has_converged(state["summary"]), state).otherwise(next_state)

    # Each iteration before convergence removes a value, so the array size is an upper bound.
    iterations = sequence(lit(1), F.size("values"))
    final_state = aggregate(
        iterations, struct("summary", lit(0).alias("n_rounds")), clip
    )
    return (
        join_null_safe(values, sectors, SECTOR_KEYS)
        .groupBy(*sectors.columns)
        .agg(sort_array(collect_list("per")).alias("values"))
        .select(*SECTOR_KEYS, "n_start", inline(array(final_state)))
    )


def _clip_large_sectors(
    values: DataFrame, sectors: DataFrame, sigmas: float
) -> Iterator[DataFrame]:
    """Clip large sectors with one aggregation per iteration, yielding them as they converge."""
    for iteration in count(1):
        if sectors.isEmpty():
            return
        summaries = broadcast_if_small(
            join_null_safe(values, sectors, SECTOR_KEYS)
            .filter(_is_inlier(col("per"), col("summary")))
            .groupBy(*SECTOR_KEYS, "n_start")
            .agg(_summarize_rows(sigmas).alias("summary"))
        )
        yield summaries.filter(_has_converged(col("summary"))).withColumn(
            "n_rounds", lit(iteration)
        )
        sectors = summaries.filter(~_has_converged(col("summary")))


def sigma_clip_per(
    metrics: DataFrame, sigmas: float = 3.0, max_gathered: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Summarize ``per`` by run date and sector after iteratively clipping at ``sigmas`` std devs.

    Only sectors with at most ``max_gathered`` values are collected into a single task.
    """
    if sigmas < 1:
        raise ValueError(
            "sigmas must be at least 1, or a step could remove every value"
        )
    values = materialize(
        metrics.filter(is_comparable("per")).select(*SECTOR_KEYS, "per")
    )
    sectors = broadcast_if_small(
        values.groupBy(*SECTOR_KEYS).agg(
            F.count("*").alias("n_start"), _summarize_rows(sigmas).alias("summary")
        )
    )
    is_converged = _has_converged(col("summary"))
    is_small = col("n_start") <= max_gathered
    converged_batches = [
        sectors.filter(is_converged).withColumn("n_rounds", lit(0)),
        _clip_small_sectors(values, sectors.filter(~is_converged & is_small), sigmas),
        *_clip_large_sectors(values, sectors.filter(~is_converged & ~is_small), sigmas),
    ]
    return union_batches(converged_batches).select(
        *SECTOR_KEYS,
        "n_start",
        "n_rounds",
        col("summary.n").alias("n_kept"),
        col("summary.mean").alias("mean_per"),
        col("summary.max").alias("max_per"),
    )
