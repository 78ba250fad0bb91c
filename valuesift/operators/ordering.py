"""Skew-safe row numbers, ranks, lags and medians for groups that may be too large for one task.

A window sends each group to a single task, and a run date, a sector or a hot company can hold a
large share of all rows. Each function therefore counts the largest group first, which reads its
input twice, and uses a plain window only if that group is small.

Otherwise the rows are range-partitioned, which splits large groups into evenly sized partitions
(*slices*). Each slice is processed independently, and one summary row per slice passes state to
the following slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    floor,
    lag,
    lead,
    lit,
    log1p,
    monotonically_increasing_id,
    rank,
    row_number,
    signum,
    spark_partition_id,
    when,
)

from valuesift.operators.joins import join_null_safe
from valuesift.sources.scratch import broadcast_if_small, materialize

# Maximum group size to process in a single task.
MAX_GROUP_ROWS = 100_000
# Resolution of the histogram used to locate quantiles: bin width is about 6% of the bin's values.
_BINS_PER_LOG_UNIT = 16


def sort_evenly(rows: DataFrame, *order: str) -> DataFrame:
    """Sort globally, breaking ties by source partition so hot keys stay spread across tasks."""
    salted = rows.withColumn("_origin", spark_partition_id())
    return salted.orderBy(*order, "_origin").drop("_origin")


def _has_large_group(rows: DataFrame, group: Sequence[str]) -> bool:
    max_group_size = rows.groupBy(*group).count().agg(F.max("count")).first()[0]
    return (max_group_size or 0) > MAX_GROUP_ROWS


def _range_partition(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort the rows and add a partition ID ``_slice`` and a ``_row`` ID consecutive within it.

    The result is materialized because range boundaries are sampled and must match for all consumers.
    """
    id_columns = {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
    return materialize(sort_evenly(rows, *order).withColumns(id_columns))


def _position_by_slices(
    rows: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    partitioned = _range_partition(rows, [*group, *order])
    group_window = Window.partitionBy(*group)
    rows_before = F.sum("_rows").over(group_window.orderBy("_slice")) - col("_rows")
    offsets = (
        partitioned.groupBy(*group, "_slice")
        .agg(count("*").alias("_rows"), F.min("_row").alias("_first"))
        .select(
            *group,
            "_slice",
            (rows_before - col("_first") + 1).alias("_offset"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    return join_null_safe(
        partitioned, broadcast_if_small(offsets), [*group, "_slice"]
    ).select(
        *rows.columns, (col("_row") + col("_offset")).alias("position"), "group_size"
    )


def with_position(
    rows: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``position``, the 1-based row number within the group, and ``group_size``."""
    if _has_large_group(rows, group):
        return _position_by_slices(rows, group, order)
    ordered_window = Window.partitionBy(*group).orderBy(*order)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.select(
        "*",
        row_number().over(ordered_window).cast("long").alias("position"),
        count("*").over(group_window).alias("group_size"),
    )


def _rank_by_slices(
    rows: DataFrame, group: Sequence[str], rank_col: str, sort_expr: Column
) -> DataFrame:
    numbered = _position_by_slices(
        rows.withColumn("_value", sort_expr), group, ["_value"]
    )
    ties = (
        numbered.groupBy(*group, "_value")
        .agg(F.min("position").alias(rank_col), count("*").alias("_rows"))
        .filter(col("_rows") > 1)
    )
    return (
        join_null_safe(numbered, broadcast_if_small(ties), [*group, "_value"], "left")
        .withColumn(rank_col, coalesce(rank_col, "position"))
        .drop("_value", "_rows", "position")
    )


def with_ranks(
    rows: DataFrame, group: Sequence[str], sort_exprs: Mapping[str, Column]
) -> DataFrame:
    """Add ``group_size`` and an ascending within-group SQL ``RANK`` for each named expression."""
    if _has_large_group(rows, group):
        for rank_col, sort_expr in sort_exprs.items():
            rows = _rank_by_slices(rows.drop("group_size"), group, rank_col, sort_expr)
        return rows
    group_window = Window.partitionBy(*group)
    ranks = {
        rank_col: rank().over(group_window.orderBy(sort_expr)).cast("long")
        for rank_col, sort_expr in sort_exprs.items()
    }
    return rows.withColumns(ranks).withColumn(
        "group_size", count("*").over(group_window)
    )


def with_previous(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value_col: str,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Add ``previous``, the lag of ``value_col`` within the group (null for the first row).

    If ``rows`` is expensive to compute, pass ``keys`` to use for the skew check instead. Its
    groups must be at least as large as those of ``rows``.
    """
    keys = rows.select(*group) if keys is None else keys
    if not _has_large_group(keys, keys.columns):
        ordered_window = Window.partitionBy(*group).orderBy(*order)
        return rows.withColumn("previous", lag(value_col).over(ordered_window))
    partitioned = _range_partition(rows, [*group, *order])
    # Copy each slice's last row into the next. The window and broadcast have one row per slice.
    boundary_ids = (
        partitioned.groupBy("_slice")
        .agg(F.max("_row").alias("_row"))
        .select(
            "_row", lead("_slice").over(Window.orderBy("_slice")).alias("_next_slice")
        )
    )
    overlap_rows = partitioned.join(broadcast(boundary_ids), "_row").select(
        *group,
        value_col,
        "_row",
        col("_next_slice").alias("_slice"),
        lit(True).alias("_borrowed"),
    )
    slice_window = Window.partitionBy(*group, "_slice").orderBy("_row")
    return (
        partitioned.unionByName(overlap_rows, allowMissingColumns=True)
        .withColumn("previous", lag(value_col).over(slice_window))
        .filter(col("_borrowed").isNull())
        .select(*rows.columns, "previous")
    )


def _log_bin(value_col: str) -> Column:
    return floor(signum(value_col) * log1p(F.abs(value_col)) * _BINS_PER_LOG_UNIT)


def _build_histogram(binned: DataFrame, group: Sequence[str]) -> DataFrame:
    """Count rows per group and ``_bin``, with cumulative counts and the group's ``_total``.

    ``_below`` excludes the current bin and ``_through`` includes it.
    """
    group_window = Window.partitionBy(*group)
    return (
        binned.groupBy(*group, "_bin")
        .count()
        .withColumn("_through", F.sum("count").over(group_window.orderBy("_bin")))
        .withColumn("_total", F.sum("count").over(group_window))
        .withColumn("_below", col("_through") - col("count"))
    )


def with_tile(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], n_tiles: int
) -> DataFrame:
    """Add the quantile bucket ``tile``: ``1 + floor(n_tiles * i / n)`` for 0-based row i of n in a group.

    The first ``order`` column must be numeric and finite. Its histogram locates the bin where each
    tile starts, and only rows in those boundary bins are sorted; for all other rows the bin
    determines the tile exactly. The input is read three times.
    """
    binned = rows.withColumn("_bin", _log_bin(order[0]))
    cuts = range(1, n_tiles)
    reaches_cut = {
        cut: n_tiles * (col("_through") - 1) >= cut * col("_total") for cut in cuts
    }
    boundary_aggs = [
        F.min(when(reaches_cut[cut], col(name))).alias(f"{name}_{cut}")
        for cut in cuts
        for name in ("_bin", "_below")
    ]
    total = F.max("_total").alias("_total")
    boundaries = (
        _build_histogram(binned, group).groupBy(*group).agg(total, *boundary_aggs)
    )
    rows_below, tile = lit(None), lit(1)
    for cut in cuts:
        first_bin = col(f"_bin_{cut}")
        rows_below = when(col("_bin") == first_bin, col(f"_below_{cut}")).otherwise(
            rows_below
        )
        tile = when(col("_bin") > first_bin, cut + 1).otherwise(tile)
    joined = join_null_safe(binned, broadcast_if_small(boundaries), group).withColumn(
        "_below", rows_below
    )
    is_interior = col("_below").isNull()
    boundary_rows = joined.filter(~is_interior).select(
        *rows.columns, "_below", "_total"
    )
    numbered = with_position(
        materialize(boundary_rows, "zstd"), [*group, "_below"], order
    )
    tile_from_position = expr(
        f"cast(1 + {n_tiles} * (_below + position - 1) div _total as int)"
    )
    interior_rows = joined.filter(is_interior).select(*rows.columns, tile.alias("tile"))
    return interior_rows.unionByName(
        numbered.select(*rows.columns, tile_from_position.alias("tile"))
    )


def compute_exact_medians(
    rows: DataFrame, group: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's exact ``median``, averaging the two middle values for even counts.

    Values must be finite. A log-scale histogram, whose bin count is bounded for doubles, locates
    the bins containing the median. Only the few percent of rows in those bins are then sorted.
    """
    binned = rows.select(*group, value_col, _log_bin(value_col).alias("_bin"))
    median_bins = (
        _build_histogram(binned, group)
        .filter(col("_total").between(2 * col("_below"), 2 * col("_through")))
        .drop("count", "_through")
    )
    candidates = materialize(
        join_null_safe(binned, broadcast_if_small(median_bins), [*group, "_bin"])
    )
    return (
        with_position(candidates, [*group, "_bin"], [value_col])
        .filter((2 * (col("_below") + col("position")) - col("_total")).between(0, 2))
        .groupBy(*group)
        .agg(avg(value_col).alias("median"))
    )
