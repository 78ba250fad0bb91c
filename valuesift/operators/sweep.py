"""Count the matches for every combination in a threshold grid in a single pass.

Combinations are indexed, and those that a row satisfies are encoded as a bitmask of a few words.
Masks are ORed per code and per run date, so exact distinct counts need one row per code instead of
one per code and combination.
"""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    grouping,
    lit,
    posexplode,
    sequence,
    when,
)

from valuesift.config import Thresholds
from valuesift.functions.metrics import (
    THRESHOLD_FIELDS,
    METRICS,
    PRICE_RATIOS,
    meets_thresholds,
)

DEFAULT_LEVELS = {
    "per_max": (10, 15, 20, 25, 30),
    "pbr_max": (1, 2, 3, 4, 5),
    "roe_min": (5, 10, 15),
    "sales_growth_min": (0, 10, 20),
    "op_growth_min": (0, 10, 20),
}

_WORD_BITS = 63
_COUNT_COLUMNS = ("n_matches", "n_codes", "n_run_dates")


class ThresholdGrid:
    """The Cartesian product of threshold levels. Level 0 is the strictest for each metric."""

    def __init__(self, levels: Mapping[str, Sequence[float]] = DEFAULT_LEVELS):
        self._levels = {
            metric: sorted(levels[field], reverse=metric not in PRICE_RATIOS)
            for metric, field in THRESHOLD_FIELDS.items()
        }
        self._combinations = list(
            product(*[range(len(limits)) for limits in self._levels.values()])
        )
        self.size = len(self._combinations)
        self.loosest = Thresholds(*[limits[-1] for limits in self._levels.values()])

    def tightest_level(self, metric: str) -> Column:
        """Return the index of the strictest level that the metric's value satisfies."""
        value = col(metric)
        limits = self._levels[metric]
        checks = [
            value <= limit if metric in PRICE_RATIOS else value >= limit
            for limit in limits
        ]
        return coalesce(
            *[when(condition, level) for level, condition in enumerate(checks)]
        )

    def masks(self) -> list[Column]:
        """Return a row's bitmask words. Metric columns must hold their ``tightest_level``."""
        offsets = range(0, self.size, _WORD_BITS)
        return [
            self._word(self._combinations[offset : offset + _WORD_BITS])
            for offset in offsets
        ]

    def _word(self, combinations: list[tuple[int, ...]]) -> Column:
        lookups = []
        for axis, (metric, limits) in enumerate(self._levels.items()):
            level_masks = [
                sum(
                    1 << bit
                    for bit, levels in enumerate(combinations)
                    if levels[axis] >= level
                )
                for level in range(len(limits))
            ]
            lookups.append(
                f"array({', '.join(f'{mask}L' for mask in level_masks)})[{metric}]"
            )
        return expr(" & ".join(lookups))

    def thresholds(self, combination_id: Column) -> list[Column]:
        """Decode a combination ID into its five threshold columns."""
        columns, stride = [], self.size
        for metric, limits in self._levels.items():
            stride //= len(limits)
            level = (floor(combination_id / stride) % len(limits)).cast("int")
            columns.append(get(lit(limits), level).alias(THRESHOLD_FIELDS[metric]))
        return columns


def _build_weighted_masks(metrics: DataFrame, grid: ThresholdGrid) -> DataFrame:
    """Build a bitmask and its count weights per level combination, per code and per run date."""
    levels = {metric: grid.tightest_level(metric) for metric in METRICS}
    return (
        metrics.filter(meets_thresholds(grid.loosest))
        .withColumns(levels)
        .withColumn("levels", array(*METRICS))
        .groupingSets(
            [["levels"], ["code"], ["run_date"]], "levels", "code", "run_date"
        )
        .agg(
            array(*map(bit_or, grid.masks())).alias("mask"),
            ((1 - grouping("levels")) * count("*")).alias("n_matches"),
            (1 - grouping("code")).alias("n_codes"),
            (1 - grouping("run_date")).alias("n_run_dates"),
        )
    )


def sweep_thresholds(metrics: DataFrame, grid: ThresholdGrid) -> DataFrame:
    """Count matching rows, distinct codes and distinct run dates for every grid combination."""
    sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    combination_counts = (
        _build_weighted_masks(metrics, grid)
        .select(*_COUNT_COLUMNS, posexplode("mask").alias("word_no", "word"))
        .groupBy("word_no", "word")
        .agg(*sums)
        .withColumn("bit", explode(sequence(lit(0), lit(_WORD_BITS - 1))))
        .filter(bit_get("word", "bit") == 1)
        .groupBy((col("word_no") * _WORD_BITS + col("bit")).alias("id"))
        .agg(*sums)
    )
    return (
        metrics.sparkSession.range(grid.size)
        .join(combination_counts, "id", "left")
        .select(*grid.thresholds(col("id")), *_COUNT_COLUMNS)
        .fillna(0)
    )
