"""Evaluate many threshold sets against a metric history without a cross join."""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    rint,
    sequence,
    when,
)

from valuesift.config import Thresholds
from valuesift.functions.metrics import THRESHOLD_FIELDS, PRICE_RATIOS, meets_thresholds
from valuesift.sources.scratch import broadcast_if_small, materialize

# The increment added to each threshold per relaxation step, and the maximum number of steps.
RELAXATION_STEP = Thresholds(2.0, 0.25, -1.0, -1.0, -1.0)
MAX_RELAXATION_STEPS = 20

_TOP_BAND = 8


def _band(ratio: Column) -> Column:
    """Bucket a positive ratio into log2 bands (< 2, < 4, < 8, ...); the top band is unbounded."""
    return floor(least(log2(greatest(ratio, lit(1.0))), lit(_TOP_BAND)))


def _with_defaults(profiles: DataFrame) -> DataFrame:
    return profiles.select("profile_id", *THRESHOLD_FIELDS.values()).fillna(
        asdict(Thresholds())
    )


def get_loosest_thresholds(profiles: DataFrame) -> Thresholds:
    """Return the most permissive value of each threshold across all profiles."""
    bounds = [
        (F.max if m in PRICE_RATIOS else F.min)(field)
        for m, field in THRESHOLD_FIELDS.items()
    ]
    return Thresholds(*map(lit, _with_defaults(profiles).agg(*bounds).first()))


def match_profiles(metrics: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each metric row once per matching ``profile_id``. Null thresholds use the defaults.

    Profiles are exploded into every price/earnings and price/book band they can match. The bands
    serve as equi-join keys, so each row is only compared with its candidate profiles.
    """
    banded_profiles = _with_defaults(profiles)
    banded_metrics = metrics
    for ratio in PRICE_RATIOS:
        eligible_bands = sequence(lit(0), _band(col(THRESHOLD_FIELDS[ratio])))
        banded_profiles = banded_profiles.withColumn(
            f"{ratio}_band", explode(eligible_bands)
        )
        banded_metrics = banded_metrics.withColumn(f"{ratio}_band", _band(col(ratio)))
    return (
        banded_metrics.join(
            broadcast_if_small(banded_profiles),
            [f"{ratio}_band" for ratio in PRICE_RATIOS],
        )
        .filter(meets_thresholds(Thresholds(*map(col, THRESHOLD_FIELDS.values()))))
        .select("profile_id", *metrics.columns)
    )


def relaxed(
    thresholds: Thresholds, steps: int | Column = MAX_RELAXATION_STEPS
) -> Thresholds:
    """Return the thresholds relaxed by the given number of steps (the maximum by default)."""
    return Thresholds(
        *[
            getattr(thresholds, name) + step * steps
            for name, step in asdict(RELAXATION_STEP).items()
        ]
    )


def _first_matching_step(thresholds: Thresholds) -> Column:
    """Return the first relaxation step at which the row matches, or null if it never does."""
    steps_needed = [
        (col(metric) - getattr(thresholds, field)) / getattr(RELAXATION_STEP, field)
        for metric, field in THRESHOLD_FIELDS.items()
    ]
    # The quotient may have floating-point error, so test the criteria to pick this step or the next.
    nearest = rint(greatest(lit(0.0), *steps_needed)).try_cast("int")
    first_step = when(
        meets_thresholds(relaxed(thresholds, nearest)), nearest
    ).otherwise(nearest + 1)
    return when(meets_thresholds(relaxed(thresholds)), first_step)


def screen_with_relaxation(
    metrics: DataFrame,
    thresholds: Thresholds = Thresholds(),
    companies_per_match: int = 10,
) -> DataFrame:
    """Screen each run date, relaxing thresholds until one in ``companies_per_match`` matches.

    Relaxation is monotonic: it only adds matches. Each row's first matching step is computed once,
    and a cumulative histogram gives each date's final step without rerunning the screen.
    """
    entry_steps = materialize(
        metrics.select(
            "run_date", "code", _first_matching_step(thresholds).alias("entry_step")
        )
    )
    run_window = Window.partitionBy("run_date")
    cumulative_matches = F.sum("count").over(
        run_window.orderBy(asc_nulls_last("entry_step"))
    )
    target_step = F.min(when(col("enough"), col("entry_step")))
    final_steps = (
        entry_steps.groupBy("run_date", "entry_step")
        .count()
        .withColumn(
            "enough",
            cumulative_matches * companies_per_match >= F.sum("count").over(run_window),
        )
        .groupBy("run_date")
        .agg(
            coalesce(target_step, lit(MAX_RELAXATION_STEPS)).alias("final_step"),
            target_step.isNotNull().alias("reached"),
        )
    )
    return entry_steps.join(broadcast_if_small(final_steps), "run_date").filter(
        col("entry_step") <= col("final_step")
    )
