"""Match reports over a metric history: funnel, near misses, rankings, changes and streaks."""

from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from valuesift.config import Thresholds
from valuesift.functions.metrics import (
    FUNDAMENTALS,
    METRICS,
    PRICE_RATIOS,
    all_of,
    metric_filters,
    is_candidate,
    metric_pass_flags,
)
from valuesift.operators.checks import OK
from valuesift.operators.listing import attach_listing_column
from valuesift.sources.scratch import broadcast_if_small, materialize


def compute_funnel(
    metrics: DataFrame, run_dates: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Count the companies remaining after each successive criterion, per run date."""
    is_complete = all_of(col(metric).isNotNull() for metric in METRICS)
    stages = ["n_complete", *[f"after_{metric}" for metric in METRICS]]
    cumulative_filters = accumulate(
        metric_filters(thresholds).values(), and_, initial=is_complete
    )
    counts = metrics.groupBy("run_date").agg(
        count("*").alias("n_codes"),
        *[
            count_if(condition).alias(stage)
            for stage, condition in zip(stages, cumulative_filters)
        ],
    )
    return run_dates.join(counts, "run_date", "left").fillna(0, ["n_codes", *stages])


def _failing_metrics(thresholds: Thresholds) -> Column:
    """Return the comma-separated names of the metrics that fail their criterion."""
    return concat_ws(
        ",",
        *[
            when(~passes, name)
            for name, passes in metric_pass_flags(thresholds).items()
        ],
    )


def is_near_miss_candidate(thresholds: Thresholds = Thresholds()) -> Column:
    """Flag rows failing at most one fundamental criterion; ``near_misses`` needs their price."""
    pass_flags = metric_pass_flags(thresholds)
    return sum((~pass_flags[metric]).cast("int") for metric in FUNDAMENTALS) <= 1


def near_misses(metrics: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Return rows that fail exactly one criterion, with the metric, its value and the reason."""
    failed_metric = col("failed_metric")
    value = col("metric_value")
    reason = (
        when(value.isNull(), "missing")
        .when(~failed_metric.isin(*PRICE_RATIOS), "too_low")
        .when(value <= 0, "not_positive")
        .otherwise("too_high")
    )
    return (
        metrics.withColumn("failed_metric", _failing_metrics(thresholds))
        .filter(failed_metric.isin(*METRICS))
        .withColumn(
            "metric_value",
            coalesce(*[when(failed_metric == m, col(m)) for m in METRICS]),
        )
        .select("run_date", "code", failed_metric, value, reason.alias("reason"))
    )


def get_top_matches(
    metrics: DataFrame, listing: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` lowest-P/E matches per run date, with their rank and the match count.

    Spark applies the rank limit in each task before the shuffle, so the window never processes
    all rows of a run date.
    """
    matches = materialize(
        metrics.filter("passes").select("run_date", "code", "per", "roe")
    )
    rank_window = Window.partitionBy("run_date").orderBy("per", desc("roe"), "code")
    top_matches = matches.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    counts = matches.groupBy("run_date").agg(count("*").alias("n_matches"))
    return (
        attach_listing_column(
            top_matches.join(counts, "run_date"), listing, "issuer_name"
        )
        .withColumnRenamed("issuer_name", "company_name")
        .select("run_date", "place", "code", "company_name", "per", "roe", "n_matches")
    )


def _get_successful_runs(checks: DataFrame) -> DataFrame:
    """Number the runs that passed input checks and add the previous and next successful dates."""
    # An unpartitioned window is safe here: there is only one row per run date.
    run_window = Window.orderBy("run_date")
    return broadcast_if_small(
        checks.filter(col("status") == OK).select(
            "run_date",
            row_number().over(run_window).alias("run_no"),
            lag("run_date").over(run_window).alias("date_before"),
            lead("run_date").over(run_window).alias("date_after"),
        )
    )


def is_ever_candidate(thresholds: Thresholds = Thresholds()) -> Column:
    """Flag all rows of companies that are ever candidates; ``find_match_changes`` needs their price."""
    return bool_or(is_candidate(thresholds)).over(Window.partitionBy("code"))


def find_match_changes(
    metrics: DataFrame, checks: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return companies that entered or left the matches since the previous successful run, and why.

    A window compares each match with its company's adjacent runs in one pass, avoiding a self-join.
    """
    company_window = Window.partitionBy("code").orderBy("run_no")

    def failure_reason_at(offset: int) -> Column:
        """Return why the company fails ``offset`` runs later, or an empty string if it matches."""
        has_row = lead("run_no", offset).over(company_window) == col("run_no") + offset
        return when(has_row, lead("failing", offset).over(company_window)).otherwise(
            "no_filing"
        )

    def build_event(
        change: str, run_date_col: str, previous_date_col: str, reason_col: str
    ) -> Column:
        return struct(
            col(run_date_col).alias("run_date"),
            col(previous_date_col).alias("previous_date"),
            lit(change).alias("change"),
            col(reason_col).alias("reason"),
        )

    events = array(
        build_event("entered", "run_date", "date_before", "obstacle_before"),
        build_event("left", "date_after", "run_date", "obstacle_after"),
    )
    return (
        metrics.join(_get_successful_runs(checks), "run_date")
        .withColumn("failing", _failing_metrics(thresholds))
        .withColumns(
            {
                "obstacle_before": failure_reason_at(-1),
                "obstacle_after": failure_reason_at(1),
            }
        )
        .filter(col("failing") == "")
        .select("code", inline(events))
        .filter(col("run_date").isNotNull() & (col("reason") != ""))
        .withColumn("reason", when(col("previous_date").isNotNull(), col("reason")))
        .select("run_date", "code", "previous_date", "change", "reason")
    )


def find_match_streaks(metrics: DataFrame, checks: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive successful runs in which a company matched."""
    match_no = row_number().over(Window.partitionBy("code").orderBy("run_no"))
    return (
        metrics.filter("passes")
        .join(_get_successful_runs(checks), "run_date")
        .withColumn("runs_missed", col("run_no") - match_no)
        .groupBy("code", "runs_missed")
        .agg(
            F.min("run_date").alias("first_date"),
            F.max("run_date").alias("last_date"),
            count("*").alias("n_runs"),
            min_by("price", "run_no").alias("first_price"),
            max_by("price", "run_no").alias("last_price"),
            bool_or(col("date_after").isNull()).alias("is_open"),
        )
        .drop("runs_missed")
    )
