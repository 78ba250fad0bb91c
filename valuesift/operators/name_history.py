"""SCD Type 2 history of company names, built from the undated listings of successive runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, max_by, when

from valuesift.sources.scratch import broadcast_if_small

_COMPANY_KEYS = ["feed_id", "code"]


def get_snapshot_names(listings: DataFrame) -> DataFrame:
    """Deduplicate listings to the minimum ``company_name`` per feed, run date and code."""
    return listings.groupBy(*_COMPANY_KEYS, "run_date").agg(
        F.min("company_name").alias("company_name")
    )


def merge_snapshots(
    history: DataFrame, merged_runs: DataFrame, new_names: DataFrame
) -> DataFrame:
    """Merge the snapshots in ``new_names``, which may arrive out of order, into the name history.

    ``merged_runs`` lists the ``feed_id`` and ``run_date`` of the snapshots already in the history;
    ``new_names`` must not include them. Intervals that ended before a feed's first new snapshot
    pass through unchanged. The rest are expanded to one row per snapshot, starting from the one
    before the first new snapshot, and rebuilt. The usual case of appending the latest snapshot
    therefore processes two rows per company.
    """
    # These windows are small: one row per run date in each feed.
    feed_window = Window.partitionBy("feed_id")
    snapshots = broadcast_if_small(
        merged_runs.withColumn("is_new", lit(False))
        .unionByName(
            new_names.select(
                "feed_id", "run_date", lit(True).alias("is_new")
            ).distinct()
        )
        .withColumn("next_date", lead("run_date").over(feed_window.orderBy("run_date")))
        .withColumn(
            "first_new", F.min(when(col("is_new"), col("run_date"))).over(feed_window)
        )
    )
    first_new_dates = snapshots.filter(col("run_date") == col("first_new")).select(
        "feed_id", "first_new"
    )
    is_unaffected = col("first_new").isNull() | (col("valid_to") < col("first_new"))
    unaffected_history = (
        history.join(first_new_dates, "feed_id", "left")
        .filter(is_unaffected)
        .drop("first_new")
    )

    snapshots_to_reprocess = snapshots.filter(
        ~col("is_new") & (coalesce("next_date", "first_new") >= col("first_new"))
    )
    is_valid_at_run = (col("run_date") >= col("valid_from")) & (
        col("valid_to").isNull() | (col("run_date") < col("valid_to"))
    )
    # Only the snapshot before the first new one keeps valid_from, as it covers the earlier dates.
    original_valid_from = when(col("run_date") < col("first_new"), col("valid_from"))
    observations = (
        history.join(snapshots_to_reprocess, "feed_id")
        .filter(is_valid_at_run)
        .unionByName(
            new_names.join(snapshots, ["feed_id", "run_date"]), allowMissingColumns=True
        )
        .withColumn("since", original_valid_from.otherwise(col("run_date")))
    )
    return unaffected_history.unionByName(_merge_consecutive_intervals(observations))


def _merge_consecutive_intervals(observations: DataFrame) -> DataFrame:
    """Collapse a company's consecutive snapshots with the same name into one validity interval."""
    company_window = Window.partitionBy(*_COMPANY_KEYS).orderBy("run_date")
    extends_interval = lag("next_date").over(company_window).eqNullSafe(
        col("run_date")
    ) & (lag("company_name").over(company_window).eqNullSafe(col("company_name")))
    return (
        observations.withColumn("opened", when(~extends_interval, col("since")))
        .withColumn("valid_from", F.max("opened").over(company_window))
        .groupBy(*_COMPANY_KEYS, "valid_from", "company_name")
        .agg(max_by("next_date", "run_date").alias("valid_to"))
    )
