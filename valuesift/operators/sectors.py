"""Sector statistics and rankings, computed without shuffling a large sector to one partition."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, explode, lit, when

from valuesift.functions.metrics import all_of, comparable_or_null, is_comparable
from valuesift.operators.joins import join_null_safe
from valuesift.operators.ordering import compute_exact_medians, with_ranks
from valuesift.operators.reshape import pivot_value, unpivot
from valuesift.sources.scratch import broadcast_if_small, materialize

SECTOR_KEYS = ["run_date", "sector_name"]
_RATIOS = ("per", "pbr", "roe")


def summarize_sectors(metrics: DataFrame) -> DataFrame:
    """Compute counts and exact median ratios per run date, for each sector and the whole market."""
    keys = ["run_date", "is_total", "sector_name"]
    ratios = [comparable_or_null(ratio).alias(ratio) for ratio in _RATIOS]
    rollup_rows = (
        materialize(metrics.select(*SECTOR_KEYS, "passes", *ratios))
        .withColumn("is_total", explode(lit([False, True])))
        .withColumn("sector_name", when(~col("is_total"), col("sector_name")))
    )
    counts = rollup_rows.groupBy(*keys).agg(
        count("*").alias("n_codes"), count_if("passes").alias("n_matches")
    )
    ratio_values = unpivot(
        rollup_rows, keys, {ratio: col(ratio) for ratio in _RATIOS}, "ratio"
    )
    medians = (
        compute_exact_medians(ratio_values, [*keys, "ratio"], "value")
        .groupBy(*keys)
        .agg(
            *[
                pivot_value("median", "ratio", ratio).alias(f"median_{ratio}")
                for ratio in _RATIOS
            ]
        )
    )
    return join_null_safe(counts, medians, keys, "left")


def rank_within_sectors(metrics: DataFrame) -> DataFrame:
    """Rank companies within their sector, where 1 is the cheapest or the most profitable."""
    is_rankable = col("sector_name").isNotNull() & all_of(map(is_comparable, _RATIOS))
    peers = materialize(
        metrics.filter(is_rankable).select(*SECTOR_KEYS, "code", *_RATIOS)
    )
    sort_keys = {
        "per_rank": col("per"),
        "pbr_rank": col("pbr"),
        "roe_rank": -col("roe"),
    }
    return (
        with_ranks(peers, SECTOR_KEYS, sort_keys)
        .join(
            broadcast_if_small(compute_exact_medians(peers, SECTOR_KEYS, "per")),
            SECTOR_KEYS,
        )
        .select(
            "run_date",
            "code",
            "sector_name",
            col("group_size").alias("n_peers"),
            *sort_keys,
            (col("per") / col("median")).alias("per_to_median"),
        )
    )
