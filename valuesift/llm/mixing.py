"""Mix sources to target weights by hash-threshold sampling, using only built-in Spark functions.

Each source's target is split into full passes and a remainder. The remainder is filled with the
documents whose hash is below a threshold, found by histogram refinement: word counts are summed by
source and hash bucket, and the bucket where the cumulative sum reaches the remainder is subdivided
until one document is left. Documents are never sorted, and no task processes an entire source.

Samples are nested: with the same seed, a larger target selects a superset of a smaller one.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from valuesift.operators.joins import join_null_safe, lookup_join
from valuesift.sources.scratch import materialize

HASH_BITS = 60
BUCKET_BITS = 12


@dataclass(frozen=True)
class MixConfig:
    """The word budget and source weights for a mix.

    ``weights`` maps sources to weights, or is an expression over a table with one row per
    ``source`` and its ``source_size``. Sources without a positive weight are excluded. The budget
    is ``total_words`` if set, otherwise ``scale`` times the corpus word count. Each source is
    capped at ``max_passes`` passes, and any shortfall is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Column
    scale: float = 1.0
    total_words: int | None = None
    max_passes: int = 1
    seed: int = 0

    def weight(self) -> Column:
        """Return the weight of ``source`` as a non-null, non-negative double."""
        weight = self.weights
        if not isinstance(weight, Column):
            cases = [
                when(col("source").eqNullSafe(name), x) for name, x in weight.items()
            ]
            weight = coalesce(*cases, lit(0))
        return greatest(weight.cast("double"), lit(0.0))

    def draw(self) -> Column:
        """Return the seeded hash that sets a document's sampling order within its source."""
        hashed = xxhash64(lit(self.seed), "doc_id", "text")
        return shiftrightunsigned(hashed, 64 - HASH_BITS)


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def _compute_source_targets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per source with its ``source_size`` and ``target`` word count.

    Uses water-filling: sources saturate in order of capacity per unit weight. Each source yields a
    candidate level (words per unit weight) assuming all preceding sources are saturated, and the
    maximum candidate is the actual level.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    capacity = col("source_size") * float(config.max_passes)
    weight = col("weight")
    saturation_order = Window.orderBy(try_divide(capacity, weight), "source")
    all_rows = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_rows = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    remaining_rows = saturation_order.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    budget = coalesce(
        lit(config.total_words), F.sum("source_size").over(all_rows) * config.scale
    )
    allocated = coalesce(
        F.sum(when(weight > 0, capacity)).over(preceding_rows), lit(0.0)
    )
    level = coalesce(F.max("level").over(all_rows), lit(0.0))
    return (
        sources.withColumn("weight", config.weight())
        .withColumn(
            "level", try_divide(budget - allocated, F.sum(weight).over(remaining_rows))
        )
        .select(
            "source", "source_size", least(capacity, level * weight).alias("target")
        )
    )


def _compute_sampling_thresholds(sizes: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each source with ``missing`` words, find the hash ``threshold`` that comes closest."""
    resolved = []
    for shift in reversed(range(0, HASH_BITS, BUCKET_BITS)):
        sizes = sizes.select(
            "source", "size", "draw", shiftright("draw", shift).alias("bucket")
        )
        histogram = sizes.groupBy("source", "bucket").agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        preceding_words = F.sum("words").over(
            Window.partitionBy("source").orderBy("bucket")
        ) - col("words")
        boundaries = materialize(
            join_null_safe(histogram, wanted, ["source"])
            .withColumn("missing", col("missing") - preceding_words)
            .filter((col("missing") > 0) & (col("missing") <= col("words")))
        )
        is_single_hash = col("low") == col("high")
        threshold = col("low") + (2 * col("missing") >= col("words")).cast("long")
        resolved.append(
            boundaries.filter(is_single_hash).select(
                "source", threshold.alias("threshold")
            )
        )
        unresolved = boundaries.filter(~is_single_hash)
        if unresolved.isEmpty():
            break
        wanted = unresolved.select("source", "missing")
        join_keys = ["source", "bucket"]
        sizes = materialize(
            lookup_join(sizes, unresolved.select(join_keys), join_keys, "left_semi")
        )
    return reduce(DataFrame.union, resolved)


def _build_sampling_plan(
    docs: DataFrame, config: MixConfig
) -> tuple[DataFrame, DataFrame]:
    """Return per-document sizes and hashes, and per-source targets, full passes and thresholds."""
    size = word_count(col("text")).alias("size")
    sample_hash = config.draw().alias("draw")
    sizes = materialize(docs.select("doc_id", "source", size, sample_hash))
    passes = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast("int")
    targets = materialize(
        _compute_source_targets(sizes, config).withColumn("passes", passes)
    )
    remainder = col("target") - col("passes") * col("source_size")
    thresholds = _compute_sampling_thresholds(
        sizes, targets.select("source", remainder.alias("missing"))
    )
    return sizes, join_null_safe(targets, thresholds, ["source"], "left")


def _copy_count() -> Column:
    return col("passes") + when(col("draw") < col("threshold"), 1).otherwise(0)


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's number of ``copies`` in the mix and their total word count (``taken``).

    The other output columns are ``doc_id``, ``source``, ``size`` in words, and the source's
    ``source_size`` and ``target``. Documents are never split, so a source misses its target by at
    most half a document. Duplicate rows (same ID, source and text) are all counted, sampled
    together and returned. Null text has zero words, and a null source forms its own group. Other
    input columns are ignored, and empty input returns an empty result.
    """
    sizes, source_plan = _build_sampling_plan(docs, config)
    return lookup_join(sizes, source_plan, ["source"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (_copy_count() * col("size")).alias("taken"),
        _copy_count().alias("copies"),
        "source",
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mixed corpus by replicating each row according to ``plan_mix``.

    Copies are numbered from 1 in ``copy_no``, which replaces any existing column of that name. All
    other columns are preserved.
    """
    _, source_plan = _build_sampling_plan(docs, config)
    row = struct("*").alias("row")
    packed = docs.drop("copy_no").select("source", config.draw().alias("draw"), row)
    sampled = lookup_join(packed, source_plan, ["source"]).filter(_copy_count() > 0)
    return sampled.select(
        "row.*", explode(sequence(lit(1), _copy_count())).alias("copy_no")
    )
