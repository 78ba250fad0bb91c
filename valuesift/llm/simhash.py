"""Detect near-duplicate documents using SimHash fingerprints and the pigeonring principle.

Split two fingerprints into m segments arranged in a ring. If they differ in at most d bits, there
is a starting segment from which every chain of l consecutive segments differs in at most l * d / m
bits (Qin and Xiao, 2018). Short chains must match exactly, so they serve as join keys. Longer
chains prune the resulting candidate pairs before the full Hamming distance check.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    when,
)

from valuesift.llm.components import distinct_nodes, with_component_min_key
from valuesift.llm.documents import deduplicate_documents, exclude_documents
from valuesift.llm.texts import map_texts
from valuesift.operators.joins import lookup_join
from valuesift.sources.scratch import materialize

HASH_SEED = 42
# Maximum distinct fingerprints per bucket. Larger buckets are split on more bits before pairing.
MAX_BUCKET = 128

_BUCKET_COLUMNS = ["start", "mask", "bits"]


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> pa.Array:
    return pa.array(
        [_compute_fingerprint(text, shingle_words) for text in texts], pa.int64()
    )


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, A to Z are lower-cased, and shingles are weighted by frequency. A text with
    fewer than ``shingle_words`` words forms one shingle. Null or blank text has fingerprint zero.
    """
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


@dataclass(frozen=True)
class FingerprintRing:
    """Models a fingerprint as a ring of equal segments, rotated so that a chain starts at bit 0."""

    max_distance: int
    n_segments: int = 8

    def __post_init__(self):
        if 64 % self.n_segments or not 0 <= self.max_distance < self.n_segments > 1:
            raise ValueError(
                "n_segments must divide 64 and exceed both max_distance and 1"
            )

    @property
    def segment_bits(self) -> int:
        """Number of bits per segment."""
        return 64 // self.n_segments

    @property
    def chains(self) -> dict[int, int]:
        """Bitmask of the longest chain for each distance threshold, excluding the full ring."""
        return {
            length
            * self.max_distance
            // self.n_segments: (1 << length * self.segment_bits)
            - 1
            for length in range(1, self.n_segments)
        }

    def turned(self, fingerprint: Column, start_segment: Column) -> Column:
        """Rotate the fingerprint right so that ``start_segment`` occupies its lowest bits."""
        shift = start_segment * self.segment_bits
        right_shifted = call_function("shiftrightunsigned", fingerprint, shift)
        return right_shifted.bitwiseOR(
            call_function("shiftleft", fingerprint, 64 - shift)
        )

    def is_viable(self, diff_bits: Column) -> Column:
        """Check that every chain from bit 0 of ``diff_bits`` is within its distance threshold."""
        conditions = (
            bit_count(diff_bits.bitwiseAND(mask)) <= threshold
            for threshold, mask in self.chains.items()
        )
        return reduce(Column.__and__, conditions)

    def finer_masks(self, mask: int) -> list[int]:
        """Return wider masks such that any viable pair matching on ``mask`` matches on one of them.

        The unmasked bits of the longest chain are split into ``threshold + 1`` parts. If too few
        bits remain, the result is empty; few fingerprints can share such a bucket anyway.
        """
        threshold, chain_mask = max(self.chains.items())
        unmasked_bits = [
            1 << bit for bit in range(64) if (chain_mask & ~mask) >> bit & 1
        ]
        if len(unmasked_bits) <= threshold:
            return []
        return [
            mask | sum(unmasked_bits[part :: threshold + 1])
            for part in range(threshold + 1)
        ]


def _assign_buckets(nodes: DataFrame, ring: FingerprintRing) -> DataFrame:
    """Assign fingerprints to small buckets so that every near-duplicate pair shares a bucket."""
    start_segments = explode(sequence(lit(0), lit(ring.n_segments - 1)))
    entries = nodes.select("node", start_segments.alias("start")).withColumns(
        {
            "turned": ring.turned(col("node"), col("start")),
            "mask": lit(ring.chains[0]).cast("long"),
        }
    )
    finalized_entries = []
    while True:
        entries = entries.withColumn("bits", col("turned").bitwiseAND(col("mask")))
        bucket_sizes = entries.groupBy(*_BUCKET_COLUMNS).count()
        oversized = materialize(
            bucket_sizes.filter(col("count") > MAX_BUCKET).drop("count")
        )
        # Safe to collect: the number of masks is bounded by the ring, regardless of data size.
        masks = [mask for (mask,) in oversized.select("mask").distinct().collect()]
        splits = [
            (mask, finer_masks)
            for mask in masks
            if (finer_masks := ring.finer_masks(mask))
        ]
        if not splits:
            return reduce(DataFrame.unionByName, [*finalized_entries, entries])
        finer_masks_expr = coalesce(
            *(
                when(col("mask") == mask, lit(finer_masks))
                for mask, finer_masks in splits
            )
        )
        oversized = oversized.withColumn("finer", finer_masks_expr.cast("array<long>"))
        joined = materialize(lookup_join(entries, oversized, _BUCKET_COLUMNS, "left"))
        finalized_entries.append(joined.filter(col("finer").isNull()).drop("finer"))
        entries = joined.withColumn("mask", explode("finer")).drop("finer")


def find_near_duplicate_pairs(nodes: DataFrame, ring: FingerprintRing) -> DataFrame:
    """Return fingerprint pairs ``a`` < ``b`` from ``node`` that are within ``ring.max_distance``.

    A pair appears once for each bucket in which it is found.
    """
    buckets = _assign_buckets(nodes, ring)
    left = buckets.withColumnsRenamed({"node": "a", "turned": "turned_a"})
    right = buckets.withColumnsRenamed({"node": "b", "turned": "turned_b"})
    diff_bits = col("turned_a").bitwiseXOR(col("turned_b"))
    is_near_duplicate = ring.is_viable(diff_bits) & (
        bit_count(diff_bits) <= ring.max_distance
    )
    candidates = left.join(right.hint("merge"), _BUCKET_COLUMNS)
    return candidates.filter((col("a") < col("b")) & is_near_duplicate).select("a", "b")


def _group_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Cluster (key, fingerprint) rows, searching each distinct fingerprint only once."""
    ring = FingerprintRing(max_distance)
    members = materialize(fingerprints.toDF("key", "node"))
    nodes = distinct_nodes(members)
    return with_component_min_key(
        members, nodes, find_near_duplicate_pairs(nodes, ring)
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, numeric ``fingerprint`` and ``component_id``.

    Fingerprints that differ in at most ``max_distance`` bits are linked, and each connected
    component is identified by its minimum ``doc_id``. Null and blank texts share fingerprint zero
    and so form one group. Duplicate rows are preserved. The component id is null only if all ids
    in the group are null. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = docs.select(
        col("doc_id").alias("key"), simhash(col("text"), shingle_words)
    )
    groups = _group_fingerprints(fingerprints, max_distance)
    return groups.select("key", "node", "first_key").toDF(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row, with all its columns, from each group found by ``near_duplicate_groups``.

    The row with the lowest ``doc_id`` is kept. Null ids sort last, a hash of the text breaks ties
    between equal ids, and duplicate rows are kept at most once.
    """
    docs, key = deduplicate_documents(docs)
    groups = _group_fingerprints(
        docs.select(key, simhash(col("text"), shingle_words)), max_distance
    )
    return exclude_documents(docs, key, groups.filter(col("key") != col("first_key")))
