"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008) using only Spark built-ins.

A spot signature consists of a stopword, the anchor, and the chain of content words that follows it.
Anchors are common in prose and rare in menus and adverts, so two pages with the same article have
similar signature sets regardless of boilerplate. Sets are compared by Jaccard similarity, and a
length filter skips pairs whose sizes are too different to match.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from valuesift.functions.arrays import let
from valuesift.llm.components import (
    connected_components,
    distinct_nodes,
    with_component_min_key,
)
from valuesift.operators.joins import lookup_join
from valuesift.sources.scratch import materialize

# Articles and forms of "to be" in English, German, French and Spanish, one language per line.
ANCHORS = """
    a an the is are was were be been
    der die das den dem des ein eine einen ist sind
    le la les un une du est sont
    el los las una del al es son
""".split()
# Other function words in the same languages. Like anchors, they are skipped when building chains.
FUNCTION_WORDS = """
    of and or to in on at by for from with as it that this not
    und oder von zu im mit auf für als sich nicht
    de et en dans sur par pour avec au que qui pas
    y por para con se su lo no
""".split()


@dataclass(frozen=True)
class SpotSigsConfig:
    """Settings for extracting spot signatures.

    Each chain takes every ``spot_distance``-th content word after an anchor, up to
    ``chain_length`` words.
    """

    anchors: tuple[str, ...] = tuple(ANCHORS)
    function_words: tuple[str, ...] = tuple(FUNCTION_WORDS)
    chain_length: int = 2
    spot_distance: int = 1

    def _chain(self, anchor: Column, content_words: Column, before: Column) -> Column:
        """Compute the signature of an anchor preceded by ``before`` content words."""
        offsets = (self.spot_distance * i - 1 for i in range(1, self.chain_length + 1))
        return xxhash64(
            anchor, *(get(content_words, before + offset) for offset in offsets)
        )

    def _of_words(self, words: Column) -> Column:
        def is_stopword(word: Column) -> Column:
            return word.isin(*self.anchors, *self.function_words)

        def build_signatures(content_words: Column) -> Column:
            def hash_anchor_chain(
                position: Column, n_stopwords_before: Column
            ) -> Column:
                n_content_before = position - n_stopwords_before
                starts_chain = words[position].isin(*self.anchors) & (
                    n_content_before < size(content_words)
                )
                return when(
                    starts_chain,
                    self._chain(words[position], content_words, n_content_before),
                )

            def finalize_signatures(anchor_signatures: Column) -> Column:
                start_signature = array(self._chain(lit(""), words, lit(0)))
                fallback = transform(words, lambda _, i: self._chain(lit(""), words, i))
                return when(
                    size(anchor_signatures) > 0,
                    concat(start_signature, anchor_signatures),
                ).otherwise(fallback)

            stopword_positions = array_compact(
                transform(words, lambda w, i: when(is_stopword(w), i))
            )
            return let(
                array_compact(transform(stopword_positions, hash_anchor_chain)),
                finalize_signatures,
            )

        return let(F.filter(words, lambda word: ~is_stopword(word)), build_signatures)

    def signatures(self, text: Column) -> Column:
        """Return the sorted, distinct 64-bit signatures of the full text, ignoring case.

        The start of the text also counts as an anchor. Text with no other anchors, for example in
        an unsupported language, falls back to one chain per word. Null text and text without words
        have no signatures.
        """
        lowercase_text = lower(coalesce(text, lit("")))
        words = regexp_extract_all(lowercase_text, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
        return sort_array(array_distinct(let(words, self._of_words)))


def encode_fingerprint(signatures: Column) -> Column:
    """Encode signatures as a single string, with 16 lower-case hex digits per signature."""
    hex_strings = transform(
        signatures, lambda signature: lpad(F.hex(signature), 16, "0")
    )
    return lower(array_join(hex_strings, ""))


def length_partition(length: Column, min_similarity: float) -> Column:
    """Map a set length to a partition index so that similar sets are at most one index apart."""
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    return floor(log(greatest(length, lit(1))) / (1e-6 - math.log(min_similarity)))


def jaccard_similarity(left: Column, right: Column, min_similarity: float) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty.

    If the set lengths make ``min_similarity`` unreachable, skip the intersection and return 0.
    """
    min_length = least(size(left), size(right))
    max_length = greatest(size(left), size(right))
    partition_gap = length_partition(max_length, min_similarity) - length_partition(
        min_length, min_similarity
    )
    overlap = size(array_intersect(left, right))
    return (
        when(max_length == 0, 1.0)
        .when((partition_gap > 1) | (min_length / max_length < min_similarity), 0.0)
        .otherwise(
            let(overlap, lambda overlap: overlap / (min_length + max_length - overlap))
        )
    )


def fingerprint_documents(
    docs: DataFrame, config: SpotSigsConfig = SpotSigsConfig()
) -> DataFrame:
    """Add or replace the ``signatures`` column, preserving all rows and other columns.

    Null and empty texts have no signatures. Identical texts, including duplicate rows, have the
    same signatures. Runtime is linear in text length, and empty input produces empty output.
    """
    return docs.withColumn("signatures", config.signatures(col("text")))


def _build_prefix_index(sets: DataFrame, min_similarity: float) -> DataFrame:
    """Bucket sets by rare signature and length so that similar sets share at least one bucket.

    This is prefix filtering: two similar sets share a signature among the rarest few of each. A set
    is indexed under those in its own length partition and in the next, to match longer sets.
    ``rest`` counts the set's signatures from the indexed one onwards, ordered rarest first.
    """
    postings = sets.select(
        "node",
        size("signatures").alias("length"),
        explode("signatures").alias("signature"),
    )
    shared_signatures = postings.groupBy("signature").count().filter(col("count") > 1)
    frequency_window = Window.partitionBy("node").orderBy(
        asc_nulls_first("count"), "signature"
    )
    max_mismatches = floor(col("length") * (1 - min_similarity) + 1e-9)
    partition = length_partition(col("length"), min_similarity)
    buckets = array(
        xxhash64("signature", partition), xxhash64("signature", partition + 1)
    )
    suffix_length = col("length") - col("rank") + 1
    return materialize(
        lookup_join(postings, shared_signatures, ["signature"], "left")
        .withColumn("rank", row_number().over(frequency_window))
        .filter((col("rank") <= max_mismatches + 1) & (col("count") > 1))
        .select(
            "node",
            "length",
            suffix_length.alias("rest"),
            explode(buckets).alias("bucket"),
        )
    )


def _may_be_similar(
    max_overlap: Column, other_length: Column, min_similarity: float
) -> Column:
    """Check whether ``max_overlap`` would make sets of ``length`` and ``other_length`` similar.

    Two similar sets always pass this filter in the bucket of their rarest shared signature.
    """
    return max_overlap + 1e-6 >= min_similarity * (
        col("length") + other_length - max_overlap
    )


def _with_pivots(index: DataFrame, min_similarity: float) -> DataFrame:
    """Add each bucket's shortest set as ``pivot`` and drop entries failing its overlap bound.

    This empties the buckets created by a passage shared across many otherwise different documents.
    """
    pivots = index.groupBy("bucket").agg(F.min(struct("length", "node")).alias("pivot"))
    return materialize(
        lookup_join(index, pivots, ["bucket"])
        .filter(_may_be_similar(col("rest"), col("pivot.length"), min_similarity))
        .withColumn("pivot", col("pivot.node"))
    )


def _verified(pairs: DataFrame, sets: DataFrame, min_similarity: float) -> DataFrame:
    """Return the candidate node pairs whose Jaccard similarity is at least ``min_similarity``."""
    pairs = materialize(pairs.toDF("a", "b").filter(col("a") != col("b")).distinct())
    for side in ("a", "b"):
        pairs = lookup_join(pairs, sets.toDF(side, f"set_{side}"), [side])
    is_similar = (
        jaccard_similarity(col("set_a"), col("set_b"), min_similarity) >= min_similarity
    )
    return materialize(pairs.filter(is_similar).select("a", "b"))


def _find_similar_pairs(sets: DataFrame, min_similarity: float) -> DataFrame:
    """Find enough similar pairs to recover the connected components of the similarity graph.

    The first pass compares each set with one pivot per bucket, which connects large groups of
    near-duplicates in linear time. The second pass compares only sets that are not yet connected.
    At least one set in each such pair lies outside the bucket's largest component.
    """
    index = _with_pivots(_build_prefix_index(sets, min_similarity), min_similarity)
    pivot_edges = _verified(index.select("node", "pivot"), sets, min_similarity)
    labeled_index = materialize(
        index.drop("pivot")
        .join(connected_components(pivot_edges), "node", "left")
        .withColumn("leader", coalesce("leader", "node"))
    )
    component_sizes = labeled_index.groupBy("bucket", "leader").count()
    largest_components = component_sizes.groupBy("bucket").agg(
        F.max(struct("count", "leader")).leader.alias("leader")
    )
    remaining_entries = lookup_join(
        labeled_index, largest_components, ["bucket", "leader"], "left_anti"
    )
    probe_entries = remaining_entries.select(
        "bucket", struct("node", "leader", "length", "rest").alias("other")
    )
    max_overlap = least("rest", "other.rest")
    cross_component_pairs = (
        lookup_join(labeled_index, probe_entries, ["bucket"])
        .filter(col("leader") != col("other.leader"))
        .filter(_may_be_similar(max_overlap, col("other.length"), min_similarity))
        .select(least("node", "other.node"), greatest("node", "other.node"))
    )
    return pivot_edges.union(_verified(cross_component_pairs, sets, min_similarity))


def similar_document_groups(
    docs: DataFrame,
    min_similarity: float = 0.8,
    config: SpotSigsConfig = SpotSigsConfig(),
) -> DataFrame:
    """Return each row's ``doc_id`` and ``component_id``, the minimum id in its connected component.

    Documents are linked if their ``jaccard_similarity`` is at least ``min_similarity``, with no
    false negatives. Texts without words form one group. The component id is null only if all ids
    in the group are null. Duplicate rows are preserved, other columns are ignored, and empty input
    produces empty output.
    """
    fingerprinted = fingerprint_documents(docs.select("doc_id", "text"), config)
    node = xxhash64("signatures").alias("node")
    members = materialize(
        fingerprinted.select(col("doc_id").alias("key"), node, "signatures")
    )
    sets = materialize(members.select("node", "signatures").distinct())
    members = members.select("key", "node")
    groups = with_component_min_key(
        members, distinct_nodes(members), _find_similar_pairs(sets, min_similarity)
    )
    return groups.select("key", "first_key").toDF("doc_id", "component_id")
