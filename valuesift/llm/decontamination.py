"""Detect benchmark contamination in a corpus with a prefix-filtered set join.

Each window of a benchmark item is a set of shingles. A document span can reach the containment
threshold only if it has one of the window's rarest shingles, called its prefix. The first pass
counts benchmark shingles across the corpus, and the second joins the corpus to the prefixes only.
Length and position filters prune most candidates, and the rest are verified word by word. Document
text is never shuffled, and common phrases produce no join matches.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    asc_nulls_first,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from valuesift.functions.numbers import single_bit
from valuesift.llm.documents import document_key, exclude_documents
from valuesift.llm.texts import (
    TokenizedTexts,
    to_list_array,
    map_texts,
    splitmix64_finalize,
)
from valuesift.operators.joins import lookup_join
from valuesift.sources.scratch import materialize

# Maximum size, in 64-bit words, of the Bloom filter sent to every task, for any benchmark size.
MAX_FILTER_WORDS = 2**22

_BLOOM_BIT_OFFSETS = (46, 52, 58)
_PROBES_SCHEMA = (
    "array<struct<shingle: long, position: int, lead: int, context: array<binary>>>"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for matching benchmark items against documents.

    A window is ``window_words`` consecutive words of an item, or all words of a shorter item. It
    matches a document span of the same length that has at least ``min_containment`` of its
    shingles at the same positions. The default, 1, requires an exact match.
    """

    window_words: int = 10
    shingle_words: int = 3
    min_containment: float = 1.0

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.window_words
            and 0 < self.min_containment <= 1
        ):
            raise ValueError(
                "a shingle must fit into a window, and min_containment be in (0, 1]"
            )


def _hash_shingles(tokens: TokenizedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every ``width``-word shingle within a single text."""
    word_hashes = shingle_hashes = tokens.hashes()
    for offset in range(1, width):
        shingle_hashes = splitmix64_finalize(shingle_hashes[:-1]) + word_hashes[offset:]
    starts = np.flatnonzero(tokens.position[width - 1 :] >= width - 1)
    return starts, shingle_hashes[starts].view(np.int64)


class ShingleBloomFilter:
    """A Bloom filter that discards nearly all corpus shingles before the join.

    It has no false negatives. Its size is capped, so a very large benchmark only increases the
    false positive rate.
    """

    def __init__(self, shingles: DataFrame):
        n_rows, self.widths = shingles.agg(count("*"), collect_set("width")).first()
        self._bits = np.zeros(min(4 << n_rows.bit_length(), MAX_FILTER_WORDS), np.int64)
        bit_positions = [
            shiftright("shingle", shift).bitwiseAND(63) for shift in _BLOOM_BIT_OFFSETS
        ]
        bitmasks = (
            shingles.select(
                "shingle", explode(array(*map(single_bit, bit_positions))).alias("bit")
            )
            .groupBy(col("shingle").bitwiseAND(len(self._bits) - 1))
            .agg(bit_or("bit"))
            .toArrow()
        )
        self._bits[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()

    def find(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return candidate shingles in text order, as three rows: start index, hash and width."""
        candidates = [np.zeros((3, 0), np.int64)]
        for width in sorted(self.widths):
            starts, hashes = _hash_shingles(tokens, width)
            for shift in _BLOOM_BIT_OFFSETS:
                bit = (
                    self._bits[hashes & len(self._bits) - 1] >> (hashes >> shift & 63)
                    & 1
                )
                starts = starts[bit == 1]
                hashes = hashes[bit == 1]
            candidates.append(np.stack([starts, hashes, np.full_like(starts, width)]))
        candidates = np.concatenate(candidates, axis=1)
        return candidates[:, np.argsort(candidates[0], kind="stable")]


def _tokenize_items(texts: list[bytes], shingle_words: int) -> pa.Array:
    items = []
    for text in texts:
        tokens = TokenizedTexts([text])
        n_words = int(tokens.counts[0])
        _, shingles = _hash_shingles(tokens, max(1, min(shingle_words, n_words)))
        items.append((tokens.phrase(0, n_words), shingles))
    fields = [("words", pa.list_(pa.binary())), ("shingles", pa.list_(pa.int64()))]
    return pa.array(items, pa.struct(fields))


def _filter_shingles(texts: list[bytes], wanted: ShingleBloomFilter) -> pa.Array:
    tokens = TokenizedTexts(texts)
    starts, hashes, _ = wanted.find(tokens)
    return to_list_array(hashes, tokens.text_of[starts], len(texts))


def _build_probes(
    texts: list[bytes], wanted: ShingleBloomFilter, overlap: OverlapConfig
) -> pa.Array:
    """Return each text's word count and candidate shingles, with context words for verification."""
    tokens = TokenizedTexts(texts)
    starts, hashes, widths = wanted.find(tokens)
    text_indices = tokens.text_of[starts]
    positions = tokens.position[starts]
    context_radius = np.where(
        widths == overlap.shingle_words, overlap.window_words - widths, 0
    )
    n_preceding = np.minimum(context_radius, positions)
    ends = starts + np.minimum(
        widths + context_radius, tokens.counts[text_indices] - positions
    )
    contexts = pa.array(
        map(tokens.phrase, starts - n_preceding, ends), pa.list_(pa.binary())
    )
    probes = pa.StructArray.from_arrays(
        [hashes, positions.astype(np.int32), n_preceding.astype(np.int32), contexts],
        ["shingle", "position", "lead", "context"],
    )
    fields = [tokens.counts, to_list_array(probes, text_indices, len(texts))]
    return pa.StructArray.from_arrays(fields, ["n_words", "probes"])


def _build_benchmark_windows(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return one row per item and distinct ``window`` of words, with the window's ``shingles``."""
    tokenize = partial(_tokenize_items, shingle_words=overlap.shingle_words)
    item = map_texts(
        col("text"), tokenize, "struct<words: array<binary>, shingles: array<long>>"
    )
    n_words = size("item.words")
    start = col("start")
    length = least(n_words, lit(overlap.window_words))
    n_shingles = length - (n_words - size("item.shingles"))
    starts = when(n_words > 0, sequence(lit(1), n_words - length + 1))
    return (
        benchmark.select("item_id", item.alias("item"))
        .withColumn("start", explode(starts))
        .select(
            "item_id",
            F.slice("item.words", start, length).alias("window"),
            F.slice("item.shingles", start, n_shingles).alias("shingles"),
        )
        .distinct()
    )


def _build_prefix_index(
    docs: DataFrame, windows: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Index the rarest shingles of each window. Every match must contain at least one of them."""
    n_shingles = size("shingles")
    window_shingles = materialize(
        windows.select("window", "shingles")
        .distinct()
        .select(
            "window",
            n_shingles.alias("n_shingles"),
            ceil(n_shingles * overlap.min_containment - 1e-9).alias("required"),
            (size("window") - n_shingles + 1).alias("width"),
            posexplode("shingles").alias("offset", "shingle"),
        )
    )
    prefilter = partial(_filter_shingles, wanted=ShingleBloomFilter(window_shingles))
    corpus_shingles = docs.select(
        explode(map_texts(col("text"), prefilter, "array<long>")).alias("shingle")
    )
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "offset"
    )
    return materialize(
        lookup_join(
            window_shingles,
            corpus_shingles.groupBy("shingle").count(),
            ["shingle"],
            "left",
        )
        .withColumn("rank", row_number().over(by_frequency))
        .filter(col("rank") <= col("n_shingles") - col("required") + 1)
        .filter(col("count") > 0)
        .drop("rank", "count")
    )


def _meets_containment_threshold() -> Column:
    """Check that the candidate span has enough of the window's shingles at the same positions."""
    shift = col("lead") - col("offset")
    width = col("width")
    matching_positions = F.filter(
        sequence(lit(1), "n_shingles"),
        lambda pos: F.slice("context", pos + shift, width)
        == F.slice("window", pos, width),
    )
    return size(matching_positions) >= col("required")


def _find_matches(
    docs: DataFrame, windows: DataFrame, overlap: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return all scanned rows with a row id and word count, and the verified matches in them."""
    prefixes = _build_prefix_index(docs, windows, overlap)
    build_probes = partial(
        _build_probes, wanted=ShingleBloomFilter(prefixes), overlap=overlap
    )
    probe_result = map_texts(
        col("text"), build_probes, f"struct<n_words: long, probes: {_PROBES_SCHEMA}>"
    )
    # Materialize the nondeterministic row ids before use so that task retries cannot change them.
    scanned = materialize(
        docs.select(document_key().alias("key"), probe_result.alias("found")).select(
            monotonically_increasing_id().alias("row_no"), "key", "found.*"
        )
    )
    probes = scanned.select("row_no", "key", "n_words", inline("probes"))
    start = col("position") - col("offset")
    in_bounds = (start >= 0) & (start + size("window") <= col("n_words"))
    verified = lookup_join(probes, prefixes, ["shingle"]).filter(
        when(in_bounds, _meets_containment_threshold())
    )
    return scanned.drop("probes"), verified.select(
        "row_no", "key", "window", start.alias("start")
    )


def _positions_to_spans(positions: Column) -> Column:
    """Merge runs of consecutive, sorted, distinct positions into half-open ``[start, end)`` spans."""
    starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        starts,
        inclusive_ends,
        lambda a, b: struct(a.alias("start"), (b + 1).alias("end")),
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, hit ``spans`` and sorted ``item_ids`` per row.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. It is a
    hit if it falls within a match of any window of the ``benchmark`` (``item_id``, ``text``).
    Spans are zero-based word offsets with an exclusive end.

    A null text has no words, and an item without words never matches. An item with a null id
    produces hits but is not listed, and a duplicate item is listed once. Duplicate rows are
    preserved and other columns are ignored. Empty ``docs`` gives no rows, and an empty
    ``benchmark`` gives no hits.
    """
    windows = materialize(_build_benchmark_windows(benchmark, overlap))
    scanned, matches = _find_matches(docs, windows, overlap)
    matches = materialize(matches.drop("key"))
    hit_positions = sequence("start", col("start") + size("window") - 1)
    hits_by_row = matches.select("row_no", explode(hit_positions).alias("at")).groupBy(
        "row_no"
    )
    matched_windows = matches.select("row_no", "window").distinct()
    items_by_row = lookup_join(
        matched_windows, windows.drop("shingles"), ["window"]
    ).groupBy("row_no")
    return (
        scanned.join(
            hits_by_row.agg(sort_array(collect_set("at")).alias("hit")),
            "row_no",
            "left",
        )
        .join(
            items_by_row.agg(sort_array(collect_set("item_id")).alias("ids")),
            "row_no",
            "left",
        )
        .select(
            "key.doc_id",
            "n_words",
            coalesce(array_size("hit"), lit(0)).cast("long").alias("n_hit"),
            coalesce(_positions_to_spans(col("hit")), array()).alias("spans"),
            coalesce("ids", array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows in which ``find_contamination`` finds any hit, preserving all columns."""
    _, matches = _find_matches(
        docs, _build_benchmark_windows(benchmark, overlap), overlap
    )
    return exclude_documents(docs, document_key(), matches)
