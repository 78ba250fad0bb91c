"""Deduplicate passages across a corpus by hashing paragraphs, lines or sentences.

Each unit is normalised and hashed, and a single aggregation finds the first occurrence of every
digest. These are joined back by document key, and all other occurrences are removed. Digests are
never used as join keys, so even a line shared by a third of the corpus causes no join skew.
"""

import re
import unicodedata
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bool_or,
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
    transform,
    when,
)

from valuesift.llm.documents import deduplicate_documents
from valuesift.llm.texts import to_list_array, map_texts, expand_run_lengths

# End-of-unit delimiter for each unit type. Sentences never span multiple lines.
UNIT_BOUNDARY_PATTERNS = {
    "paragraph": re.compile(r"\n[^\S\n]*+\n\s*"),
    "line": re.compile(r"\n+"),
    "sentence": re.compile(r"[.!?…。！？\n](?:(?<=[。！？\n])|(?=\s))[^\S\n]*\n*"),
}

_WORD_PATTERN = re.compile(r"\w+")
_DIGESTS_SCHEMA = "array<struct<high: long, low: int, number: int, is_last: boolean>>"
_DEDUP_RESULT_ARROW_TYPE = pa.struct(
    [
        ("text", pa.binary()),
        ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ]
)


@dataclass(frozen=True)
class PassageSplitter:
    """Splits text into passages of whole units, with at least ``min_chars`` after normalisation.

    Shorter units, such as "Yes.", repeat by chance. They are therefore hashed only together with
    the following or preceding units, and removed only as part of a longer duplicate.
    """

    unit: str = "sentence"
    min_chars: int = 50

    def __post_init__(self):
        if self.unit not in UNIT_BOUNDARY_PATTERNS or self.min_chars < 1:
            raise ValueError(
                f"unit must be one of {', '.join(UNIT_BOUNDARY_PATTERNS)}, and min_chars positive"
            )

    def passages(self, text: str) -> list[tuple[int, int, str]]:
        """Return the start, end and normalised text of each passage, in order.

        Passages that contain short units may overlap.
        """
        boundaries = [
            0,
            *(
                match.end()
                for match in UNIT_BOUNDARY_PATTERNS[self.unit].finditer(text)
            ),
            len(text),
        ]
        spans, normalized_units = [], []
        for start, end in pairwise(boundaries):
            if words := _WORD_PATTERN.findall(
                unicodedata.normalize("NFKC", text[start:end]).casefold()
            ):
                spans.append((start, end))
                normalized_units.append(" ".join(words))
        offsets = list(
            accumulate((len(unit) + 1 for unit in normalized_units), initial=0)
        )
        unit_ranges = set()
        for index, offset in enumerate(offsets):
            unit_ranges.add((index, bisect_right(offsets, offset + self.min_chars)))
            unit_ranges.add((bisect_left(offsets, offset - self.min_chars) - 1, index))
        return [
            (spans[first][0], spans[end - 1][1], " ".join(normalized_units[first:end]))
            for first, end in sorted(unit_ranges)
            if first >= 0 and end <= len(spans)
        ]

    def digests(self, texts: list[bytes]) -> pa.Array:
        """Return the 96-bit digest and zero-based index of every passage in each text."""
        digests_by_text = [
            [
                xxhash.xxh3_128_digest(normalized.encode())
                for *_, normalized in self.passages(_decode(text))
            ]
            for text in texts
        ]
        digest_halves = np.frombuffer(
            b"".join(map(b"".join, digests_by_text)), "<i8"
        ).reshape(-1, 2)
        counts = np.array([len(digests) for digests in digests_by_text], np.int64)
        text_indices, passage_indices = expand_run_lengths(counts)
        fields = {
            "high": digest_halves[:, 0],
            "low": digest_halves[:, 1].astype(np.int32),
            "number": passage_indices.astype(np.int32),
            "is_last": passage_indices == counts[text_indices] - 1,
        }
        return to_list_array(
            pa.StructArray.from_arrays(fields.values(), list(fields)),
            text_indices,
            len(texts),
        )

    def cut(
        self, data: bytes | None, keep_indices: list[int] | None, keep_all: bool | None
    ) -> tuple:
        """Remove passages not in ``keep_indices``; return the remaining text and removed spans."""
        if data is None or keep_all:
            return data, []
        text, keep_set, removed = _decode(data), set(keep_indices or ()), []
        for index, (start, end, _) in enumerate(self.passages(text)):
            if index in keep_set:
                continue
            if removed and start <= removed[-1][1]:
                start, end = removed[-1][0], max(removed.pop()[1], end)
            removed.append((start, end))
        removed = [
            (start, _find_removal_end(text, start, end)) for start, end in removed
        ]
        boundaries = [0, *(offset for span in removed for offset in span), len(text)]
        remaining_text = "".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        return remaining_text.encode(errors="surrogateescape"), removed


def _decode(data: bytes) -> str:
    return data.decode(errors="surrogateescape")


def _find_removal_end(text: str, start: int, end: int) -> int:
    """Return a removed span's end offset, preserving the line break if the span starts mid-line."""
    starts_line = start == 0 or text[start - 1] == "\n"
    return end if starts_line else start + len(text[start:end].rstrip("\r\n"))


def deduplicate_passages(
    docs: DataFrame, splitter: PassageSplitter = PassageSplitter()
) -> DataFrame:
    """Return each document's ``doc_id``, deduplicated ``text`` and ``removed`` spans.

    The first occurrence of a passage, ordered by ``doc_id`` and then position, is kept. All others
    are removed, including those in the same document. Matching ignores case, Unicode form,
    punctuation and spacing. ``removed`` lists ``start`` and ``end`` as zero-based code point
    offsets into the original text, and ``removed_chars`` is the spans' total length. Sentences are
    the default unit because line-level matching misses passages pasted into the middle of a line.

    Null and empty texts are returned unchanged. Duplicate rows are returned once. Null ids sort
    last, and a hash of the text breaks ties between equal ids. Other columns are ignored, and
    empty input produces empty output.
    """
    docs, key = deduplicate_documents(docs.select("doc_id", "text"))
    docs = docs.select(key.alias("key"), "text")
    digests = map_texts(col("text"), splitter.digests, _DIGESTS_SCHEMA)
    first_occurrence = F.min(struct("key", "number", "is_last")).alias("first")
    retained_passages = (
        docs.select("key", inline(digests))
        .groupBy("high", "low")
        .agg(first_occurrence)
        .select("first.*")
        .groupBy("key")
        .agg(
            collect_list("number").alias("earliest"),
            (bool_or("is_last") & (count("*") == F.max("number") + 1)).alias(
                "is_whole"
            ),
        )
        .withColumn("earliest", when(~col("is_whole"), col("earliest")))
    )

    @arrow_udf("struct<text: binary, removed: array<struct<start: int, end: int>>>")
    def remove_duplicates(
        texts: pa.Array, keep_indices: pa.Array, keep_all: pa.Array
    ) -> pa.Array:
        rows = zip(texts, keep_indices, keep_all)
        return pa.array(
            [splitter.cut(*(value.as_py() for value in row)) for row in rows],
            _DEDUP_RESULT_ARROW_TYPE,
        )

    result = docs.join(retained_passages, "key", "left").select(
        "key.doc_id",
        remove_duplicates(col("text").cast("binary"), "earliest", "is_whole").alias(
            "cut"
        ),
    )
    span_lengths = transform("cut.removed", lambda span: span["end"] - span["start"])
    return result.select(
        "doc_id",
        col("cut.text").cast("string").alias("text"),
        "cut.removed",
        aggregate(span_lengths, lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "removed_chars"
        ),
    )
