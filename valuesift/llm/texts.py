"""Text utilities for Python workers: size-bounded batching and NumPy-based tokenization."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

# Target batch size. A batch exceeds it by at most one text, which bounds a task's working memory.
BLOCK_BYTES = 256 * 1024

# Lower-cases A to Z and maps every non-alphanumeric ASCII character to a zero byte.
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def encode_utf8(text: Column) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def iter_text_batches(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield size-bounded batches of a binary array, in order. The array must not contain nulls."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    batch_ids = (np.cumsum(lengths) - lengths) // BLOCK_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(texts)]
    for start, end in zip(boundaries, boundaries[1:]):
        yield texts[start:end].to_pylist()


def map_texts(
    text: Column, batch_fn: Callable[[list[bytes]], pa.Array], result_type: str
) -> Column:
    """Apply ``batch_fn`` to batches of UTF-8 texts, treating null as an empty string.

    ``batch_fn`` must return one value per text.
    """

    @arrow_udf(result_type)
    def process_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([batch_fn(batch) for batch in iter_text_batches(texts)])

    return process_batches(encode_utf8(text))


def to_list_array(
    values: pa.Array | np.ndarray, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group values into lists by ``parent_indices``, which must be sorted in ascending order."""
    offsets = np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def expand_run_lengths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        run_indices,
        np.arange(len(run_indices)) - (np.cumsum(counts) - counts)[run_indices],
    )


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values using the SplitMix64 finalizer, which is bijective."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class TokenizedTexts:
    """A batch of texts split into words: runs of ASCII letters, digits and non-ASCII characters.

    A to Z are lower-cased. For each word, ``text_of`` holds the index of its text and ``position``
    its index within that text. ``counts`` holds the number of words in each text.
    """

    def __init__(self, texts: list[bytes]):
        self._data = b"\0".join([b"", *texts, bytes(8)]).translate(
            _BYTE_NORMALIZATION_TABLE
        )
        in_word = np.frombuffer(self._data, np.uint8) != 0
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = boundaries[0::2]
        self._ends = boundaries[1::2]
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.counts = np.diff(np.searchsorted(self._starts, text_starts))
        self.lengths = self._ends - self._starts
        self.text_of, self.position = expand_run_lengths(self.counts)

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes from each start offset as a little-endian uint64."""
        sliding_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)
        return sliding_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = splitmix64_finalize(self._read(self._starts, self.lengths))
        word_indices, chunk_indices = expand_run_lengths((self.lengths - 1) // 8)
        offsets = 8 * (chunk_indices + 1)
        chunks = self._read(
            self._starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        np.add.at(
            hashes,
            word_indices,
            splitmix64_finalize(chunks + splitmix64_finalize(offsets.view(np.uint64))),
        )
        return hashes

    def stem_hashes(self, n_bytes: int) -> np.ndarray:
        """Hash each word's first ``n_bytes`` (at most 7). Results differ from full-word hashes."""
        return splitmix64_finalize(
            ~self._read(self._starts, np.minimum(self.lengths, n_bytes))
        )

    def phrase(self, start: int, end: int) -> list[bytes]:
        """Return the batch's words from index ``start`` (inclusive) to ``end`` (exclusive)."""
        if start >= end:
            return []
        return (
            self._data[self._starts[start] : self._ends[end - 1]]
            .replace(b"\0", b" ")
            .split()
        )
