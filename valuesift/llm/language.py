"""Language identification with a small byte-level convolutional network.

Each text is split into overlapping fixed-length windows. Each window passes through a byte
embedding, convolution filters of several widths, global max pooling, and a softmax layer that
outputs language probabilities. Bytes need no tokenizer, so any script can be learned.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when, xxhash64

from valuesift.llm.texts import to_list_array, map_texts, expand_run_lengths
from valuesift.llm.training import Adam, class_sizes, collect_sample, in_balanced_sample

UNDETERMINED = "und"
WINDOW_BYTES = 128
# Adjacent windows overlap so that every byte n-gram a filter can match lies fully within a window.
WINDOW_OVERLAP_BYTES = 7
WINDOWS_PER_EXAMPLE = 4
EMBEDDING_SIZE = 8

_BATCH_SIZE = 64


def _split_into_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split the texts into lowercased windows and return them with each window's text index.

    The last window is aligned to the end of its text. Only texts shorter than a window are
    zero-padded.
    """
    padded = [(b" %b " % text).ljust(WINDOW_BYTES, b"\0") for text in texts]
    lengths = np.array([len(text) for text in padded], np.int64)
    stride = WINDOW_BYTES - WINDOW_OVERLAP_BYTES
    last_starts = lengths - WINDOW_BYTES
    text_idx, window_idx = expand_run_lengths(-(-last_starts // stride) + 1)
    starts = (np.cumsum(lengths) - lengths)[text_idx] + np.minimum(
        window_idx * stride, last_starts[text_idx]
    )
    data = np.frombuffer(b"".join([*padded, bytes(WINDOW_BYTES)]).lower(), np.uint8)
    return sliding_window_view(data, WINDOW_BYTES)[starts], text_idx


def _sample_windows(texts: list[bytes]) -> pa.Array:
    """Sample up to ``WINDOWS_PER_EXAMPLE`` evenly spaced windows from each text."""
    windows, text_idx = _split_into_windows(texts)
    counts = np.bincount(text_idx, minlength=len(texts))
    sample_sizes = np.minimum(counts, WINDOWS_PER_EXAMPLE)
    text_idx, sample_idx = expand_run_lengths(sample_sizes)
    window_idx = (2 * sample_idx + 1) * counts[text_idx] // (2 * sample_sizes[text_idx])
    sampled = windows[(np.cumsum(counts) - counts)[text_idx] + window_idx]
    return to_list_array(
        pa.array(map(bytes, sampled), pa.binary()), text_idx, len(texts)
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class ByteNetwork:
    """A byte-level CNN with forward and backward passes over a batch of windows.

    Narrow filters are zero-padded to the maximum width, so a single matrix multiplication applies
    all filters.
    """

    def __init__(self, n_classes: int, widths: tuple[int, ...], filters_per_width: int):
        if max(widths) > WINDOW_OVERLAP_BYTES + 1:
            raise ValueError(
                f"a filter can be at most {WINDOW_OVERLAP_BYTES + 1} bytes wide"
            )
        normal = partial(np.random.default_rng(0).standard_normal, dtype=np.float32)
        self._span = max(widths)
        tap_idx = np.repeat(np.arange(self._span), EMBEDDING_SIZE)
        self._taps = tap_idx[:, None] < np.repeat(widths, filters_per_width)
        self.embedding = 0.5 * normal((256, EMBEDDING_SIZE))
        self.filters = 0.2 * normal(self._taps.shape) * self._taps
        self.filter_bias = np.zeros(self._taps.shape[1], np.float32)
        self.output = 0.1 * normal((self._taps.shape[1], n_classes))
        self.output_bias = np.zeros(n_classes, np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable parameters, in the same order as ``gradients``."""
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def _responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input patches and filter responses, both indexed by (position, window)."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING_SIZE
        ]
        inputs = np.ascontiguousarray(patches.swapaxes(0, 1))
        responses = inputs.reshape(-1, len(self.filters)) @ self.filters
        return inputs, responses.reshape(len(inputs), len(windows), -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.maximum(pooled + self.filter_bias, 0)
        return activations, _softmax(activations @ self.output + self.output_bias)

    def chances(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        pooled = np.empty((len(windows), len(self.filter_bias)), np.float32)
        for start in range(0, len(windows), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            pooled[batch] = self._responses(windows[batch])[1].max(axis=0)
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return mean cross-entropy gradients, which flow only through each filter's argmax."""
        inputs, responses = self._responses(windows)
        max_idx = responses.argmax(axis=0)
        window_idx = np.arange(len(windows))[:, None]
        activations, d_logits = self._classify(responses.max(axis=0))
        d_logits[window_idx[:, 0], labels] -= 1
        d_logits /= len(windows)
        d_pooled = (d_logits @ self.output.T) * (activations > 0)
        d_filters = (
            np.einsum("wf,wfi->if", d_pooled, inputs[max_idx, window_idx]) * self._taps
        )
        byte_ids = sliding_window_view(windows, self._span, axis=1)[
            window_idx, max_idx
        ].ravel()
        d_inputs = (d_pooled[:, :, None] * self.filters.T).reshape(-1, EMBEDDING_SIZE)
        d_embedding = np.column_stack(
            [np.bincount(byte_ids, grad, 256) for grad in d_inputs.T]
        )
        return [
            d_embedding,
            d_filters,
            d_pooled.sum(axis=0),
            activations.T @ d_logits,
            d_logits.sum(axis=0),
        ]

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int) -> None:
        """Train on random batches, truncating about half the windows to simulate short texts."""
        rng = np.random.default_rng(1)
        optimizer = Adam(self.parameters)
        for step in range(steps):
            batch = rng.integers(len(windows), size=_BATCH_SIZE)
            max_lengths = rng.integers(8, 2 * WINDOW_BYTES, size=(_BATCH_SIZE, 1))
            truncated = windows[batch] * (np.arange(WINDOW_BYTES) < max_lengths)
            optimizer.step(
                self.gradients(truncated, labels[batch]), 0.02 * (1 - step / steps)
            )


def _has_letter(text: Column) -> Column:
    return coalesce(text.rlike(r"\p{L}"), lit(False))


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language for each class index."""

    languages: list[str]
    network: ByteNetwork

    def _predict(self, texts: list[bytes]) -> pa.Array:
        windows, text_idx = _split_into_windows(texts)
        probs = self.network.chances(windows)
        prob_sums = np.column_stack(
            [np.bincount(text_idx, prob, len(texts)) for prob in probs.T]
        )
        predicted = pa.array(self.languages, pa.string()).take(prob_sums.argmax(axis=1))
        scores = prob_sums.max(axis=1) / prob_sums.sum(axis=1)
        return pa.StructArray.from_arrays([predicted, scores], ["lang_pred", "score"])

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, its mean probability over all windows.

        A mixed-language text therefore scores roughly the proportion of its dominant language. The
        result is ``und`` with score 0 if the text is null or has no letters, or if the model has
        no languages.
        """
        unknown = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
        if not self.languages:
            return unknown
        predicted = map_texts(
            text, self._predict, "struct<lang_pred: string, score: double>"
        )
        return when(_has_letter(text), predicted).otherwise(unknown)


def train_language_model(
    docs: DataFrame,
    max_examples: int = 12_000,
    widths: tuple[int, ...] = (1, 2, 3, 4),
    filters_per_width: int = 16,
    steps: int = 800,
) -> LanguageModel:
    """Train a ``lang`` classifier on a class-balanced hash sample of up to ``max_examples`` texts.

    A few windows per text are collected to the driver for training. Rows with no language or no
    letters are ignored. More languages require more filters and steps.
    """
    lang, text = col("lang"), col("text")
    sample_hash = xxhash64("doc_id", "text")
    is_sampled = in_balanced_sample(
        lang, sample_hash, class_sizes(docs, lang), max_examples
    )
    windows = map_texts(text, _sample_windows, "array<binary>")
    examples = docs.filter(is_sampled & _has_letter(text)).select(
        sample_hash.alias("draw"), "lang", windows.alias("windows")
    )
    sample = collect_sample(examples, max_examples)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    network = ByteNetwork(len(languages), widths, filters_per_width)
    if len(languages):
        data = b"".join(pc.list_flatten(sample["windows"]).to_pylist())
        labels = np.repeat(labels, pc.list_value_length(sample["windows"]).to_numpy())
        network.fit(
            np.frombuffer(data, np.uint8).reshape(-1, WINDOW_BYTES), labels, steps
        )
    return LanguageModel(list(languages), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row; see ``LanguageModel.predict``.

    Predictions use the full text and ignore other columns. Ties are broken alphabetically by
    language. Duplicate rows are preserved, and empty input returns an empty result.
    """
    predicted = docs.select("doc_id", model.predict(col("text")).alias("predicted"))
    return predicted.select("doc_id", "predicted.*")


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Filter to rows predicted to be in one of ``languages`` (default: all the model's languages).

    Texts with no letters or a score below ``min_score`` are dropped. Retained rows are unchanged.
    """
    predicted = model.predict(col("text"))
    allowed = model.languages if languages is None else languages
    return docs.filter(
        predicted["lang_pred"].isin(allowed) & (predicted["score"] >= min_score)
    )
