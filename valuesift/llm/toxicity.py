"""Toxicity scores from a factorization machine over hashed terms.

A linear model sums one weight per term, so it cannot capture interactions, such as an insult and
the mention of a group being worse together than alone. A factorization machine (Rendle, 2010) also
learns a latent vector per term and adds all pairwise dot products within a text, in linear time.
"""

import re
from dataclasses import dataclass
from itertools import cycle, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    log,
    when,
    xxhash64,
)

from valuesift.llm.texts import (
    TokenizedTexts,
    to_list_array,
    map_texts,
    expand_run_lengths,
)
from valuesift.llm.training import (
    Adam,
    class_sizes,
    collect_sample,
    in_balanced_sample,
    sigmoid,
)
from valuesift.sources.scratch import materialize

# Prefix lengths in bytes. Prefixes are added as terms so that inflected forms share features.
STEM_BYTES = (4, 5, 6)
# Critical value of the G-test for independence of term and label at p = 0.001.
MIN_G_STATISTIC = 10.83
# Fraction of term occurrences dropped during training to prevent co-adaptation.
DROPOUT = 0.3
WEIGHT_L1_PENALTY = 0.3
FACTOR_L2_PENALTY = 3.0
BATCH_SIZE = 256

_NON_ASCII_PUNCTUATION_PATTERN = re.compile(r"[^\x00-\x7f\w]")


def _normalize_text(text: bytes) -> bytes:
    if text.isascii():
        return text
    return _NON_ASCII_PUNCTUATION_PATTERN.sub(
        " ", text.decode(errors="replace").casefold()
    ).encode()


def _extract_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 31-bit hash of every term occurrence."""
    tokens = TokenizedTexts([_normalize_text(text) for text in texts])
    text_indices = [tokens.text_of]
    hashes = [tokens.hashes()]
    for n_bytes in STEM_BYTES:
        has_stem = tokens.lengths > n_bytes
        text_indices.append(tokens.text_of[has_stem])
        hashes.append(tokens.stem_hashes(n_bytes)[has_stem])
    return np.concatenate(text_indices), (np.concatenate(hashes) >> 33).view(np.int64)


@dataclass(frozen=True)
class Bags:
    """A sparse term count matrix in coordinate (COO) format, sorted by row."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, n_rows: int, rows: np.ndarray, columns: np.ndarray) -> "Bags":
        """Build the matrix by counting (row, column) pairs given in any order."""
        packed_keys, counts = np.unique(rows << 32 | columns, return_counts=True)
        return cls(n_rows, packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts)

    @classmethod
    def from_arrow(cls, column: pa.Array | pa.ChunkedArray) -> "Bags":
        """Deserialize the output of ``to_arrow``."""
        rows, _ = expand_run_lengths(pc.list_value_length(column).to_numpy())
        terms, counts = (
            field.to_numpy() for field in pc.list_flatten(column).flatten()
        )
        return cls(len(column), rows, terms, counts)

    def to_arrow(self) -> pa.Array:
        """Serialize each row as a list of ``term`` and ``count`` structs."""
        fields = [self.columns.astype(np.int32), self.counts.astype(np.int32)]
        return to_list_array(
            pa.StructArray.from_arrays(fields, ["term", "count"]),
            self.rows,
            self.n_rows,
        )

    def select(self, wanted: np.ndarray) -> "Bags":
        """Keep the columns in the sorted array ``wanted``, reindexed by their position in it."""
        mask = np.isin(self.columns, wanted)
        column_indices = np.searchsorted(wanted, self.columns[mask])
        return Bags(self.n_rows, self.rows[mask], column_indices, self.counts[mask])

    def part(self, start: int, end: int) -> "Bags":
        """Slice the rows from ``start`` (inclusive) to ``end`` (exclusive)."""
        entries = slice(*np.searchsorted(self.rows, [start, end]))
        return Bags(
            end - start,
            self.rows[entries] - start,
            self.columns[entries],
            self.counts[entries],
        )

    def thinned(self, rng: np.random.Generator, dropout_rate: float) -> "Bags":
        """Drop each occurrence with probability ``dropout_rate``."""
        counts = rng.binomial(self.counts, 1 - dropout_rate)
        nonzero = counts > 0
        return Bags(
            self.n_rows, self.rows[nonzero], self.columns[nonzero], counts[nonzero]
        )


_TERM_BAG_SCHEMA = "array<struct<term: int, count: int>>"


def _sum_by_group(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum the rows of a 2D array by group."""
    return np.column_stack(
        [np.bincount(groups, column, n_groups) for column in values.T]
    )


@dataclass(frozen=True)
class FactorizationMachine:
    """A global bias, plus a weight and a latent vector for each sorted hash in ``terms``.

    A term's feature value is 1 for a single occurrence and saturates at 2 with repetition. It is
    not length-normalized, so an abusive passage scores as high inside a long text as on its own.
    """

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def _forward(self, bags: Bags) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return row logits and, per entry, its value and its co-occurring terms' factor sum."""
        values = 2 - 1 / bags.counts
        term_factors = self.factors[bags.columns] * values[:, None]
        context_factors = (
            _sum_by_group(bags.rows, term_factors, bags.n_rows)[bags.rows]
            - term_factors
        )
        effects = (
            self.weights[bags.columns] * values
            + (term_factors * context_factors).sum(axis=1) / 2
        )
        return (
            self.bias + np.bincount(bags.rows, effects, bags.n_rows),
            values,
            context_factors,
        )

    def gradients(
        self, bags: Bags, labels: np.ndarray, sample_weights: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the weighted mean log loss for the bias, weights and factors."""
        logits, values, context_factors = self._forward(bags)
        errors = (sigmoid(logits) - labels) * sample_weights / bags.n_rows
        entry_grads = errors[bags.rows] * values
        return [
            errors.sum(keepdims=True),
            np.bincount(bags.columns, entry_grads, len(self.terms)),
            _sum_by_group(
                bags.columns, entry_grads[:, None] * context_factors, len(self.terms)
            ),
        ]

    def score(self, text: Column) -> Column:
        """Return the full text's toxicity probability. Null or empty text uses only the bias."""
        vocab_prefilter = np.zeros(2**18, bool)
        vocab_prefilter[self.terms >> 13] = True

        def predict_proba(texts: list[bytes]) -> pa.Array:
            text_indices, terms = _extract_terms(texts)
            mask = vocab_prefilter[terms >> 13]
            bags = Bags.of(len(texts), text_indices[mask], terms[mask]).select(
                self.terms
            )
            return pa.array(sigmoid(self._forward(bags)[0]))

        return map_texts(text, predict_proba, "double")


def _select_informative_terms(
    examples: DataFrame, class_counts: dict, max_terms: int
) -> np.ndarray:
    """Return the sorted hashes of the terms most associated with the label, by G-test."""
    n_toxic = class_counts.get(True, 0)
    n_total = sum(class_counts.values())
    if not 0 < n_toxic < n_total:
        return np.zeros(0, np.int64)
    n_toxic_present = count_if("toxic")
    n_present = count("*")
    toxic_rate = n_toxic / n_total
    n_absent = n_total - n_present
    observed_and_expected = [
        (n_toxic_present, n_present * toxic_rate),
        (n_present - n_toxic_present, n_present * (1 - toxic_rate)),
        (n_toxic - n_toxic_present, n_absent * toxic_rate),
        (n_absent - (n_toxic - n_toxic_present), n_absent * (1 - toxic_rate)),
    ]
    g_statistic = sum(
        when(observed > 0, 2 * observed * log(observed / expected)).otherwise(0)
        for observed, expected in observed_and_expected
    )
    top_terms = (
        examples.select("toxic", explode("bag.term").alias("term"))
        .groupBy("term")
        .agg(g_statistic.alias("evidence"))
        .filter(col("evidence") >= MIN_G_STATISTIC)
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
    )
    return np.array(sorted(row.term for row in top_terms.collect()), np.int64)


def _fit(
    terms: np.ndarray, bags: Bags, labels: np.ndarray, n_factors: int, steps: int
) -> FactorizationMachine:
    """Minimize the class-balanced log loss. Expects rows in random order."""
    rng = np.random.default_rng(0)
    factors = rng.normal(0, 0.02, (len(terms), n_factors))
    model = FactorizationMachine(terms, np.zeros(1), np.zeros(len(terms)), factors)
    optimizer = Adam([model.bias, model.weights, model.factors])
    sample_weights = len(labels) / np.bincount(labels)[labels]
    batch_bounds = np.linspace(0, bags.n_rows, bags.n_rows // BATCH_SIZE + 2).astype(
        int
    )
    for step, (start, end) in zip(
        range(steps if bags.n_rows else 0), cycle(pairwise(batch_bounds))
    ):
        batch = bags.part(start, end).thinned(rng, DROPOUT)
        bias, weights, factors = model.gradients(
            batch, labels[start:end], sample_weights[start:end]
        )
        weights = weights + WEIGHT_L1_PENALTY / bags.n_rows * np.sign(model.weights)
        factors = factors + FACTOR_L2_PENALTY / bags.n_rows * model.factors
        optimizer.step([bias, weights, factors], rate=0.05 * (1 - step / steps))
    return model


def _build_term_bags(texts: list[bytes]) -> pa.Array:
    return Bags.of(len(texts), *_extract_terms(texts)).to_arrow()


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 2048,
    n_factors: int = 8,
    steps: int = 800,
) -> FactorizationMachine:
    """Train on at most ``max_examples`` texts using ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    The sample is hash-based, as class-balanced as possible, and deduplicated by text. Spark selects
    the ``max_terms`` most informative terms, and only their counts are collected for fitting.
    Labels with nulls or no matching document are ignored, and a document with multiple labels is
    toxic if any of them is positive. With no labels, every text scores 0.5.
    """
    labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    )
    toxic = col("toxic")
    doc_hash = xxhash64("doc_id")
    sampled_labels = labels.filter(
        in_balanced_sample(toxic, doc_hash, class_sizes(labels, toxic), max_examples)
    )
    bag = map_texts(col("text"), _build_term_bags, _TERM_BAG_SCHEMA)
    examples = materialize(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels.orderBy(doc_hash).limit(max_examples)), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .select(xxhash64("text").alias("draw"), "toxic", bag.alias("bag"))
    )
    terms = _select_informative_terms(examples, class_sizes(examples, toxic), max_terms)

    @arrow_udf(_TERM_BAG_SCHEMA)
    def filter_to_vocab(bags: pa.Array) -> pa.Array:
        return Bags.from_arrow(bags).select(terms).to_arrow()

    sample = collect_sample(
        examples.withColumn("bag", filter_to_vocab("bag")), max_examples
    )
    targets = sample["toxic"].to_numpy().astype(int)
    return _fit(terms, Bags.from_arrow(sample["bag"]), targets, n_factors, steps)


def score_toxicity(
    docs: DataFrame, model: FactorizationMachine, threshold: float = 0.7
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if score >= threshold, else 0) per row.

    Only the text is scored, regardless of length. Null text is treated as empty, duplicate rows are
    preserved, other columns are ignored, and empty input produces empty output.
    """
    scored = docs.select("doc_id", model.score(col("text")).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
