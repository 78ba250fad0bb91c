"""Document quality scoring with two co-trained classifiers (Blum and Mitchell, 1998).

The content view uses text features. The metadata view uses crawl metadata: the page's source, size
and layout. Each view's classifier pseudo-labels the unlabelled documents it is confident about, and
the other trains on them. This propagates a small label set to sources and types of low-quality text
that have no labels. The two calibrated views are then combined.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    log2,
    octet_length,
    pmod,
    replace,
    struct,
    xxhash64,
)

from valuesift.llm.texts import (
    TokenizedTexts,
    map_texts,
    expand_run_lengths,
    splitmix64_finalize,
)
from valuesift.llm.training import (
    Logistic,
    class_sizes,
    collect_sample,
    in_balanced_sample,
    sigmoid,
)
from valuesift.operators.joins import lookup_join
from valuesift.sources.scratch import materialize

VIEWS = ("content", "metadata")
# ASCII character classes. Two implicit classes cover the remaining ASCII and all non-ASCII bytes.
CHARACTER_CLASSES = (
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789",
    " \t",
    "\r\n",
    ".",
    ",;:'\"-()",
    "!?",
)
WORD_BUCKETS = 128
METADATA_BUCKETS = 256
# Every nth labelled document is held out from training and used to calibrate the views.
CALIBRATION_EVERY = 3

_N_CLASSES = len(CHARACTER_CLASSES) + 2
_BYTE_TO_CLASS = bytes(
    next(
        (n for n, members in enumerate(CHARACTER_CLASSES) if chr(byte) in members),
        fallback,
    )
    for byte, fallback in enumerate([_N_CLASSES - 2] * 128 + [_N_CLASSES - 1] * 128)
)
# Hashed word features are noisy in short texts. Scaling them down strengthens their ridge penalty.
_CONTENT_SCALES = (
    np.repeat(np.float32([10, 2, 10]), [_N_CLASSES**2, WORD_BUCKETS, 4]) / 255
)


def _relative_frequencies(
    text_idx: np.ndarray, values: np.ndarray, n_texts: int, n_values: int
) -> np.ndarray:
    counts = np.bincount(text_idx * n_values + values, minlength=n_texts * n_values)
    counts = counts.reshape(n_texts, n_values)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _extract_content_features(texts: list[bytes]) -> pa.Array:
    """Compute per-text frequencies of character-class bigrams, hashed words and word repetition.

    The square root of each relative frequency is quantized to one byte, which preserves resolution
    for small values.
    """
    classes = np.frombuffer(
        b"\n".join([b"", *texts, b""]).translate(_BYTE_TO_CLASS), np.uint8
    )
    text_idx = np.repeat(np.arange(len(texts)), [len(text) + 1 for text in texts])
    class_bigrams = classes[:-1] * _N_CLASSES + classes[1:]
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    salted = splitmix64_finalize(hashes + words.text_of.view(np.uint64))
    is_repeated_word = (salted == np.roll(salted, 1)) & (words.position > 0)
    trigrams = (
        splitmix64_finalize(
            splitmix64_finalize(np.roll(salted, 2)) + np.roll(salted, 1)
        )
        + salted
    )
    is_repeated_trigram = words.position > 1
    valid_idx = np.flatnonzero(is_repeated_trigram)
    is_repeated_trigram[
        valid_idx[np.unique(trigrams[valid_idx], return_index=True)[1]]
    ] = False
    frequencies = [
        _relative_frequencies(text_idx, class_bigrams, len(texts), _N_CLASSES**2),
        _relative_frequencies(
            words.text_of,
            (hashes % WORD_BUCKETS).view(np.int64),
            len(texts),
            WORD_BUCKETS,
        ),
        _relative_frequencies(
            words.text_of, 2 * is_repeated_word + is_repeated_trigram, len(texts), 4
        ),
    ]
    quantized = np.rint(255 * np.sqrt(np.hstack(frequencies))).astype(np.uint8)
    return pa.array(map(bytes, quantized), pa.binary())


def _extract_metadata_features(columns: Sequence[str]) -> Column:
    """Hash the metadata columns and the log-binned size and layout features into buckets."""
    text = coalesce("text", lit(""))
    size = octet_length(text) + 1

    def count_segments(separator: str) -> Column:
        return size - octet_length(replace(text, lit(separator)))

    layout = [
        floor(log2(size)),
        floor(log2(count_segments("\n"))),
        floor(log2(size / count_segments("\n"))),
        floor(8 * log2(size / count_segments(" "))),
    ]
    fields = enumerate([*map(col, columns), *layout])
    hashes = (xxhash64(lit(i), field) for i, field in fields)
    return array(
        *(pmod(hashed, lit(METADATA_BUCKETS)).cast("int") for hashed in hashes)
    )


def _to_feature_matrix(view: str, encoded: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a view's feature column into the input matrix for its classifier."""
    if view == "content":
        quantized = np.frombuffer(b"".join(encoded.to_pylist()), np.uint8)
        return quantized.reshape(len(encoded), len(_CONTENT_SCALES)) * _CONTENT_SCALES
    row_idx, _ = expand_run_lengths(pc.list_value_length(encoded).to_numpy())
    multi_hot = np.zeros((len(encoded), METADATA_BUCKETS), np.float32)
    multi_hot[row_idx, pc.list_flatten(encoded).to_numpy()] = 1
    return multi_hot


def build_document_views(
    docs: DataFrame, metadata_cols: Sequence[str] = ("source", "lang")
) -> DataFrame:
    """Materialize ``doc_id`` and the ``content`` and ``metadata`` features in one corpus scan.

    ``metadata_cols`` names the columns that describe a page; null is its own category in these.
    Null text is treated as empty, long text is not truncated, and other columns are ignored.
    """
    content = map_texts(col("text"), _extract_content_features, "binary")
    return materialize(
        docs.select("doc_id", content, _extract_metadata_features(metadata_cols)).toDF(
            "doc_id", *VIEWS
        )
    )


@dataclass(frozen=True)
class QualityModel:
    """A classifier and calibrator for each view, and the logistic regression that combines them."""

    classifiers: dict[str, Logistic]
    calibrations: dict[str, Logistic]
    combination: Logistic

    def scores(self) -> Column:
        """Return a struct of good-quality probabilities: ``content``, ``metadata`` and ``both``."""

        @arrow_udf("struct<content: double, metadata: double, both: double>")
        def predict_proba(content: pa.Array, metadata: pa.Array) -> pa.Array:
            logits = []
            for view, encoded in zip(VIEWS, (content, metadata)):
                raw_logits = self.classifiers[view].logits(
                    _to_feature_matrix(view, encoded)
                )
                logits.append(self.calibrations[view].logits(raw_logits[:, None]))
            logits.append(self.combination.logits(np.column_stack(logits)))
            return pa.StructArray.from_arrays(
                [sigmoid(x) for x in logits], [*VIEWS, "both"]
            )

        return predict_proba(*VIEWS)


def _fit(train_sets: dict[str, pa.Table], calibration_set: pa.Table) -> QualityModel:
    """Fit each view on its training set, then calibrate and combine on held-out true labels."""
    is_good = calibration_set["good"].to_numpy()
    # Platt scaling smooths the targets away from 0 and 1, more so when there are few examples.
    targets = np.where(is_good, 1 - 1 / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2))
    classifiers, calibrations, logits = {}, {}, []
    for view, train_set in train_sets.items():
        classifiers[view] = Logistic.fit(
            _to_feature_matrix(view, train_set[view]), train_set["good"].to_numpy()
        )
        raw_logits = classifiers[view].logits(
            _to_feature_matrix(view, calibration_set[view])
        )[:, None]
        calibrations[view] = Logistic.fit(raw_logits, targets, penalty=0.1)
        logits.append(calibrations[view].logits(raw_logits))
    combination = Logistic.fit(np.column_stack(logits), targets, penalty=0.1)
    return QualityModel(classifiers, calibrations, combination)


def _generate_pseudo_labels(
    unlabelled: DataFrame,
    model: QualityModel,
    min_confidence: float,
    max_rows: int,
    seed: int,
) -> pa.Table:
    """Score all unlabelled documents and sample the confident predictions as pseudo-labels.

    The sample is balanced by ``teacher`` view and label. When the views disagree, only the more
    confident prediction is used.
    """
    prob, scores = col("chance"), col("scores")
    predictions = (
        struct(lit(v).alias("teacher"), scores[v].alias("chance")) for v in VIEWS
    )
    agrees_with_mean = (prob > 0.5) == (sum(scores[view] for view in VIEWS) > 1)
    confident = (
        unlabelled.withColumn("scores", model.scores())
        .select("*", inline(array(*predictions)))
        .filter((greatest(prob, 1 - prob) >= min_confidence) & agrees_with_mean)
        .withColumn("draw", xxhash64(lit(seed), "teacher", "doc_id", "content"))
        .select("draw", (prob > 0.5).alias("good"), *VIEWS, "teacher")
    )
    stratum = concat_ws(" ", "teacher", "good")
    is_sampled = in_balanced_sample(
        stratum, col("draw"), class_sizes(confident, stratum), max_rows
    )
    return collect_sample(confident.filter(is_sampled), max_rows)


def co_train(
    views: DataFrame,
    labels: DataFrame,
    max_examples: int = 12_000,
    exchanges: int = 3,
    max_pseudo_labels: int = 2000,
    min_confidence: float = 0.9,
) -> QualityModel:
    """Co-train on at most ``max_examples`` of the ``labels`` (``doc_id``, ``quality`` 0 or 1).

    In each of ``exchanges`` rounds, both views score every unlabelled document, and up to
    ``max_pseudo_labels`` predictions that reach ``min_confidence`` are added to the other view's
    training set. Labels with nulls or no matching document are ignored. A document with multiple
    labels is positive only if all of them are. Without labels, every document scores 0.5.
    """
    doc_labels = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.min(col("quality").cast("boolean")).alias("good"))
    views = materialize(lookup_join(views, doc_labels, ["doc_id"], "left"))
    labelled = views.filter(isnotnull("good")).withColumn("draw", xxhash64("doc_id"))
    # Calibration needs the true label distribution, so sample all rows as a single class.
    single_class = lit("all")
    is_sampled = in_balanced_sample(
        single_class, col("draw"), class_sizes(labelled, single_class), max_examples
    )
    sample = collect_sample(
        labelled.filter(is_sampled).select("draw", "good", *VIEWS), max_examples
    )
    sample = sample.sort_by("good")
    is_calibration = np.arange(1, len(sample) + 1) % CALIBRATION_EVERY == 0
    calibration_set = sample.filter(is_calibration)
    train_sets = dict.fromkeys(VIEWS, sample.filter(~is_calibration))
    model = _fit(train_sets, calibration_set)
    unlabelled = views.filter(isnull("good"))
    for round_idx in range(exchanges):
        pseudo_labels = _generate_pseudo_labels(
            unlabelled, model, min_confidence, max_pseudo_labels, seed=round_idx
        )
        for view, train_set in train_sets.items():
            new_examples = pseudo_labels.filter(
                pc.field("teacher") != view
            ).drop_columns("teacher")
            train_sets[view] = pa.concat_tables(
                [train_set, new_examples], promote_options="default"
            )
        model = _fit(train_sets, calibration_set)
    return model


def score_quality(
    views: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the combined ``score``, ``keep`` and the per-view scores for each row.

    ``keep`` is true when the score is at least ``threshold``. Duplicate rows are preserved, and
    empty input returns an empty result.
    """
    return views.select("doc_id", model.scores().alias("scores")).select(
        "doc_id",
        col("scores.both").alias("score"),
        (col("scores.both") >= threshold).alias("keep"),
        *(col(f"scores.{view}").alias(f"{view}_score") for view in VIEWS),
    )
