"""Test training and full-text inference for the byte-level language classifier."""

from random import Random

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, collect_by_id, create_documents_df
from valuesift.llm import jobs, language
from valuesift.llm.documents import read_table

# The first two languages share an alphabet, so only multi-byte filters can distinguish them.
SYLLABLES = {"aa": "ka lo mi nu", "bb": "ok ul am in", "cc": "да не то мы"}


def generate_language_text(lang: str, seed: int, n_words: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_language_text(lang, i, 40), lang)
        for i, lang in enumerate([*SYLLABLES] * 30)
    ]
    return language.train_language_model(create_documents_df(spark, rows), steps=200)


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    predictions_df = jobs.document_languages(spark, sample_dir)
    assert predictions_df.columns == ["doc_id", "held_out", "lang_pred", "score"]
    held_out_df = predictions_df.join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    ).filter("held_out")
    assert np.mean([row.lang == row.lang_pred for row in held_out_df.collect()]) > 0.98


def test_gradients_match_finite_differences():
    network = language.ByteNetwork(3, (1, 3), 2)
    for name in ("embedding", "filters", "filter_bias", "output", "output_bias"):
        setattr(network, name, getattr(network, name).astype(np.float64))
    rng = np.random.default_rng(0)
    windows = rng.integers(256, size=(4, 20))
    labels = np.array([0, 1, 2, 1])

    def compute_loss() -> float:
        return -np.log(network.chances(windows)[range(4), labels]).mean()

    for parameter, gradient in zip(
        network.parameters, network.gradients(windows, labels)
    ):
        step = 1e-3 * gradient
        initial_loss = compute_loss()
        parameter += step
        assert compute_loss() - initial_loss == pytest.approx(
            (step * gradient).sum(), rel=0.02
        )
        parameter -= step


def test_predicts_dominant_language(spark, model):
    mixed_text = (
        generate_language_text("aa", 1, 1000)
        + " "
        + generate_language_text("bb", 2, 3000)
    )
    texts = [
        generate_language_text("aa", -1, 2),
        generate_language_text("bb", -1, 2).upper(),
        generate_language_text("cc", -1, 500),
        mixed_text,
    ]
    predictions = collect_by_id(
        language.identify_languages(create_documents_df(spark, texts), model)
    )
    assert [predictions[i].lang_pred for i in range(4)] == ["aa", "bb", "cc", "bb"]
    assert predictions[3].score == pytest.approx(0.75, abs=0.02)


def test_filter_drops_non_alphabetic_mixed_and_excluded_language_texts(spark, model):
    mixed_text = " ".join(
        [
            generate_language_text("aa", 1, 200),
            generate_language_text("bb", 1, 200),
            generate_language_text("cc", 1, 100),
        ]
    )
    docs = create_documents_df(
        spark,
        [
            generate_language_text("aa", 0, 9),
            generate_language_text("cc", 0, 9),
            mixed_text,
            "12 + 3",
            None,
        ],
    )
    assert set(collect_by_id(language.keep_languages(docs, model))) == {0, 1}
    assert set(collect_by_id(language.keep_languages(docs, model, ["cc"]))) == {1}


def test_handles_edge_case_rows(odd_docs, no_docs):
    trained_model = language.train_language_model(odd_docs, steps=50)
    predictions = language.identify_languages(odd_docs, trained_model).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        1,
        2,
        3,
        4,
        None,
    }
    filtered_df = language.keep_languages(odd_docs, trained_model)
    assert (
        filtered_df.columns == odd_docs.columns
        and filtered_df.count() == len(EDGE_CASE_ROWS) - 5
    )
    untrained_model = language.train_language_model(no_docs)
    assert {
        row[1:]
        for row in language.identify_languages(odd_docs, untrained_model).collect()
    } == {("und", 0.0)}
    assert language.keep_languages(no_docs, untrained_model).isEmpty()
