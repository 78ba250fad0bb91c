"""Test co-training accuracy and knowledge transfer between feature views."""

import numpy as np

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    create_documents_df,
    generate_text,
)
from valuesift.llm import jobs
from valuesift.llm.documents import read_table
from valuesift.llm.quality import co_train, build_document_views, score_quality

LABELS_SCHEMA = "doc_id long, quality int"


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    scores_df = jobs.quality_scores(spark, sample_dir).filter("held_out")
    rows = scores_df.join(read_table(spark, sample_dir, "labels"), "doc_id").collect()
    assert np.mean([row.keep for row in rows if row.quality]) > 0.97
    assert np.mean([row.keep for row in rows if not row.quality]) < 0.15
    assert np.mean([(row.score - row.quality) ** 2 for row in rows]) < 0.03


def test_co_training_learns_unlabelled_low_quality_pattern_from_source(spark):
    def make_document(doc_id: int, source: str, variant: str) -> tuple:
        text = generate_text(doc_id, 80)
        masked = text[:150].upper() + text[150:].replace("a", "#").replace("e", "#")
        variants = {"good": text, "shouted": text.upper(), "masked": masked}
        return doc_id, variants[variant], "en", source

    specs = [("news", "good"), ("farm", "shouted")] * 150
    specs += [("news", "good"), ("farm", "masked")] * 100
    views = build_document_views(
        create_documents_df(
            spark, [make_document(i, *spec) for i, spec in enumerate(specs)]
        )
    )
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(300)], LABELS_SCHEMA)
    held_out_views = build_document_views(
        create_documents_df(
            spark,
            [make_document(-1, "new", "masked"), make_document(-2, "new", "good")],
        )
    )
    baseline_scores = collect_by_id(
        score_quality(held_out_views, co_train(views, labels, exchanges=0))
    )
    co_trained_scores = collect_by_id(
        score_quality(held_out_views, co_train(views, labels, exchanges=1))
    )
    assert baseline_scores[-1].content_score > 0.5 > co_trained_scores[-1].content_score
    assert co_trained_scores[-2].keep and not co_trained_scores[-1].keep


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    label_rows = [
        (1, 0),
        (2, None),
        (None, 1),
        (4, 0),
        (5, 1),
        (5, 0),
        (6, 1),
        (9, 1),
        (77, 1),
    ]
    labels = spark.createDataFrame(label_rows, LABELS_SCHEMA)
    views = build_document_views(odd_docs)
    scores = score_quality(views, co_train(views, labels, exchanges=1)).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scores
    )
    empty_views = build_document_views(no_docs)
    untrained_model = co_train(empty_views, labels.limit(0), exchanges=1)
    assert {
        (row.score, row.keep) for row in score_quality(views, untrained_model).collect()
    } == {(0.5, True)}
    assert score_quality(empty_views, untrained_model).isEmpty()
