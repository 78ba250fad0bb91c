"""The factorization machine learns term weights and pairwise interactions."""

import zlib
from itertools import combinations
from random import Random

import numpy as np
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    create_documents_df,
    generate_text,
)
from valuesift.llm import jobs
from valuesift.llm.documents import read_table
from valuesift.llm.toxicity import (
    Bags,
    FactorizationMachine,
    score_toxicity,
    train_toxicity_model,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def test_classifies_held_out_sample_documents(spark, samples):
    scores_df = jobs.toxicity_scores(spark, samples / "sf0.1")
    assert scores_df.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = scores_df.join(
        read_table(spark, samples / "sf0.1", "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert np.mean([row.predicted for row in rows if row.held_out and row.toxic]) > 0.9
    assert (
        np.mean([row.predicted for row in rows if row.held_out and not row.toxic])
        < 0.01
    )


def test_learns_term_interactions_when_not_linearly_separable(spark):
    # Synthetic insults: each adjective is toxic for one fictional group and benign for the other.
    phrase_labels = {
        "soggy zorbs": 1,
        "dusty quills": 1,
        "soggy quills": 0,
        "dusty zorbs": 0,
        "": 0,
    }
    phrases = Random(0).choices(list(phrase_labels), [1, 1, 1, 1, 4], k=1600)
    docs_df = create_documents_df(
        spark, [f"{generate_text(i, 15)} {phrase}" for i, phrase in enumerate(phrases)]
    )
    labels_df = spark.createDataFrame(
        enumerate(map(phrase_labels.get, phrases)), LABELS_SCHEMA
    )
    model = train_toxicity_model(docs_df, labels_df)
    distant_term_texts = [
        f" {generate_text(-1, 40)} ".join(phrase.upper().split())
        for phrase in phrase_labels
    ]
    scores = collect_by_id(
        score_toxicity(create_documents_df(spark, distant_term_texts), model)
    )
    assert [scores[i].predicted for i in range(5)] == list(phrase_labels.values())


def test_gradients_match_finite_differences_of_reference_loss():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        np.arange(4), *(rng.normal(size=shape) for shape in (1, 4, (4, 3)))
    )
    features = {0: 1.5, 2: 1.0, 3: 1.0}

    def compute_loss() -> float:
        logit = model.bias[0] + sum(
            model.weights[term] * x for term, x in features.items()
        )
        for a, b in combinations(features, 2):
            logit += model.factors[a] @ model.factors[b] * features[a] * features[b]
        return np.logaddexp(0, -logit)

    bags = Bags.of(1, np.zeros(4, int), np.array([3, 0, 2, 0]))
    gradients = model.gradients(bags, np.ones(1), np.ones(1))
    for parameter, gradient in zip(
        (model.bias, model.weights, model.factors), gradients
    ):
        for index in np.ndindex(parameter.shape):
            base_loss = compute_loss()
            parameter[index] += 1e-7
            assert abs((compute_loss() - base_loss) / 1e-7 - gradient[index]) < 1e-4


def test_training_is_partition_invariant_and_long_texts_are_not_truncated(spark):
    docs_df = create_documents_df(
        spark, [generate_text(i, 30) + " zorb" * (i % 4 == 0) * 2 for i in range(200)]
    )
    labels_df = docs_df.select(
        "doc_id", (col("doc_id") % 4 == 0).cast("int").alias("toxic")
    )
    model = train_toxicity_model(docs_df, labels_df, max_examples=120)
    repartitioned_model = train_toxicity_model(
        docs_df.repartition(7), labels_df.repartition(5), max_examples=120
    )
    assert np.array_equal(model.weights, repartitioned_model.weights)
    long_text = generate_text(0, 200) * 100
    scores = collect_by_id(
        score_toxicity(
            create_documents_df(spark, [long_text, long_text + " “Zorb” zorb"]), model
        )
    )
    assert (scores[0].predicted, scores[1].predicted) == (0, 1)


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    rows = [(1, 0), (2, None), (None, 1), (5, 1), (5, 0), (6, 0), (9, 0), (77, 1)]
    labels_df = spark.createDataFrame(rows, LABELS_SCHEMA).withColumn("text", lit(0))
    for train_labels_df in (labels_df, labels_df.filter("toxic = 0")):
        scores = score_toxicity(
            odd_docs, train_toxicity_model(odd_docs, train_labels_df)
        ).collect()
        assert len(scores) == len(EDGE_CASE_ROWS) and all(
            0 <= row.score < 0.7 for row in scores
        )
    untrained_model = train_toxicity_model(no_docs, labels_df.limit(0))
    assert {
        row.score for row in score_toxicity(odd_docs, untrained_model).collect()
    } == {0.5}
    assert score_toxicity(no_docs, untrained_model).isEmpty()
