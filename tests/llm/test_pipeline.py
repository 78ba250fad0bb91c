"""Test that every pipeline stage takes effect and clean documents are preserved."""

from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    create_documents_df,
    generate_text,
)
from valuesift.llm.documents import read_table
from valuesift.sources.scratch import materialize

LEAKED_TEXT = generate_text(1000, 20)
# Synthetic test data.
PII_TEXT = "card 4111 1111 1111 1111 of March 4, 1987"


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = spark.createDataFrame([(0, LEAKED_TEXT)], "item_id long, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_changes_only_its_target_rows(spark, folder):
    texts = [generate_text(i, 2000 if i == 0 else 80) for i in range(20)]
    texts += [
        "12345",
        texts[0] + " end",
        texts[1],
        f"{generate_text(50, 9)} {LEAKED_TEXT}",
        f"{PII_TEXT} is lost",
    ]
    docs = create_documents_df(spark, texts).withColumn(
        "n_chars", length("text").cast("long")
    )
    input_dtypes = docs.dtypes
    snapshots = [collect_by_id(docs)]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_dtypes
        snapshots.append(collect_by_id(docs))
    changed_ids = [
        {doc_id for doc_id in a if a[doc_id] != b.get(doc_id)}
        for a, b in zip(snapshots, snapshots[1:])
    ]
    assert changed_ids == [{20}, {21, 22}, {23}, {24}]
    assert "1111 1111" not in snapshots[-1][24].text
    assert snapshots[-1][24].n_chars == len(snapshots[-1][24].text)
    mixed_rows = corpus_pipeline.mix_sources(spark, docs, folder).collect()
    assert {row.doc_id for row in mixed_rows} == set(snapshots[-1])
    assert {row.copy_no for row in mixed_rows} == {1, 2}


def test_pipeline_handles_edge_case_rows_and_shuffle_output_loss(
    spark, folder, odd_docs
):
    odd_docs.write.parquet(f"{folder}/documents.parquet")
    mixed_df = corpus_pipeline.run_pipeline(spark, folder)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert mixed_df.columns == [
        *read_table(spark, folder, "documents").columns,
        "copy_no",
    ]
    assert {row.text for row in mixed_df.collect()} == {
        row[1] for row in EDGE_CASE_ROWS[4:]
    } - {None}


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", {0, 1, 2, 3, 9}),
        ("near_dedup", {1, 2, 5, 9}),
        ("decontamination", set()),
    ],
)
def test_standalone_filter_stage_drops_documented_edge_case_rows(
    spark, folder, odd_docs, name, dropped
):
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, odd_docs, folder)
    assert filtered_df.dtypes == odd_docs.dtypes
    expected = Counter(row for i, row in enumerate(EDGE_CASE_ROWS) if i not in dropped)
    assert Counter(row[:4] for row in filtered_df.collect()) == expected


def test_empty_corpus_returns_empty_mix(spark, folder, no_docs):
    no_docs.write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run_pipeline(spark, folder).isEmpty()
