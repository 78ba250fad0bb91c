"""The NumPy helpers match their pure Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, least, lit, xxhash64

from valuesift.llm import texts
from valuesift.llm.training import Logistic, class_sizes, in_balanced_sample, sigmoid


@settings(database=None, deadline=None)
@given(st.lists(st.text("aAb9 \n_.\x00é東", max_size=60), max_size=5))
def test_tokenization_and_token_hashes(batch):
    tokenized = texts.TokenizedTexts([text.encode() for text in batch])
    expected = [
        re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower()) for text in batch
    ]
    all_tokens = [token for tokens in expected for token in tokens]
    assert list(tokenized.counts) == [len(tokens) for tokens in expected]
    assert tokenized.phrase(0, len(all_tokens)) == all_tokens
    assert (
        len(set(zip(all_tokens, tokenized.hashes())))
        == len(set(all_tokens))
        == len(set(tokenized.hashes()))
    )


def test_batches_preserve_all_texts_in_order_with_bounded_size(monkeypatch):
    monkeypatch.setattr(texts, "BLOCK_BYTES", 20)
    values = [b"x" * length for length in [0, 5, 50, 3, 3, *[0] * 45, 19]]
    batches = list(texts.iter_text_batches(pa.array(values)))
    assert [text for batch in batches for text in batch] == values
    assert all(sum(len(text) + 1 for text in batch[:-1]) < 20 for batch in batches)


def test_balanced_sample_keeps_minority_class_and_downsamples_majority(spark):
    df = spark.range(20_000)
    label = least(floor(col("id") / 100), lit(1))
    sample_df = df.filter(
        in_balanced_sample(label, xxhash64("id"), class_sizes(df, label), 1000)
    )
    sizes = class_sizes(sample_df, label)
    assert sizes[0] == 100 and 800 < sizes[1] < 1000


def test_logistic_regression_recovers_true_weights():
    features = np.random.default_rng(0).normal(size=(2000, 2))
    model = Logistic.fit(features, sigmoid(features @ [2, -1] + 0.5), penalty=0.01)
    np.testing.assert_allclose([*model.weights, model.bias], [2, -1, 0.5], atol=0.01)
