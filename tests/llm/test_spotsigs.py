"""SpotSigs signatures match their reference definition, and pruning drops no similar pairs."""

from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    create_documents_df,
    generate_text,
)
from tests.llm.graphs import reference_connected_components
from valuesift.llm import spotsigs
from valuesift.llm.spotsigs import (
    SpotSigsConfig,
    fingerprint_documents,
    jaccard_similarity,
    similar_document_groups,
)


def signatures(
    spark, texts: list, config: SpotSigsConfig = SpotSigsConfig()
) -> list[set]:
    rows = collect_by_id(
        fingerprint_documents(create_documents_df(spark, texts), config)
    )
    return [set(rows[i].signatures) for i in range(len(texts))]


def hashes(spark, *chains: str) -> set:
    columns = [xxhash64(*map(lit, chain.split(":"))) for chain in chains]
    return set(spark.range(1).select(columns).first())


def brute_force_groups(spark, texts: list, threshold: float) -> dict:
    signature_sets = signatures(spark, texts)
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if len(signature_sets[a] & signature_sets[b])
        / len(signature_sets[a] | signature_sets[b])
        >= threshold
    ]
    return reference_connected_components(range(len(texts)), edges)


def test_chains_start_at_antecedents_and_skip_stopwords(spark):
    text = "At a rally to kick off the Weeklong campaign, it is over and the"
    assert signatures(spark, [text])[0] == hashes(
        spark, ":at:a", "a:rally:kick", "the:weeklong:campaign", "is:over"
    )
    assert signatures(spark, [text], SpotSigsConfig(spot_distance=2))[0] == hashes(
        spark, ":a:to", "a:kick:weeklong", "the:campaign", "is"
    )
    assert signatures(spark, ["uno dos tres"])[0] == hashes(
        spark, ":uno:dos", ":dos:tres", ":tres"
    )


def test_signatures_are_robust_to_navigation_boilerplate(spark):
    article = generate_text(1, 400)
    plain, with_boilerplate = signatures(
        spark, [article, "Home News Sport " * 60 + article + " Contact" * 90]
    )
    assert len(plain & with_boilerplate) / len(plain | with_boilerplate) > 0.9


def test_jaccard_similarity_applies_length_filter(spark):
    pairs = [([], []), ([1], []), ([1], [1, 2]), ([1], [1, 2, 3]), ([1, 2], [2, 3])]
    pairs_df = spark.createDataFrame(pairs, "a array<long>, b array<long>")
    actual = pairs_df.select(jaccard_similarity(col("a"), col("b"), 0.5)).collect()
    assert [row[0] for row in actual] == [1, 0, 0.5, 0, 1 / 3]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_groups_match_brute_force(spark, scalable, threshold):
    rng = Random(4)
    passages = [generate_text(seed, 24) for seed in range(14)]
    texts = [" ".join(rng.sample(passages, rng.randrange(1, 13))) for _ in range(100)]
    texts += [
        f"{generate_text(99, 300)} {generate_text(seed, 12)}"
        for seed in range(100, 150)
    ]
    groups_df = scalable(
        similar_document_groups(create_documents_df(spark, texts), threshold)
    )
    assert dict(groups_df.collect()) == brute_force_groups(spark, texts, threshold)


def test_long_shared_passage_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    def make_chains(word: str, count: int) -> str:
        return "".join(f"the {word} {i} " for i in range(count))

    texts = [
        make_chains("shared", 79) + make_chains(f"own{i}", 9 + i % 11)
        for i in range(200)
    ]
    candidate_counts = []
    original_verify = spotsigs._verified

    def verify_spy(pairs_df, *args):
        candidate_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(spotsigs, "_verified", verify_spy)
    groups = dict(
        similar_document_groups(create_documents_df(spark, texts), 0.8).collect()
    )
    assert (
        groups == brute_force_groups(spark, texts, 0.8)
        and len(set(groups.values())) > 20
    )
    assert sum(candidate_counts) < 2 * len(texts)


def test_handles_edge_case_rows(odd_docs, no_docs):
    fingerprints = fingerprint_documents(odd_docs).collect()
    assert {row.doc_id for row in fingerprints if row.signatures == []} == {
        1,
        2,
        3,
        None,
    }
    groups = similar_document_groups(odd_docs).collect()
    assert len(groups) == len(EDGE_CASE_ROWS)
    assert {row for row in groups if row[0] != row[1]} == {(2, 1), (3, 1), (None, 1)}
    assert similar_document_groups(no_docs).isEmpty()
