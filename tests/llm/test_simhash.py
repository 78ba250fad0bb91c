"""Test SimHash near-duplicate groups against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, substr

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.llm.graphs import reference_connected_components
from valuesift.llm import jobs, simhash
from valuesift.llm.components import connected_components
from valuesift.llm.documents import read_table


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64(b" ".join(words[i : i + 3]), 42).intdigest()
        for i in shingle_starts
    ]
    bit_counts = (
        column.count("1") for column in zip(*(f"{value:064b}" for value in hashes))
    )
    return int("0" + "".join("01"[2 * count > len(hashes)] for count in bit_counts), 2)


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def test_groups_match_all_pairs_reference_on_sample_with_edited_copies(
    spark, sample_dir, tmp_path
):
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text")
    edited_df = docs.filter("length(text) > 5000").select(
        -1 - docs.doc_id, substr("text", lit(30))
    )
    docs.union(edited_df).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in docs.union(edited_df).collect()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    component_ids = reference_connected_components(fingerprints, edges)
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    assert sorted(jobs.near_duplicate_groups(spark, tmp_path).collect()) == sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    )


@pytest.mark.parametrize(
    ("ring", "limit"),
    [(simhash.FingerprintRing(2), 6), (simhash.FingerprintRing(3), 90)],
)
def test_splitting_oversized_buckets_preserves_all_pairs(
    spark, monkeypatch, ring, limit
):
    monkeypatch.setattr(simhash, "MAX_BUCKET", limit)
    rng = Random(1)
    centre = rng.getrandbits(64)
    variable_bits = [*range(5), *rng.sample(range(5, 64), 12), 63]
    bit_flips = (set(rng.choices(variable_bits, k=4)) for _ in range(400))
    cluster = {centre ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    fingerprints = sorted(
        value - 2**63 for value in cluster | {rng.getrandbits(64) for _ in range(50)}
    )
    nodes_df = spark.createDataFrame(zip(fingerprints), "node long")
    assert set(simhash.find_near_duplicate_pairs(nodes_df, ring).collect()) == {
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= ring.max_distance
    }


def test_chain_filter_rejects_start_with_early_bit_differences(spark):
    xor_masks = [0, 1 << 23, 1 << 24, 1 << 24 | 1 << 55, 1 << 24 | 1 << 56]
    viability_cols = [
        simhash.FingerprintRing(2).is_viable(lit(mask).cast("long"))
        for mask in xor_masks
    ]
    assert list(spark.range(1).select(viability_cols).first()) == [
        True,
        False,
        True,
        False,
        True,
    ]


def test_connected_components_on_long_path_and_large_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(-1, -n) for n in range(2, 300)]
        + [(500, 500)]
    )
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    stats_df = components_df.groupBy("leader").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert sorted(row[1:] for row in stats_df.collect()) == [
        (-299, -1, 299),
        (0, 60, 61),
    ]


def test_deduplicates_hot_key_without_broadcast(spark, nothing_is_broadcast):
    long_text = generate_text(1, 3000)
    texts = [
        generate_text(2, 80),
        long_text,
        long_text + " more",
        *[long_text.upper()] * 30,
        generate_text(3, 80),
    ]
    deduped_df = simhash.drop_near_duplicates(create_documents_df(spark, texts))
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 1, 33]


def test_handles_edge_case_rows(odd_docs, no_docs):
    groups = simhash.near_duplicate_groups(odd_docs).collect()
    assert sorted(row.fingerprint % 2**64 for row in groups) == sorted(
        reference_simhash(row[1]) for row in EDGE_CASE_ROWS
    )
    assert {row.component_id for row in groups if row.fingerprint == 0} == {1}
    deduped_df = simhash.drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert sorted(str(row.doc_id) for row in deduped_df.collect()) == sorted(
        map(str, [1, 4, 5, 6, 6, None, -(2**63), 2**63 - 1, 9])
    )
    assert simhash.drop_near_duplicates(no_docs).isEmpty()
    assert simhash.near_duplicate_groups(no_docs).isEmpty()
