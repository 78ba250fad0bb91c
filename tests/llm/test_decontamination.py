"""Test the prefix-filtered join against a brute-force sliding-window reference."""

import math
import re
from random import Random

import duckdb
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from valuesift.llm import decontamination, jobs
from valuesift.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> tuple:
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def build_ngrams(words: tuple, length: int) -> list[tuple]:
    return (
        [words[i : i + length] for i in range(len(words) - length + 1)]
        if length
        else []
    )


def reference_contamination(
    text: str, items: list, overlap: OverlapConfig
) -> tuple[set, list]:
    """Return the contaminated word positions and the sorted IDs of matching benchmark items."""
    hit_positions, matched_ids = set(), set()
    for item_id, item_text in items:
        window_size = min(overlap.window_words, len(tokenize(item_text)))
        shingle_size = min(overlap.shingle_words, window_size)
        for item_window in build_ngrams(tokenize(item_text), window_size):
            for start, doc_window in enumerate(
                build_ngrams(tokenize(text), window_size)
            ):
                matches = [
                    a == b
                    for a, b in zip(
                        build_ngrams(item_window, shingle_size),
                        build_ngrams(doc_window, shingle_size),
                    )
                ]
                if sum(matches) >= math.ceil(overlap.min_containment * len(matches)):
                    hit_positions.update(range(start, start + window_size))
                    matched_ids.add(item_id)
    return hit_positions, sorted(matched_ids)


def assert_matches_reference(spark, overlap: OverlapConfig) -> None:
    rng = Random(2)

    def random_text(n_words: int) -> str:
        return "".join(rng.choices(["a ", "A, ", "b_", "c\n", "é ", "É "], k=n_words))

    items = [
        *enumerate(map(random_text, [0, 3, 4, 5, 6, 9, 14, 25])),
        (8, "rare"),
        (9, "c É"),
    ]
    texts = [random_text(rng.randrange(40)) for _ in range(60)] + [
        "Rare!",
        items[7][1],
        "c",
        "É",
    ]
    docs = create_documents_df(spark, texts)
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    for doc_id, row in collect_by_id(
        find_contamination(docs, benchmark, overlap)
    ).items():
        hit_positions = {
            position for start, end in row.spans for position in range(start, end)
        }
        assert (hit_positions, row.item_ids) == reference_contamination(
            texts[doc_id], items, overlap
        )
        assert (row.n_words, row.n_hit) == (
            len(tokenize(texts[doc_id])),
            len(hit_positions),
        )


@pytest.mark.parametrize(
    "overlap", [OverlapConfig(5, 3), OverlapConfig(8, 2, min_containment=0.5)]
)
def test_matches_reference_on_small_vocabulary_with_near_misses(spark, overlap):
    assert_matches_reference(spark, overlap)


def test_matches_reference_without_prefilter_or_broadcast(
    spark, monkeypatch, nothing_is_broadcast
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", 1)
    assert_matches_reference(spark, OverlapConfig(4, 3))


def test_sample_overlap_matches_brute_force_sql_join(spark, sample_dir):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(jobs.BENCHMARK_OVERLAP_SQL).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(jobs.benchmark_overlap(spark, sample_dir), expected)


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    suffix = " ".join(EDGE_CASE_ROWS[-1][1].split()[-10:])
    items = [
        (1, None),
        (2, "?"),
        (3, generate_text(5, 12)),
        (3, generate_text(5, 12)),
        (None, generate_text(6, 11)),
    ]
    benchmark = with_conflicting_columns(
        spark.createDataFrame([*items, (4, suffix)], BENCHMARK_SCHEMA)
    )
    rows = find_contamination(odd_docs, benchmark).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert sorted(
        (row.doc_id, row.spans, row.item_ids) for row in rows if row.n_hit
    ) == [
        (5, [(0, 12)], [3]),
        (5, [(0, 12)], [3]),
        (6, [(0, 11)], []),
        (9, [(59_990, 60_000)], [4]),
    ]
    clean_df = drop_contaminated(odd_docs, benchmark)
    assert (
        clean_df.columns == odd_docs.columns
        and clean_df.count() == len(EDGE_CASE_ROWS) - 4
    )
    assert drop_contaminated(odd_docs, benchmark.limit(0)).count() == len(
        EDGE_CASE_ROWS
    )
    assert find_contamination(no_docs, benchmark).isEmpty()
