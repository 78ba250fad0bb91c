"""Test that histogram-based sampling selects the same documents as sorting each source by hash."""

from collections import Counter, defaultdict
from itertools import accumulate, cycle
from random import Random

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, collect_by_id, create_documents_df
from valuesift.llm import jobs, mixing
from valuesift.llm.mixing import MixConfig, mix_sources, plan_mix


def reference_source_targets(
    sizes: dict, weights: dict, budget: float, max_passes: int
) -> dict:
    """Compute per-source targets, redistributing the budget until no source exceeds its cap."""
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        budget_per_weight = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = [
            source
            for source in uncapped
            if budget_per_weight * weights[source] > max_passes * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: budget_per_weight * weights[source] for source in uncapped
            }
        capped |= {source: max_passes * sizes[source] for source in over_cap}
    return capped


def check_standard_mix(rows) -> None:
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    names = sorted(rows_by_source, key=lambda name: (name is None, name))
    sizes = {name: sum(row.size for row in rows_by_source[name]) for name in names}
    targets = reference_source_targets(
        sizes, dict(zip(names, cycle([5, 2, 1]))), 1.5 * sum(sizes.values()), 2
    )
    for name, source_rows in rows_by_source.items():
        assert all(row.target == pytest.approx(targets[name]) for row in source_rows)
        assert all(
            row.source_size == sizes[name] and row.taken <= 2 * row.size
            for row in source_rows
        )
        deviation = abs(sum(row.taken for row in source_rows) - targets[name])
        assert (
            deviation
            <= max(row.size * source_rows.count(row) for row in source_rows) / 2
        )


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(3)
    sources = rng.choices(["hot", "Z", "é", None], [6, 1, 1, 1], k=900)
    rows = [
        (i, "w " * rng.randrange(40), "en", source) for i, source in enumerate(sources)
    ]
    return create_documents_df(spark, rows)


def test_sample_mix_meets_targets_without_python_udfs(spark, sample_dir, scalable):
    check_standard_mix(scalable(jobs.source_mix(spark, sample_dir)).collect())


def test_refined_thresholds_match_full_sort(docs, monkeypatch, nothing_is_broadcast):
    monkeypatch.setattr(mixing, "BUCKET_BITS", 4)
    config = MixConfig({"hot": 10, "é": 1, None: 1}, total_words=6000)
    plan_by_id = collect_by_id(plan_mix(docs, config))
    sorted_rows = [
        plan_by_id[row.doc_id] for row in docs.orderBy(config.draw()).collect()
    ]
    for source, target in {"hot": 5000, "é": 500, None: 500, "Z": 0}.items():
        source_rows = [row for row in sorted_rows if row.source == source and row.size]
        running_totals = accumulate(row.size for row in source_rows)
        expected_copies = [
            int(total - row.size / 2 <= target)
            for row, total in zip(source_rows, running_totals)
        ]
        assert [row.copies for row in source_rows] == expected_copies


def test_copies_are_monotonic_in_budget_and_mix_matches_plan(docs):
    weights = {"hot": 1, "Z": 1, "é": 1, None: 1}
    small_config, large_config = (
        MixConfig(weights, scale, max_passes=3) for scale in (0.3, 1.2)
    )
    small_plan = collect_by_id(plan_mix(docs, small_config))
    large_plan = collect_by_id(plan_mix(docs, large_config))
    assert all(
        small_plan[doc_id].copies <= large_plan[doc_id].copies for doc_id in small_plan
    )
    mixed_rows = (
        mix_sources(docs.repartition(7), large_config)
        .select("doc_id", "copy_no")
        .collect()
    )
    assert sorted(mixed_rows) == [
        (doc_id, i + 1)
        for doc_id in sorted(large_plan)
        for i in range(large_plan[doc_id].copies)
    ]


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    config = jobs.standard_mix()
    rows = plan_mix(odd_docs, config).collect()
    assert Counter(row.size for row in rows) == Counter(
        len((r[1] or "").split()) for r in EDGE_CASE_ROWS
    )
    check_standard_mix(rows)
    mixed_df = mix_sources(odd_docs, config)
    assert mixed_df.columns == [*odd_docs.columns, "copy_no"]
    assert mixed_df.count() == sum(row.copies for row in rows)
    assert [
        row[1:5]
        for row in plan_mix(create_documents_df(spark, [None]), config).collect()
    ] == [(0, 0, 0, 0)]
    assert mix_sources(no_docs, config).isEmpty()
