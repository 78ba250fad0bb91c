"""Test that quintiles are exact even though only rows near the boundaries are sorted."""

from random import Random

import pytest

from tests.compare import assert_same_rows, run_sql_definition, get_shuffled_columns
from tests.tables import rows
from valuesift.operators import ordering
from valuesift.plans.research import metric_quintile_returns


@pytest.mark.parametrize("max_group_rows", [0, 100_000])
def test_tile_assignments_match_full_sort(spark, monkeypatch, max_group_rows):
    monkeypatch.setattr(ordering, "MAX_GROUP_ROWS", max_group_rows)
    random = Random(4)
    groups = {
        None: [random.gauss(0, 50) for _ in range(503)],
        "ties": [
            random.choice([0.0, -0.0, 0.0, 1.5, random.random()]) for _ in range(300)
        ],
        "equal": [7.0] * 11,
        "extreme": [-1.7e308, -5e-324, 0.0, 5e-324, 1e200, 1.7e308],
        **{str(size): [10.0**power for power in range(size)] for size in range(1, 12)},
    }
    input_rows, expected = [], []
    for group, values in groups.items():
        members = [(value, len(input_rows) + i) for i, value in enumerate(values)]
        input_rows += [(group, *member) for member in members]
        expected += [
            (key, 1 + 5 * i // len(values))
            for i, (_, key) in enumerate(sorted(members))
        ]
    input_df = spark.createDataFrame(input_rows, "code string, value double, id int")
    tiled_df = ordering.with_tile(input_df, ["code"], ["value", "id"], 5)
    assert rows(tiled_df, "id", "tile") == sorted(expected)


def test_quintiles_avoid_sorting_most_rows_and_shuffling_close_prices(
    spark, sample_dir, monkeypatch, written_plans
):
    sorted_row_counts = []
    with_position = ordering.with_position

    def spy_with_position(df, group, order):
        sorted_row_counts.append(df.count())
        return with_position(df, group, order)

    monkeypatch.setattr(ordering, "with_position", spy_with_position)
    quintiles = metric_quintile_returns(spark, sample_dir).toArrow()
    assert not any(
        "close_price" in cols for cols in get_shuffled_columns("".join(written_plans))
    )
    assert 0 < sum(sorted_row_counts) < sum(quintiles["n_codes"].to_pylist()) / 4
    assert_same_rows(
        quintiles, run_sql_definition("metric_quintile_returns", sample_dir)
    )
