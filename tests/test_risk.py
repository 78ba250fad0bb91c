"""Test that risk metrics are computed within the partition holding each company's returns."""

from tests.compare import (
    assert_same_rows,
    run_sql_definition,
    get_physical_plan,
    get_shuffled_columns,
)
from tests.tables import NOW, make_bar, make_filing, rows, make_run
from valuesift.plans.prices import adjusted_closes
from valuesift.plans.research import market_risk


def test_does_not_shuffle_closes_market_returns_or_moments(
    spark, odd_dir, written_plans
):
    risk = market_risk(spark, odd_dir)
    assert get_shuffled_columns(get_physical_plan(risk)) == [
        {"code", "day_no", "own", "run_date", "passes"}
    ]
    shuffled_cols = set().union(*get_shuffled_columns("".join(written_plans)))
    assert not shuffled_cols & {"close_price", "adj_close"}
    assert_same_rows(risk, run_sql_definition("market_risk", odd_dir))


def test_empty_bars_yield_no_returns_and_null_beta(spark, market):
    data_dir = market(
        disclosures=[make_filing("A")], daily_bars=[], run_schedule=[make_run()]
    )
    assert rows(market_risk(spark, data_dir), "code", "n_returns", "beta") == [
        ("A", 0, None)
    ]


def test_deduplication_keeps_latest_bar_for_hot_and_regular_keys(spark, market):
    bars = [
        make_bar(str(code), c=price) for price in ("1", "2") for code in range(1000)
    ]
    bars += [make_bar("hot", NOW, str(price)) for price in range(1, 500)]
    data_dir = market(
        daily_bars=[*bars, make_bar("hot", adj_factor=0.5), make_bar("7", c=None)]
    )
    assert_same_rows(
        adjusted_closes(spark, data_dir),
        run_sql_definition("adjusted_closes", data_dir),
    )
