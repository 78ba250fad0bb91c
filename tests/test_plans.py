"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import udf

from tests.compare import get_physical_plan
from valuesift.operators.calendar import RunCalendar
from valuesift.operators.history import metric_history
from valuesift.plans import daily, landing, prices, research
from valuesift.sources.tables import MarketData


def test_plan_check_rejects_cross_joins_and_python_udfs(spark, scalable):
    df = spark.range(3)
    for result in (df.join(spark.range(2)), df.select(udf(lambda x: x)("id"))):
        with pytest.raises(AssertionError):
            scalable(result)


def test_screen_pushes_down_date_filters_and_prunes_columns(spark, sample_dir):
    plan = get_physical_plan(daily.value_growth_screen(spark, sample_dir))
    assert "EqualTo(bar_date,2024-05-15)" in plan
    assert "GreaterThanOrEqual(disc_date,2024-04-16)" in plan
    assert not re.search(r"ReadSchema.*(remarks|volume|received_at|forecast)", plan)


def test_latest_session_prunes_bar_date_partitions(spark, odd_dir, tmp_path):
    bars = MarketData(spark, odd_dir).bars.filter(
        "bar_date between '2024-05-08' and '2024-05-20'"
    )
    bars.write.partitionBy("bar_date").parquet(str(tmp_path / "daily_bars.parquet"))
    plan = get_physical_plan(daily.latest_session(spark, str(tmp_path)))
    assert re.search(r"PartitionFilters.*bar_date#\d+ = 2024-05-1\d", plan)


def test_hot_key_bars_are_aggregated_before_any_shuffle_or_window(spark, sample_dir):
    plan = get_physical_plan(prices.adjusted_closes(spark, sample_dir))
    nodes = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert (
        nodes.index("HashAggregate") < nodes.index("Exchange") < nodes.index("Window")
    )


def test_top_matches_apply_partial_limit_before_shuffle(spark, sample_dir):
    assert "row_number(), 20, Partial" in get_physical_plan(
        research.top_matches(spark, sample_dir)
    )


def test_request_outcomes_parse_bodies_once_without_shuffling_them(spark, sample_dir):
    plan = get_physical_plan(landing.request_outcomes(spark, sample_dir))
    assert plan.count("from_json(ArrayType(MapType") == 1
    assert not re.search(r"Exchange\nInput.*(body|members)", plan)


def test_screen_from_pages_parses_bodies_once_without_sorting_them(
    spark, odd_dir, written_plans
):
    landing.screen_from_pages(spark, odd_dir)
    plans = "".join(written_plans)
    assert plans.count("from_json(ArrayType(MapType") == 1
    assert not re.search(r"Sort\w*\nInput.*(body|payload)#", plans)


def test_backtest_pushes_down_date_filters_to_every_bar_scan(spark, sample_dir):
    plan = get_physical_plan(research.screen_backtest(spark, sample_dir))
    filters = re.findall(r"daily_bars.parquet\]\nPushedFilters: (.*)", plan)
    assert filters and all(
        re.search(r"(In|GreaterThanOrEqual)\(bar_date", f) for f in filters
    )


def test_metric_history_skips_months_between_distant_runs(spark, sample_dir):
    market = MarketData(spark, sample_dir)
    runs = market.schedule.filter("run_date in ('2024-02-14', '2024-11-14')")
    plan = get_physical_plan(
        metric_history(market.disclosures, market.bars, RunCalendar(runs))
    )
    assert "In(bar_date, [2023-11-16,2024-08-16])" in plan
    assert "LessThanOrEqual(disc_date,2023-11-15)" in plan
    assert "GreaterThanOrEqual(disc_date,2024-07-17)" in plan


def test_screen_without_hot_keys_scans_each_table_once(spark, sample_dir):
    assert (
        get_physical_plan(daily.value_growth_screen(spark, sample_dir)).count(
            "Location: "
        )
        == 3
    )
