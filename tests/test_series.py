"""Test price series, fiscal periods and match histories against hand-computed results."""

import math
from datetime import date, timedelta

from tests.tables import (
    ANCHOR,
    RUN_DATE,
    make_bar,
    make_filing,
    rows,
    make_run,
    make_passing_filings,
    utc,
)
from valuesift.plans import fiscal, prices, quality, research, schedule

MONDAY = date(2024, 1, 1)


def day(offset: int) -> date:
    return MONDAY + timedelta(offset)


def test_split_adjusts_earlier_closes_even_if_split_day_price_is_invalid(spark, market):
    bars = [make_bar("A", day(0), "100"), make_bar("A", day(1), "50", adj_factor=0.1)]
    bars += [
        make_bar("A", day(1), "0", adj_factor=0.5),
        make_bar("A", day(2), "25", adj_factor=0.5),
    ]
    closes = prices.adjusted_closes(spark, market(daily_bars=bars))
    assert rows(closes, "bar_date", "adj_close") == [(day(0), 25), (day(2), 25)]


def test_rolling_peak_window_is_exactly_365_days(spark, market):
    start_offsets = range(0, 371, 7)
    bars = [
        make_bar(str(start), day(start + offset), price)
        for start in start_offsets
        for offset, price in ((0, "200"), (364, "100"), (365, "50"), (366, "400"))
    ]
    actual = rows(prices.price_trend_and_liquidity(spark, market(daily_bars=bars)))
    assert [peak_ratio for *_, peak_ratio in actual] == [1, 0.5, 0.5, 1] * len(
        start_offsets
    )


def test_filing_affects_valuations_only_after_disclosure_date(spark, market):
    data_dir = market(
        disclosures=[
            make_filing("A", day(0), eps="10"),
            make_filing("A", day(1), eps="0"),
        ],
        daily_bars=[make_bar("A", day(offset), "100") for offset in range(3)],
    )
    series = rows(prices.daily_valuation_series(spark, data_dir), "bar_date", "per")
    assert [per for _, per in series] == [None, 10, math.inf]


def test_detects_missing_bar_spans_of_any_position_and_length(spark, market):
    sessions = [day(offset) for offset in range(280) if offset % 7 < 5]
    gaps = {
        f"{start}+{size}": (start, size)
        for start in (1, 62, 63, 64)
        for size in (1, 2, 130)
    }
    bars = [make_bar(None, session) for session in sessions] + [
        make_bar(code, session)
        for code, (start, size) in gaps.items()
        for session in sessions[:start] + sessions[start + size : -1]
    ]
    assert rows(prices.missing_bar_spans(spark, market(daily_bars=bars))) == sorted(
        (code, sessions[start], sessions[start + size - 1], size)
        for code, (start, size) in gaps.items()
    )


def test_quarterly_and_ttm_figures_are_null_when_required_period_is_missing(
    spark, market
):
    sales = {
        (2022, 1): "10",
        (2022, 3): "30",
        (2022, 4): "40",
        (2023, 1): "15",
        (2023, 2): "35",
    }
    filings = [
        make_filing("A", fiscal_year=year, fiscal_quarter=quarter, sales=value)
        for (year, quarter), value in sales.items()
    ]
    figures = fiscal.fiscal_quarter_figures(spark, market(disclosures=filings))
    assert rows(
        figures, "fiscal_year", "fiscal_quarter", "quarter_sales", "ttm_sales"
    ) == [
        (2022, 1, 10, None),
        (2022, 3, None, None),
        (2022, 4, 10, 40),
        (2023, 1, 15, 45),
        (2023, 2, 20, None),
    ]


def test_forecast_revisions_ignore_reformatted_and_blank_values(spark, market):
    forecasts = ["100", "1e2", "", "120", "inf", "90"]
    filings = [
        make_filing("A", forecast_year=2025, forecast_op=text) for text in forecasts
    ]
    revisions = fiscal.forecast_revisions(spark, market(disclosures=filings))
    assert rows(revisions, "old_value", "change_pct") == [(100, 20), (120, -25)]


def test_same_day_runs_each_use_point_in_time_data(spark, market):
    noon = utc(2024, 8, 14, 12)
    day_before = ANCHOR - timedelta(1)
    data_dir = market(
        disclosures=[
            *make_passing_filings("A"),
            make_filing("A", eps="200", received_at=noon),
        ],
        daily_bars=[
            make_bar("A", day_before),
            make_bar("A", c="1600", received_at=noon),
        ],
        run_schedule=[make_run(), make_run(started_at=noon)],
    )
    matches = schedule.screen_as_known(spark, data_dir)
    assert rows(matches, "session_date", "per") == [(day_before, 15), (ANCHOR, 8)]


def test_company_exits_and_reenters_screen_as_pe_ratio_crosses_threshold(spark, market):
    price_by_offset = {0: "1500", 1: "2200", 4: "1400"}
    data_dir = market(
        disclosures=make_passing_filings("A"),
        daily_bars=[
            make_bar("A", ANCHOR + timedelta(days), price)
            for days, price in price_by_offset.items()
        ],
        run_schedule=[make_run(RUN_DATE + timedelta(days)) for days in price_by_offset],
    )
    changes = rows(research.screen_changes(spark, data_dir))
    assert [row[-2:] for row in changes] == [
        ("entered", None),
        ("left", "per"),
        ("entered", "per"),
    ]


def test_split_after_filing_causes_false_positive_match(spark, market):
    data_dir = market(
        disclosures=make_passing_filings("A"),
        daily_bars=[make_bar("A", adj_factor=0.5)],
        run_schedule=[make_run()],
    )
    assert rows(quality.split_distortions(spark, data_dir)) == [
        (RUN_DATE, "A", 0.5, 0.5, 15, 1.875, True, 30, 3.75, False)
    ]


def test_misspelled_code_is_reported_only_with_unique_listing_match(spark, market):
    data_dir = market(
        disclosures=[
            make_filing(code) for code in ("012A", "12a ", "０１２Ａ", "007", "999")
        ],
        daily_bars=[make_bar("12a ")],
        listing=[{"code": code} for code in ("012A", "07", "7")],
    )
    assert rows(quality.respelled_codes(spark, data_dir)) == [
        ("12a ", "012A", 1, 1),
        ("０１２Ａ", "012A", 1, 0),
    ]
