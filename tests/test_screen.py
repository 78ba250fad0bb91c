"""Test the daily screen and its digest against hand-computed results."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same_rows
from tests.tables import (
    ANCHOR,
    NOW,
    RUN_DATE,
    YEAR_AGO,
    make_bar,
    make_filing,
    rows,
    make_run,
    make_passing_filings,
)
from valuesift import DigestLabels, MissingInputError, Periods, Thresholds
from valuesift.plans import daily, schedule

# code -> (overrides for the default passing filings, price, whether it should match)
CASES = {
    "plain": ({}, "1500", True),
    "on four limits": ({"sales": "1100", "op": "110", "bps": "1000"}, "2000", True),
    "on the pbr limit": ({"eps": "200", "bps": "1000"}, "3000", True),
    "per too high": ({}, "2001", False),
    "pbr too high": ({"eps": "200", "bps": "1000"}, "3001", False),
    "roe too low": ({"eps": "99", "bps": "1000"}, "1500", False),
    "sales too flat": ({"sales": "1099"}, "1500", False),
    "profit too flat": ({"op": "109"}, "1500", False),
    "shrinking loss": ({"op": "-50", "op_prev": "-100"}, "1500", True),
    "profit from zero": ({"op": "50", "op_prev": "0"}, "1225", True),
    "zero to zero": ({"op": "0", "op_prev": "0"}, "1500", False),
    "loss from zero": ({"op": "-50", "op_prev": "0"}, "1500", False),
    "negative ratios": ({"eps": "-100", "bps": "-800"}, "1500", False),
    "no earnings": ({"eps": "0"}, "1500", False),
    "no book value": ({"bps": "0"}, "1500", False),
    "blank sales": ({"sales": ""}, "1500", False),
    "not a number": ({"sales": "NaN"}, "1500", False),
    "no prior figure": ({"sales_prev": None}, "1500", False),
    "no price": ({}, None, False),
    "a last bit short": ({"sales": "3.3", "sales_prev": "3"}, "1500", False),
}


def test_each_criterion_at_and_beyond_its_threshold(spark, market):
    data_dir = market(
        disclosures=[
            row
            for code, case in CASES.items()
            for row in make_passing_filings(code, **case[0])
        ],
        daily_bars=[make_bar(code, c=case[1]) for code, case in CASES.items()],
        listing=[
            {"code": "plain", "issuer_name_english": "PLAIN", "issuer_name": "Alpha"}
        ],
    )
    matches = daily.value_growth_screen(spark, data_dir).collect()
    assert [row.code for row in matches] == sorted(
        code for code, case in CASES.items() if case[2]
    )
    assert ("plain", "Alpha", 1500, 15, 1.875, 12.5, 20, 50) in matches
    assert (
        "profit from zero",
        None,
        1225,
        12.25,
        1.53125,
        12.5,
        20,
        math.inf,
    ) in matches


def test_latest_value_is_selected_per_measure_with_seq_as_tiebreaker(spark, market):
    data_dir = market(
        disclosures=[
            make_filing("A", date(2024, 4, 22), seq=9, sales="500", eps="10"),
            make_filing("A", seq=2, sales="", eps="12"),
            make_filing("B", seq=4, sales="710"),
            make_filing("B", seq=3, sales="700", eps="20"),
            make_filing("", seq=5, sales="-"),
            make_filing(None, seq=6, sales="900"),
        ]
    )
    assert rows(
        daily.latest_values(spark, data_dir), "code", "sales", "sales_seq", "eps"
    ) == [
        ("", None, None, None),
        ("A", 500, 9, 12),
        ("B", 710, 4, 20),
    ]


def test_disclosure_window_excludes_anchor_date_and_weekends(spark, market):
    days = [
        date(2024, 4, 15),
        date(2024, 4, 16),
        date(2024, 5, 11),
        date(2024, 5, 15),
        ANCHOR,
    ]
    days += [date(2023, 5, 16), date(2023, 5, 17), None]
    data_dir = market(disclosures=[make_filing("A", day) for day in days])
    assert rows(daily.disclosure_windows(spark, data_dir), "date_key", "period") == [
        ("20230516", "prior"),
        ("20240416", "current"),
        ("20240515", "current"),
    ]


def test_latest_session_applies_to_all_companies_even_without_valid_bars(spark, market):
    bars = [make_bar("A", date(2024, 5, 14)), make_bar(None, date(2024, 5, 15), c="-")]
    data_dir = market(
        disclosures=make_passing_filings("A"), daily_bars=bars, listing=[]
    )
    assert daily.value_growth_screen(spark, data_dir).isEmpty()
    assert rows(daily.screen_digest(spark, data_dir)) == [(0, "本日の該当銘柄なし")]


def test_earliest_lookback_date_is_used_and_empty_listing_yields_empty_names(
    spark, market
):
    bars = [make_bar("A", date(2024, 4, 17)), make_bar("A", date(2024, 5, 11), c="1")]
    data_dir = market(
        disclosures=make_passing_filings("A"), daily_bars=bars, listing=[]
    )
    assert rows(
        daily.value_growth_screen(spark, data_dir), "company_name", "price"
    ) == [("", 1500)]


def test_duplicate_bars_and_listing_rows_fan_out_matches(spark, market):
    data_dir = market(
        disclosures=make_passing_filings("A"),
        daily_bars=[make_bar("A")] * 2
        + [make_bar("A", c="1600"), make_bar("A", c="9000")],
        listing=[{"code": "A", "issuer_name": name} for name in ("Old", "New")],
    )
    assert rows(
        daily.value_growth_screen(spark, data_dir), "company_name", "price"
    ) == [(name, price) for name in ("New", "Old") for price in (1500, 1500, 1600)]
    assert rows(daily.company_metrics(spark, data_dir), "price", "passes") == [
        (9000, False)
    ]


@pytest.mark.parametrize(
    ("filing_days", "bar_day", "status"),
    [
        ([], date(2024, 4, 16), "no_current_filings"),
        ([YEAR_AGO], ANCHOR, "no_current_filings"),
        ([NOW], ANCHOR, "no_prior_filings"),
        ([NOW, YEAR_AGO], date(2024, 4, 16), "no_prices"),
    ],
)
def test_missing_inputs_raise_instead_of_returning_empty_result(
    spark, market, filing_days, bar_day, status
):
    data_dir = market(
        disclosures=[make_filing("A", day) for day in filing_days],
        daily_bars=[make_bar("A", bar_day)],
        listing=[],
        run_schedule=[make_run()],
    )
    with pytest.raises(MissingInputError) as exc_info:
        daily.value_growth_screen(spark, data_dir)
    assert exc_info.value.status == status
    assert rows(schedule.run_input_checks(spark, data_dir), "status") == [(status,)]


def test_forecast_screen_does_not_require_prior_filings(spark, market):
    current_filings = make_passing_filings(
        "A", forecast_sales="1320", forecast_op="300"
    )[1:]
    data_dir = market(
        disclosures=current_filings, daily_bars=[make_bar("A")], listing=[]
    )
    assert rows(
        daily.forecast_screen(spark, data_dir), "sales_growth", "op_growth"
    ) == [(10, 100)]


def test_digest_formats_matches_with_default_and_custom_labels(spark, market):
    data_dir = market(
        disclosures=make_passing_filings("1010", op="50", op_prev="0")
        + make_passing_filings("1001"),
        daily_bars=[make_bar("1010", c="1225"), make_bar("1001")],
        listing=[{"code": "1001", "issuer_name": "100% Alpha"}],
    )
    expected_body = (
        "【割安成長株スクリーニング】2銘柄\n\n"
        "1001 100% Alpha ¥1,500\n"
        "  PER:15.0 PBR:1.88 ROE:12.5% 売上成長:20.0% 営業利益成長:50.0%\n"
        "1010  ¥1,225\n"
        "  PER:12.2 PBR:1.53 ROE:12.5% 売上成長:20.0% 営業利益成長:inf%"
    )
    assert rows(daily.screen_digest(spark, data_dir)) == [(2, expected_body)]
    labels = DigestLabels(title="Found ", count_unit=" stocks", currency="$")
    custom_body = daily.screen_digest(spark, data_dir, labels=labels).first().body
    assert custom_body.startswith("Found 2 stocks\n\n1001 100% Alpha $1,500\n")


@pytest.mark.parametrize(
    "periods",
    [Periods(80, 364, 45, 7), Periods(delay_days=85, shift_days=10, window_days=25)],
)
def test_history_filtered_by_run_date_matches_daily_screen(spark, odd_dir, periods):
    thresholds = Thresholds(30, 4, 5, -50, -50)
    history = schedule.screen_history(spark, odd_dir, thresholds, periods)
    run_dates = [row[0] for row in rows(history.select("run_date").distinct())]
    for run_date in (run_dates[0], run_dates[len(run_dates) // 2], run_dates[-1]):
        assert_same_rows(
            history.filter(col("run_date") == run_date).drop("run_date"),
            daily.value_growth_screen(spark, odd_dir, run_date, thresholds, periods),
        )


def test_tighter_thresholds_only_remove_matches(spark, sample_dir):
    def collect_matches(thresholds):
        return set(
            rows(daily.value_growth_screen(spark, sample_dir, RUN_DATE, thresholds))
        )

    assert (
        set()
        < collect_matches(Thresholds(15, 2.5, 11, 12, 12))
        < collect_matches(Thresholds())
    )


def test_day_counts_are_validated():
    with pytest.raises(ValueError):
        Periods(window_days=0)
