"""Test research and quality reports against hand-calculated results on small datasets."""

import math
import statistics
from datetime import date, timedelta

import pytest

from tests.tables import (
    ANCHOR,
    NOW,
    RUN_DATE,
    YEAR_AGO,
    make_bar,
    make_filing,
    make_page,
    rows,
    make_run,
    make_passing_filings,
    write_tables,
)
from valuesift.catalog import JOBS

AUG_15 = date(2024, 8, 15)
AUG_16 = date(2024, 8, 16)
OCT_1 = date(2024, 10, 1)
SEP_11 = date(2024, 9, 11)
SEP_12 = date(2024, 9, 12)


def approx_rows(*expected: tuple) -> list:
    return [
        tuple(pytest.approx(x) if isinstance(x, float) else x for x in row)
        for row in expected
    ]


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory):
    """Return a job runner for four companies screened on 14-16 August, plus a later empty run.

    A has PER 15, then 25, then 14. B has PER 10 throughout. C has PER 18, but its sales grew by
    only 5%. D has no price. For the run on the 14th, A gains 20% across a split, B loses 10% and C
    gains 50%. For the run on the 15th, only B has an exit price within the allowed window.
    """
    trading_days = ANCHOR, date(2024, 5, 17)
    bars = [
        make_bar(code, day, close)
        for code, close in {"B": "1000", "C": "1800"}.items()
        for day in trading_days
    ]
    bars += [
        make_bar("A", day, close) for day, close in zip(trading_days, ("1500", "2500"))
    ]
    bars += [
        make_bar("A", RUN_DATE, "1000"),
        make_bar("A", SEP_11, "600", adj_factor=0.5),
    ]
    bars += [make_bar("B", AUG_15, "1000"), make_bar("B", SEP_12, "900")]
    bars += [make_bar("C", RUN_DATE, "1000"), make_bar("C", SEP_11, "1500")]
    filings = (
        make_passing_filings("A")
        + make_passing_filings("B")
        + make_passing_filings("C", sales="1050")
        + make_passing_filings("D")
    )
    data_dir = write_tables(
        tmp_path_factory.mktemp("study"),
        disclosures=[
            *filings,
            make_filing("A", trading_days[1], eps="178.5", bps="1000"),
        ],
        daily_bars=bars,
        run_schedule=[
            make_run(day) for day in (RUN_DATE, RUN_DATE, AUG_15, AUG_16, OCT_1)
        ],
        screen_profiles=[{"profile_id": 1}, {"profile_id": 2, "sales_growth_min": 0.0}],
    )
    return lambda job_name: JOBS[job_name](spark, data_dir)


def test_forward_returns(study):
    assert rows(study("forward_returns")) == approx_rows(
        (RUN_DATE, "A", True, RUN_DATE, SEP_11, 1.2),
        (RUN_DATE, "B", True, AUG_15, SEP_12, 0.9),
        (RUN_DATE, "C", False, RUN_DATE, SEP_11, 1.5),
        (AUG_15, "B", True, AUG_15, SEP_12, 0.9),
    )


def test_screen_backtest(study):
    assert rows(study("screen_backtest")) == approx_rows(
        (RUN_DATE, 3, 2, 1.05, 1.2, 1.05, 1.2), (AUG_15, 1, 1, 0.9, 0.9, 1.05, 1.2)
    )


def test_metric_quintile_returns(study):
    quintiles_df = study("metric_quintile_returns").filter("metric in ('per', 'roe')")
    assert rows(
        quintiles_df.filter(quintiles_df.run_date == RUN_DATE).drop(
            "run_date", "n_codes"
        )
    ) == approx_rows(
        ("per", 1, 10, 10, 0.9),
        ("per", 2, 15, 15, 1.2),
        ("per", 4, 18, 18, 1.5),
        ("roe", 1, 12.5, 12.5, 1.2),
        ("roe", 2, 12.5, 12.5, 0.9),
        ("roe", 4, 12.5, 12.5, 1.5),
    )


def test_walk_forward_profiles(study):
    assert rows(study("walk_forward_profiles")) == approx_rows(
        (OCT_1, 2, 4, 1.125, 0, None)
    )


def test_match_streaks(study):
    assert rows(study("match_streaks")) == [
        ("A", RUN_DATE, RUN_DATE, 1, 1500, 1500, False),
        ("A", AUG_16, AUG_16, 1, 2500, 2500, True),
        ("B", RUN_DATE, AUG_16, 3, 1000, 1000, True),
    ]


def test_screen_funnel(study):
    assert rows(study("screen_funnel")) == [
        (RUN_DATE, 4, 3, 3, 3, 3, 2, 2),
        (AUG_15, 4, 3, 2, 2, 2, 1, 1),
        (AUG_16, 4, 3, 3, 3, 3, 2, 2),
        (OCT_1, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_threshold_sweep(study):
    counts = {row[:5]: row[5:] for row in rows(study("threshold_sweep"))}
    assert len(counts) == 675
    assert counts[20, 3, 10, 10, 10] == (5, 2, 3)
    assert counts[25, 3, 10, 0, 10] == (8, 3, 3)
    assert counts[25, 4, 10, 0, 10] == (9, 3, 3)
    assert counts[30, 5, 15, 0, 0] == (1, 1, 1)
    assert counts[30, 1, 5, 0, 0] == (0, 0, 0)


def test_relax_thresholds(spark, market):
    def run_relax_thresholds(n_unpriced: int) -> list:
        filings = make_passing_filings("A", bps="1000") + make_passing_filings(
            "B", sales="1065"
        )
        data_dir = market(
            disclosures=filings
            + [make_filing(str(code)) for code in range(n_unpriced)],
            daily_bars=[make_bar("A", c="2300"), make_bar("B")],
            run_schedule=[make_run()],
        )
        return rows(JOBS["relax_thresholds"](spark, data_dir).drop("run_date"))

    assert run_relax_thresholds(8) == [("A", 2, 2, True)]
    assert run_relax_thresholds(18) == [("A", 2, 4, True), ("B", 4, 4, True)]
    assert run_relax_thresholds(19) == [("A", 2, 20, False), ("B", 4, 20, False)]


@pytest.fixture(scope="module")
def quarters(spark, tmp_path_factory):
    """Return a job runner for one company with only Q1 and Q4 filings."""

    def make_quarterly_filing(
        year: int, quarter: int, sales: int, op: int, eps: int, **overrides
    ) -> dict:
        filing_date = date(year, 8, 1) if quarter == 1 else date(year + 1, 5, 1)
        fields = {
            "sales": str(sales),
            "op": str(op),
            "eps": str(eps),
            "bps": "500",
            **overrides,
        }
        return make_filing(
            "A", filing_date, fiscal_year=year, fiscal_quarter=quarter, **fields
        )

    filings = [
        make_quarterly_filing(2022, 1, 100, 10, 10),
        make_quarterly_filing(
            2022,
            4,
            480,
            45,
            60,
            forecast_year=2023,
            forecast_sales="500",
            forecast_op="0",
        ),
        make_quarterly_filing(
            2023,
            1,
            120,
            15,
            20,
            forecast_year=2023,
            forecast_sales="750",
            forecast_op="-",
        ),
        make_quarterly_filing(
            2023, 4, 600, 54, 90, forecast_year=2023, forecast_sales="600"
        ),
        make_quarterly_filing(2024, 1, 126, 36, 30),
    ]
    data_dir = tmp_path_factory.mktemp("quarters")
    write_tables(
        data_dir,
        disclosures=filings,
        daily_bars=[make_bar("A", date(2024, 8, 16), "1200")],
    )
    return lambda job_name: JOBS[job_name](spark, data_dir)


def test_trailing_year_screen(quarters):
    # Trailing year: sales 606, operating profit 75, EPS 100. Prior year: sales 500, profit 50.
    assert rows(quarters("trailing_year_screen")) == approx_rows(
        ("A", 2024, 1, 1200, 12, 2.4, 20, 21.2, 50)
    )


def test_fiscal_aligned_growth(quarters):
    assert rows(quarters("fiscal_aligned_growth").drop("code")) == approx_rows(
        (2022, 1, None, None, 0),
        (2022, 4, None, None, 0),
        (2023, 1, 20.0, 50.0, 1),
        (2023, 4, 25.0, 20.0, 1),
        (2024, 1, 5.0, 140.0, 0),
    )


def test_forecast_accuracy(quarters):
    assert rows(quarters("forecast_accuracy")) == [
        ("A", 2023, "op", 54, 0, 0, None, None),
        ("A", 2023, "sales", 600, 500, 750, 20, -20),
    ]


def test_filing_price_reaction(spark, market):
    saturday = date(2024, 5, 11)
    monday = date(2024, 5, 13)
    release_date = date(2024, 8, 9)
    filings = [
        make_filing("A", saturday),
        make_filing("A", saturday),
        make_filing("A", doc_type="notice"),
    ]
    bars = [
        make_bar("A", NOW, "100"),
        make_bar("A", monday, "55", adj_factor=0.5),
        make_bar("A", release_date, "66"),
    ]
    data_dir = market(
        disclosures=[*filings, make_filing("B")], daily_bars=[*bars, make_bar("B", NOW)]
    )
    assert rows(JOBS["filing_price_reaction"](spark, data_dir)) == approx_rows(
        ("A", saturday, NOW, monday, release_date, 1.1, 1.2)
    )


def test_fair_pbr_regression(spark, market):
    # PBRs of 1, 4 and 2 at ROEs of 10, 20 and 30 give the fitted line log2(PBR) = ROE / 20.
    eps_and_price_by_code = {
        "A": ("10", "100"),
        "B": ("20", "400"),
        "C": ("30", "200"),
        "lone": ("5", "100"),
    }
    data_dir = market(
        disclosures=[
            make_filing(code, eps=eps, bps="100")
            for code, (eps, _) in eps_and_price_by_code.items()
        ],
        daily_bars=[
            make_bar(code, c=price)
            for code, (_, price) in eps_and_price_by_code.items()
        ],
        listing=[
            {"code": code, "sector_name": str(len(code))}
            for code in eps_and_price_by_code
        ],
    )
    slope, sqrt_2 = math.log(2) / 20, math.sqrt(2)
    assert rows(
        JOBS["fair_pbr_regression"](spark, data_dir).drop("sector_name")
    ) == approx_rows(
        ("A", 3, 0.0, slope, sqrt_2, 1 / sqrt_2),
        ("B", 3, 0.0, slope, 2.0, 2.0),
        ("C", 3, 0.0, slope, 2 * sqrt_2, 1 / sqrt_2),
    )


def test_market_risk(spark, market):
    # B is flat, so the market return is half of A's. The window excludes the first and last returns.
    days = [ANCHOR - timedelta(weeks=2 * offset) for offset in range(28, -2, -1)]
    prices = [1, *[100, 125] * 14, 9000]
    bars = [make_bar("A", day, str(price)) for day, price in zip(days, prices)]
    bars += [make_bar("B", day) for day in days] + [
        make_bar("gaps", day) for day in days[::2]
    ]
    filings = [make_filing(code) for code in ("A", "B", "gaps")]
    data_dir = market(disclosures=filings, daily_bars=bars, run_schedule=[make_run()])
    assert rows(
        JOBS["market_risk"](spark, data_dir).drop("run_date", "passes")
    ) == approx_rows(
        ("A", 27, statistics.stdev([0.25] * 14 + [-0.2] * 13), 2.0),
        ("B", 27, 0.0, 0.0),
        ("gaps", 0, None, None),
    )


def test_request_calendar(spark, market):
    # The anchor is Saturday, 2 March 2024. Going back 365 days crosses a leap day and gives a Friday.
    calendar_df = JOBS["request_calendar"](
        spark, market(run_schedule=[make_run(date(2024, 5, 31))] * 2)
    )
    calendar_rows = rows(calendar_df, "purpose", "days_back", "date_key")
    days_by_purpose = {
        purpose: [row[1:] for row in calendar_rows if row[0] == purpose]
        for purpose in ("current", "price", "prior")
    }
    assert [(len(days), days[0], days[-1]) for days in days_by_purpose.values()] == [
        (22, (1, "20240301"), (30, "20240201")),
        (21, (1, "20240301"), (29, "20240202")),
        (22, (1, "20230302"), (30, "20230201")),
    ]


def test_refetch_plan(spark, market):
    pages = [make_page([]), make_page([], run_date=AUG_15, status=500)]
    pages += [
        make_page([], YEAR_AGO, status=500),
        make_page([], YEAR_AGO, 1, run_date=AUG_15),
    ]
    plan_df = JOBS["refetch_plan"](spark, market(landed_pages=pages))
    plan_by_date = {row[1]: row[2:] for row in rows(plan_df)}
    assert len(plan_by_date) == 22 + 22 - 1 and NOW not in plan_by_date
    assert plan_by_date[YEAR_AGO] == ("prior", "20230510", 2, "missing_page")
    assert plan_by_date[date(2024, 5, 22)] == (
        "current",
        "20240522",
        0,
        "never_requested",
    )


@pytest.fixture(scope="module")
def untidy(spark, tmp_path_factory):
    """Return a job runner for filings and bars with missing or malformed codes, dates and values."""
    sales_by_code = {"A": "5", "A ": " ", None: "1,200", "B": "-inf"}
    filings = [
        make_filing(code, sales=raw_sales) for code, raw_sales in sales_by_code.items()
    ] + [make_filing("A", sales="-0")]
    filings += [
        make_filing("A", day) for day in (date(2024, 3, 4), date(2024, 3, 1), None)
    ]
    issuers = zip("ABBC", ("a", "b", "b", None))
    data_dir = write_tables(
        tmp_path_factory.mktemp("untidy"),
        disclosures=[*filings, make_filing("B", date(2024, 5, 11), sales="-3")],
        daily_bars=[make_bar("A"), make_bar("A"), make_bar("B"), make_bar(None)],
        listing=[{"code": code, "issuer_name": name} for code, name in issuers],
        run_schedule=[make_run(), make_run(), make_run(AUG_15)],
    )
    return lambda job_name: JOBS[job_name](spark, data_dir)


def test_daily_coverage(untidy):
    coverage = {row[:2]: row[2:] for row in rows(untidy("daily_coverage"))}
    assert {key: counts for key, counts in coverage.items() if counts[0]} == {
        ("daily_bars", ANCHOR): (4, 2, 2),
        ("disclosures", NOW): (5, 3, 2),
    }
    assert (
        coverage["daily_bars", date(2024, 5, 17)]
        == coverage["disclosures", ANCHOR]
        == (0, 0, 1)
    )


def test_measure_quality_report(untidy):
    assert rows(
        untidy("measure_quality_report").filter("measure = 'sales'").drop("measure")
    ) == [
        (None, 1, 1, 0, 0, 0, 0, 0, 0),
        (date(2024, 3, 1), 2, 2, 0, 0, 0, 0, 0, 0),
        (date(2024, 5, 1), 6, 0, 1, 1, 1, 1, 1, 1),
    ]


def test_code_coverage_gaps(untidy):
    expected_gaps = [("A ", 1, 0, 0, 0), ("B", 2, 1, 2, 1), ("C", 0, 0, 1, 0)]
    assert rows(untidy("code_coverage_gaps")) == expected_gaps


def test_filing_season_profile(untidy):
    assert rows(untidy("filing_season_profile")) == approx_rows(
        (date(2024, 3, 1), 2, 1, 1 / 3, date(2024, 3, 1), 1),
        (date(2024, 4, 1), 0, 0, 0, None, 0),
        (date(2024, 5, 1), 5, 3, 1, NOW, 5),
    )
