"""Tests for the command-line interface."""

from datetime import date

import pytest

from tests.tables import make_bar, rows, make_passing_filings, utc
from valuesift import cli
from valuesift.catalog import JOBS


@pytest.fixture
def data_dir(spark, market, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return market(
        disclosures=make_passing_filings("A"),
        daily_bars=[make_bar("A", c="2200")],
        listing=[],
    )


def test_passes_threshold_date_and_day_count_options_to_job(spark, data_dir, tmp_path):
    output_path = str(tmp_path / "matches")
    options = [
        "--per-max",
        "25",
        "--run-date",
        "2024-05-17",
        "--delay-days",
        "1",
        "--save",
        output_path,
    ]
    assert cli.main(["value_growth_screen", data_dir, *options]) == 0
    assert rows(spark.read.parquet(output_path), "code", "per") == [("A", 22)]


def test_missing_inputs_print_error_and_return_nonzero_exit_code(data_dir, capsys):
    assert cli.main(["value_growth_screen", data_dir, "--run-date", "2020-01-01"]) == 1
    assert "no_current_filings" in capsys.readouterr().err


def test_every_job_has_a_command():
    parser = cli.build_parser()
    assert [parser.parse_args([name, "tables"]).job for name in JOBS] == list(JOBS)


def test_parses_list_options():
    parse_args = cli.build_parser().parse_args
    upsert_args = parse_args(
        ["upsert_daily_bars", "tables", "--batches", "..2024-08-15", "2024-08-15.."]
    )
    assert upsert_args.batches == [(None, utc(2024, 8, 15)), (utc(2024, 8, 15), None)]
    resume_args = parse_args(
        ["resume_scheduled_runs", "tables", "--starts", "2024-06-01", "end"]
    )
    assert resume_args.starts == [date(2024, 6, 1), None]
