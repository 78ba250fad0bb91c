"""End-to-end screening pipeline, from raw responses to matches, for all feeds and runs at once."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from valuesift.config import CURRENT, PRICE, PRIOR, Periods, Thresholds
from valuesift.functions.dates import in_period
from valuesift.operators.checks import OK, input_failure_reason
from valuesift.operators.filings import filter_to_periods, compute_year_on_year
from valuesift.operators.joins import lookup_join, salted_left_join
from valuesift.operators.pages import (
    BARS_ENDPOINT,
    COMPLETE,
    FILINGS_ENDPOINT,
    LISTING_ENDPOINT,
    REQUEST_KEYS,
    RUN_KEYS,
    parse_pages,
    extract_page_records,
    compute_request_outcomes,
)
from valuesift.operators.records import (
    is_valid_request,
    company_name,
    name_field,
    parse_records,
)
from valuesift.operators.screening import (
    MATCH_COLUMNS,
    filter_candidates,
    filter_by_valuation,
)
from valuesift.sources.scratch import (
    MaterializedRows,
    materialize,
    materialize_and_measure,
)

LISTING_FAILED = "listing_failed"


def compute_run_statuses(
    outcomes: DataFrame, records: DataFrame, periods: Periods = Periods()
) -> DataFrame:
    """Return each run's ``session_date``, ``name_field`` and ``status`` ("ok" or a failure reason)."""

    def is_record_for(endpoint: str, purpose: str) -> Column:
        is_in_period = in_period(col("request_date"), col("run_date"), purpose, periods)
        return col("outcome").isNull() & is_valid_request(endpoint) & is_in_period

    trading_day = when(is_record_for(BARS_ENDPOINT, PRICE), col("request_date"))
    status = (
        input_failure_reason().when(col("n_lists") == 0, LISTING_FAILED).otherwise(OK)
    )
    name_fields = (
        records.filter(is_valid_request(LISTING_ENDPOINT))
        .groupBy(*RUN_KEYS)
        .agg(name_field().alias("name_field"))
    )
    return (
        outcomes.select(*REQUEST_KEYS, "outcome")
        .unionByName(records.select(*REQUEST_KEYS), allowMissingColumns=True)
        .groupBy(*RUN_KEYS)
        .agg(
            count_if(is_record_for(FILINGS_ENDPOINT, CURRENT)).alias("n_current"),
            count_if(is_record_for(FILINGS_ENDPOINT, PRIOR)).alias("n_prior"),
            F.max(trading_day).alias("session_date"),
            count_if(
                is_valid_request(LISTING_ENDPOINT) & (col("outcome") == COMPLETE)
            ).alias("n_lists"),
        )
        .select(*RUN_KEYS, "session_date", status.alias("status"))
        .join(name_fields, RUN_KEYS, "left")
    )


def compute_run_matches(
    records: DataFrame,
    runs: MaterializedRows,
    thresholds: Thresholds = Thresholds(),
    periods: Periods = Periods(),
) -> DataFrame:
    """Return the matches for each successful run, using only that run's parsed records.

    If a listing has no name field, every match gets an empty name and duplicate listing rows do
    not fan out the join.
    """
    filings = records.filter(is_valid_request(FILINGS_ENDPOINT))
    fundamentals = compute_year_on_year(
        filter_to_periods(filings, col("run_date"), periods, day="request_date"),
        RUN_KEYS,
        order=["disc_date", "request_date", "page_no", "record_no"],
    )
    candidates = lookup_join(
        filter_candidates(fundamentals, thresholds), runs, RUN_KEYS
    ).filter(col("status") == OK)
    company_keys = [*RUN_KEYS, "code"]
    bar_keys = [*RUN_KEYS, "code", "session_date"]
    bars = records.filter(is_valid_request(BARS_ENDPOINT)).withColumnRenamed(
        "request_date", "session_date"
    )
    matches = filter_by_valuation(
        lookup_join(bars.select(*bar_keys, "price"), candidates, bar_keys), thresholds
    )
    has_name_field = col("name_field").isNotNull()
    listing = records.filter(is_valid_request(LISTING_ENDPOINT))
    named_listing = lookup_join(listing, runs, RUN_KEYS).filter(has_name_field)
    names = named_listing.select(*company_keys, company_name().alias("company_name"))
    return (
        salted_left_join(matches, names, company_keys, listing.count())
        .withColumn(
            "company_name", when(has_name_field, col("company_name")).otherwise("")
        )
        .select(*RUN_KEYS, *MATCH_COLUMNS)
    )


class LandedRuns(NamedTuple):
    """Screening results: request outcomes, run statuses and the matches of successful runs."""

    outcomes: DataFrame
    statuses: DataFrame
    matches: DataFrame


def screen_landed_runs(
    pages: DataFrame,
    thresholds: Thresholds = Thresholds(),
    periods: Periods = Periods(),
) -> LandedRuns:
    """Validate, parse and screen landed pages. A failed request drops only its own date's records."""
    parsed_pages = materialize(parse_pages(pages))
    outcomes = materialize_and_measure(compute_request_outcomes(parsed_pages))
    records = materialize(
        parse_records(extract_page_records(parsed_pages, outcomes)).drop(
            "record", "payload_key"
        )
    )
    runs = materialize_and_measure(
        compute_run_statuses(outcomes.rows, records, periods)
    )
    return LandedRuns(
        outcomes.rows,
        runs.rows,
        compute_run_matches(records, runs, thresholds, periods),
    )
