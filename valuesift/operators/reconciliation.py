"""Reconcile the filings in fetched pages against the filings table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, count_if, lit, when

from valuesift.operators.filings import ACTUALS, parse_measures
from valuesift.operators.pages import (
    FILINGS_ENDPOINT,
    get_latest_fetches,
    parse_pages,
    extract_page_records,
    compute_request_outcomes,
)
from valuesift.operators.records import is_valid_request, filing_rows
from valuesift.sources.scratch import broadcast_if_small, materialize

BOTH = "both"
ONLY_PAGES = "only_pages"
ONLY_TABLE = "only_table"

_VERSION_KEYS = ["filing_date", "code", *ACTUALS]


def compare_filing_versions(pages: DataFrame, disclosures: DataFrame) -> DataFrame:
    """Return each distinct set of actuals per code and requested date, with its source ``side``.

    The pages side uses each feed's latest complete fetch per date. Dates whose requests all failed
    still count as requested, so that the resulting data loss is reported.
    """
    parsed = materialize(parse_pages(pages.filter(is_valid_request(FILINGS_ENDPOINT))))
    page_filings = filing_rows(
        extract_page_records(
            parsed, get_latest_fetches(compute_request_outcomes(parsed))
        )
    )
    requested_dates = broadcast_if_small(
        parsed.select(col("request_date").alias("disc_date")).distinct()
    )
    table_filings = parse_measures(
        disclosures.join(requested_dates, "disc_date", "left_semi")
    )
    in_pages = bool_or("is_fetched")
    in_table = ~bool_and("is_fetched")
    side = (
        when(in_pages & in_table, BOTH).when(in_pages, ONLY_PAGES).otherwise(ONLY_TABLE)
    )
    return (
        page_filings.select("request_date", "code", *ACTUALS, lit(True))
        .union(table_filings.select("disc_date", "code", *ACTUALS, lit(False)))
        .toDF(*_VERSION_KEYS, "is_fetched")
        .filter(col("code").isNotNull())
        .groupBy(*_VERSION_KEYS)
        .agg(side.alias("side"))
    )


def summarize_reconciliation(versions: DataFrame) -> DataFrame:
    """Count the versions on each side per date and code, and report whether the sides match."""
    n_both, n_only_pages, n_only_table = (
        col(f"n_{side}") for side in (BOTH, ONLY_PAGES, ONLY_TABLE)
    )
    status = (
        when(n_both + n_only_pages == 0, ONLY_TABLE)
        .when(n_both + n_only_table == 0, ONLY_PAGES)
        .when(n_only_pages + n_only_table == 0, "same")
        .otherwise("different")
    )
    counts = (
        count_if(col("side") == side).alias(f"n_{side}")
        for side in (BOTH, ONLY_PAGES, ONLY_TABLE)
    )
    return (
        versions.groupBy("filing_date", "code")
        .agg(*counts)
        .withColumn("verdict", status)
    )
