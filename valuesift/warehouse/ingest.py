"""Load raw responses into typed tables, quarantining invalid data with a rejection reason."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from valuesift.functions import json
from valuesift.operators.name_history import merge_snapshots, get_snapshot_names
from valuesift.operators.pages import (
    BARS_ENDPOINT,
    COMPLETE,
    FILINGS_ENDPOINT,
    LISTING_ENDPOINT,
    PAGE_KEYS,
    REQUEST_KEYS,
    RUN_KEYS,
    get_latest_fetches,
    parse_pages,
    extract_page_records,
    compute_request_outcomes,
)
from valuesift.operators.records import (
    is_valid_request,
    bar_rows,
    filing_rows,
    build_listing_rows,
    parse_records,
)
from valuesift.sources.scratch import materialize, materialize_and_measure
from valuesift.sources.store import Store, Table, Transaction
from valuesift.warehouse.merging import append_new, collect_distinct_values

REQUEST_SCHEMA = "feed_id bigint, run_date date, endpoint string, request_date date"

FILINGS = Table(
    "fetched_filings",
    "feed_id bigint, request_date date, page_no int, record_no int, run_date date, code string, "
    "disc_date date, sales double, op double, eps double, bps double",
    partition="request_date",
)
BARS = Table(
    "fetched_bars",
    "feed_id bigint, bar_date date, page_no int, record_no int, run_date date, code string, "
    "price double",
    partition="bar_date",
)
LISTS = Table(
    "fetched_lists",
    "feed_id bigint, run_date date, page_no int, record_no int, code string, name_field string, "
    "company_name string",
    partition="run_date",
)
# Tracks loaded requests. An empty fetch produces no data rows but still supersedes older fetches.
FETCHES = Table("fetches", REQUEST_SCHEMA)
QUARANTINE = Table(
    "quarantined_pages",
    f"{REQUEST_SCHEMA}, page_no int, record_no int, reason string, is_fatal boolean, "
    "record string",
    partition="run_date",
)
NAME_HISTORY = Table(
    "name_history",
    "feed_id bigint, code string, valid_from date, valid_to date, company_name string",
    partition="valid_to",
)
NAME_SNAPSHOTS = Table("name_snapshots", "feed_id bigint, run_date date")


def _materialize_parsed_rows(parsed_df: DataFrame, table: Table) -> DataFrame:
    """Materialize parsed rows, keeping the raw record only for rows that will be quarantined."""
    columns = dict.fromkeys([*PAGE_KEYS, *table.columns])
    raw_record = when(col("code").isNull(), json.unmask_numbers(col("record"))).alias(
        "record"
    )
    return materialize(parsed_df.select(*columns, raw_record))


def _select_valid_rows(parsed_df: DataFrame, table: Table) -> DataFrame:
    return parsed_df.filter(col("code").isNotNull()).select(table.columns)


def _quarantine(txn: Transaction, outcomes: DataFrame, parsed_df: DataFrame) -> None:
    """Quarantine failed requests and null-code records. Only listing failures abort a run."""
    failed_requests = outcomes.filter(col("outcome") != COMPLETE).select(
        *REQUEST_KEYS,
        col("end_page").alias("page_no"),
        col("outcome").alias("reason"),
        (col("endpoint") == LISTING_ENDPOINT).alias("is_fatal"),
    )
    missing_code_df = parsed_df.filter(col("code").isNull()).withColumns(
        {"reason": lit("no_code"), "is_fatal": lit(False)}
    )
    rejected_df = failed_requests.unionByName(
        missing_code_df.select(QUARANTINE.columns), allowMissingColumns=True
    )
    append_new(txn, QUARANTINE, rejected_df, [*PAGE_KEYS, "record_no", "reason"])


def _find_newer_fetches(outcomes: DataFrame, loaded_fetches: DataFrame) -> DataFrame:
    """Return the latest complete fetch per feed, endpoint and date, if newer than any loaded."""
    join_keys = ["feed_id", "endpoint", "request_date"]
    loaded_runs = loaded_fetches.groupBy(*join_keys).agg(
        F.max("run_date").alias("loaded_run")
    )
    return (
        get_latest_fetches(outcomes)
        .join(loaded_runs, join_keys, "left")
        .filter(col("loaded_run").isNull() | (col("loaded_run") < col("run_date")))
        .drop("loaded_run")
    )


def _load_dated_pages(
    store: Store,
    pages: DataFrame,
    table: Table,
    parse_rows: Callable[[DataFrame], DataFrame],
) -> None:
    parsed_pages = materialize(parse_pages(pages))
    outcomes = materialize(compute_request_outcomes(parsed_pages))
    with store.transaction() as txn:
        new_fetches = materialize_and_measure(
            _find_newer_fetches(outcomes, txn.read(FETCHES))
        )
        parsed_df = _materialize_parsed_rows(
            parse_rows(extract_page_records(parsed_pages, new_fetches)), table
        )
        request_dates = collect_distinct_values(new_fetches.rows, "request_date")
        replaced_keys = new_fetches.rows.select(
            "feed_id", col("request_date").alias(table.partition)
        )
        unchanged_df = txn.read(table, request_dates).join(
            replaced_keys, replaced_keys.columns, "left_anti"
        )
        txn.replace(
            table,
            unchanged_df.unionByName(_select_valid_rows(parsed_df, table)),
            request_dates,
        )
        txn.append(FETCHES, new_fetches.rows)
        _quarantine(txn, outcomes, parsed_df)


def load_filing_pages(store: Store, pages: DataFrame) -> None:
    """Load filings. The latest complete fetch per feed and date fully replaces older ones."""
    _load_dated_pages(
        store, pages.filter(is_valid_request(FILINGS_ENDPOINT)), FILINGS, filing_rows
    )


def load_bar_pages(store: Store, pages: DataFrame) -> None:
    """Load bars. The latest complete fetch per feed and date fully replaces older ones."""
    _load_dated_pages(
        store, pages.filter(is_valid_request(BARS_ENDPOINT)), BARS, bar_rows
    )


def _unpack_lists(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    parsed_pages = materialize(
        parse_pages(pages.filter(is_valid_request(LISTING_ENDPOINT)))
    )
    outcomes = materialize_and_measure(compute_request_outcomes(parsed_pages))
    return outcomes.rows, build_listing_rows(
        materialize(parse_records(extract_page_records(parsed_pages, outcomes)))
    )


def load_listing_pages(store: Store, pages: DataFrame) -> None:
    """Load the company listing for each run that does not have one yet."""
    outcomes, parsed_df = _unpack_lists(pages)
    parsed_df = _materialize_parsed_rows(parsed_df, LISTS)
    with store.transaction() as txn:
        append_new(
            txn,
            LISTS,
            _select_valid_rows(parsed_df, LISTS),
            [*RUN_KEYS, "page_no", "record_no"],
        )
        _quarantine(txn, outcomes, parsed_df)


def load_name_history(store: Store, pages: DataFrame) -> None:
    """Merge each company listing snapshot in ``pages`` into the name history exactly once.

    History rows that expired before the earliest new snapshot are neither read nor rewritten.
    """
    listings = _select_valid_rows(_unpack_lists(pages)[1], LISTS)
    with store.transaction() as txn:
        merged_snapshots = txn.read(NAME_SNAPSHOTS)
        names = materialize(
            get_snapshot_names(listings.join(merged_snapshots, RUN_KEYS, "left_anti"))
        )
        new_dates = collect_distinct_values(names, "run_date")
        if not new_dates:
            return
        later_dates = [
            day
            for day in collect_distinct_values(merged_snapshots, "run_date")
            if day > min(new_dates)
        ]
        affected_partitions = [None, *new_dates, *later_dates]
        history = merge_snapshots(
            txn.read(NAME_HISTORY, affected_partitions), merged_snapshots, names
        )
        txn.replace(NAME_HISTORY, history, affected_partitions)
        txn.append(NAME_SNAPSHOTS, names.select(*RUN_KEYS).distinct())
