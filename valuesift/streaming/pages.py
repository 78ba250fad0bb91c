"""Streaming ingestion of raw paginated API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from valuesift.operators.joins import lookup_join
from valuesift.operators.pages import (
    MISSING_PAGE,
    REQUEST_KEYS,
    unmask_records,
    parse_pages,
    extract_page_records,
    compute_request_outcomes,
)
from valuesift.sources.scratch import materialize, materialize_and_measure
from valuesift.sources.store import Store, Table, Transaction
from valuesift.sources.tables import LANDED_PAGES, MarketData
from valuesift.streaming.runner import TriggerConfig, run_stream_to_table
from valuesift.warehouse.ingest import REQUEST_SCHEMA
from valuesift.warehouse.merging import collect_distinct_values

RECORDS = Table(
    "records",
    f"{REQUEST_SCHEMA}, page_no int, record_no int, code string, record string",
    partition="run_date",
)
PENDING_PAGES = Table(
    "waiting_pages",
    f"{REQUEST_SCHEMA}, page_no int, ending int, payload_key string, payload string",
    partition="run_date",
)
FINALIZED_REQUESTS = Table(
    "settled_requests",
    f"{REQUEST_SCHEMA}, outcome string, end_page int",
    partition="run_date",
)


def _finalize_requests(changes: Transaction, batch: DataFrame) -> None:
    """Finalize requests from pending and new pages. Only requests missing a page stay pending."""
    run_dates = collect_distinct_values(batch, "run_date")
    already_finalized = changes.read(FINALIZED_REQUESTS, run_dates)
    new_pages = parse_pages(
        lookup_join(batch, already_finalized, REQUEST_KEYS, "left_anti")
    ).drop("row_no")
    pending_pages = new_pages.unionByName(changes.read(PENDING_PAGES, run_dates))
    parsed_pages = materialize(
        pending_pages.withColumn("row_no", monotonically_increasing_id())
    )
    finalized = materialize_and_measure(
        compute_request_outcomes(parsed_pages).filter(col("outcome") != MISSING_PAGE)
    )
    changes.append(
        RECORDS, unmask_records(extract_page_records(parsed_pages, finalized))
    )
    changes.append(FINALIZED_REQUESTS, finalized.rows)
    changes.replace(
        PENDING_PAGES,
        lookup_join(parsed_pages, finalized, REQUEST_KEYS, "left_anti"),
        run_dates,
    )


def stream_page_ingest(
    spark: SparkSession,
    data_dir: str,
    pace: TriggerConfig = TriggerConfig(),
    output: str | None = None,
) -> DataFrame:
    """Parse a stream of responses, emitting a request's records once all its pages have arrived."""
    store = Store(spark, output)
    pages = MarketData(spark, data_dir).stream(LANDED_PAGES, pace.files_per_batch)
    return run_stream_to_table(store, RECORDS, pages, _finalize_requests, pace)
