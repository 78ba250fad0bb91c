"""Jobs that process raw feed responses, from validation through to each run's digest."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from valuesift.config import DigestLabels, Periods, Thresholds
from valuesift.operators import page_reports, pages, reconciliation
from valuesift.operators.landed_runs import screen_landed_runs
from valuesift.sources.scratch import materialize
from valuesift.sources.store import Store, Table
from valuesift.sources.tables import MarketData
from valuesift.warehouse import ingest, outbox

ONE_SIDED_VERSIONS = Table(
    "one_sided_versions",
    "filing_date date, code string, side string, sales double, op double, eps double, bps double",
)


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each paginated request completed and, if not, where and why it failed."""
    return pages.compute_request_outcomes(
        pages.parse_pages(MarketData(spark, data_dir).pages)
    )


def _load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed_pages = materialize(pages.parse_pages(MarketData(spark, data_dir).pages))
    return pages.extract_page_records(
        parsed_pages, pages.compute_request_outcomes(parsed_pages)
    )


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the JSON records from all complete requests, regardless of payload key."""
    records = pages.unmask_records(_load_records(spark, data_dir))
    return records.select(
        *pages.PAGE_KEYS, "record_no", "payload_key", "code", "record"
    )


def page_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the record fields and their JSON types per endpoint and run date."""
    return page_reports.compute_field_drift(_load_records(spark, data_dir))


def refetch_plan(
    spark: SparkSession,
    data_dir: str,
    run_date: date = date(2024, 8, 21),
    periods: Periods = Periods(),
) -> DataFrame:
    """List the filing dates that each feed still has to fetch for an upcoming run."""
    return page_reports.refetch_plan(
        MarketData(spark, data_dir).pages, run_date, periods
    )


def ingest_disclosure_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load filing responses into a typed table, keeping the latest complete fetch per date."""
    store = Store(spark, output)
    ingest.load_filing_pages(store, MarketData(spark, data_dir).pages)
    return store.read(ingest.FILINGS)


def ingest_bar_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load fetched closing prices into a typed table, keeping the latest complete fetch per date."""
    store = Store(spark, output)
    ingest.load_bar_pages(store, MarketData(spark, data_dir).pages)
    return store.read(ingest.BARS)


def ingest_listing_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each run's company listing, detecting which field holds the company name."""
    store = Store(spark, output)
    ingest.load_listing_pages(store, MarketData(spark, data_dir).pages)
    return store.read(ingest.LISTS)


def listing_name_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge successive listing snapshots into a name history with validity dates (SCD Type 2)."""
    store = Store(spark, output)
    ingest.load_name_history(store, MarketData(spark, data_dir).pages)
    return store.read(ingest.NAME_HISTORY)


def screen_from_pages(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = Thresholds(),
    periods: Periods = Periods(),
    output: str | None = None,
) -> DataFrame:
    """Screen every landed run from its own raw responses; store matches and failed requests."""
    store = Store(spark, output)
    runs = screen_landed_runs(MarketData(spark, data_dir).pages, thresholds, periods)
    outbox.store_matches(store, runs)
    return store.read(outbox.MATCHES)


def digest_from_pages(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = Thresholds(),
    periods: Periods = Periods(),
    labels: DigestLabels = DigestLabels(),
    output: str | None = None,
) -> DataFrame:
    """Write one digest per landed run to the outbox, or record why the run failed."""
    store = Store(spark, output)
    runs = screen_landed_runs(MarketData(spark, data_dir).pages, thresholds, periods)
    outbox.post_messages(store, runs, labels)
    return outbox.read_run_log(store)


def reconcile_landed_filings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarize how fetched filings differ from the filings table and store unmatched versions."""
    market = MarketData(spark, data_dir)
    versions = materialize(
        reconciliation.compare_filing_versions(market.pages, market.disclosures)
    )
    with Store(spark, output).transaction() as txn:
        txn.replace(
            ONE_SIDED_VERSIONS, versions.filter(col("side") != reconciliation.BOTH)
        )
    return reconciliation.summarize_reconciliation(versions)
