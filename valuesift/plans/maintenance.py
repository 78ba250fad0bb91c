"""Jobs that incrementally update stored tables, handling late, corrected and duplicate rows."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from valuesift.config import Periods, Thresholds
from valuesift.errors import SchemaError
from valuesift.operators.calendar import RunCalendar
from valuesift.sources.files import Location
from valuesift.sources.store import Store
from valuesift.sources.tables import MarketData, union_batches
from valuesift.warehouse import deliveries, imports, match_history

# A half-open [start, end) range of received_at timestamps; None leaves that side unbounded.
Batch = tuple[datetime | None, datetime | None]


def _utc(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=timezone.utc)


# By default the whole table is loaded in batches, one of which is then replayed.
FILING_BATCHES = (
    (None, _utc(2024, 1, 1)),
    (_utc(2024, 1, 1), _utc(2024, 8, 14)),
    (_utc(2024, 8, 14), None),
    (_utc(2024, 1, 1), _utc(2024, 8, 14)),
)
BAR_BATCHES = (
    (None, _utc(2024, 8, 15)),
    (_utc(2024, 8, 15), None),
    (None, _utc(2024, 8, 15)),
)
HISTORY_BUILT_AT = _utc(2024, 8, 14, 1)


def _filter_by_received_at(
    df: DataFrame, since: datetime | None, before: datetime | None
) -> DataFrame:
    if since:
        df = df.filter(col("received_at") >= since)
    return df.filter(col("received_at") < before) if before else df


def upsert_disclosures(
    spark: SparkSession,
    data_dir: str,
    batches: Sequence[Batch] = FILING_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Upsert filings into the store in batches, keeping the latest version of each filing."""
    disclosures = MarketData(spark, data_dir).disclosures
    store = Store(spark, output)
    for batch in batches:
        deliveries.merge_filings(store, _filter_by_received_at(disclosures, *batch))
    return store.read(deliveries.FILINGS).drop("bucket")


def upsert_daily_bars(
    spark: SparkSession,
    data_dir: str,
    batches: Sequence[Batch] = BAR_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Upsert bars into the store in batches, keeping one bar per company and day."""
    bars = MarketData(spark, data_dir).bars
    store = Store(spark, output)
    for batch in batches:
        deliveries.merge_bars(store, _filter_by_received_at(bars, *batch))
    return store.read(deliveries.BARS)


def refresh_screen_history(
    spark: SparkSession,
    data_dir: str,
    built_at: datetime = HISTORY_BUILT_AT,
    thresholds: Thresholds = Thresholds(),
    periods: Periods = Periods(),
    output: str | None = None,
) -> DataFrame:
    """Refresh the stored match history with newly received rows and return the changes.

    An empty store is first initialized from the rows received up to ``built_at``. After that, the
    store tracks its own high-water mark and the settings used to build the history.
    """
    market = MarketData(spark, data_dir)
    store = Store(spark, output)
    calendar = RunCalendar(market.schedule, periods)
    if not store.has(match_history.COVERED_RUNS):
        in_initial_load = col("received_at") <= built_at
        initial_inputs = market.disclosures.filter(in_initial_load), market.bars.filter(
            in_initial_load
        )
        match_history.refresh_history(store, *initial_inputs, calendar, thresholds)
    return match_history.refresh_history(
        store, market.disclosures, market.bars, calendar, thresholds
    )


def import_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import each subfolder's filings and listing, rejecting invalid or incomplete deliveries."""
    store = Store(spark, output)
    input_dir = Location(spark, str(data_dir))
    delivery_names = [
        name for name in input_dir.children() if not input_dir.child(name).is_file()
    ]
    if not delivery_names:
        raise SchemaError(f"{data_dir} has no folder with a delivery")
    return union_batches(
        imports.import_delivery(
            store, name, MarketData(spark, input_dir.child(name).uri)
        )
        for name in delivery_names
    )
