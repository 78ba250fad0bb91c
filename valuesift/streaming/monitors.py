"""Streaming jobs that monitor feed arrivals and API request rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit

from valuesift.config import Periods
from valuesift.functions.dates import minute_start, utc_date
from valuesift.operators.pages import PAGE_KEYS, call_failed
from valuesift.sources.scratch import materialize
from valuesift.sources.store import Store, Table, Transaction
from valuesift.sources.tables import (
    DAILY_BARS,
    DISCLOSURES,
    LANDED_PAGES,
    InputTable,
    MarketData,
)
from valuesift.streaming.runner import TriggerConfig, run_stream_to_table
from valuesift.warehouse.ingest import REQUEST_SCHEMA
from valuesift.warehouse.merging import append_new, merge, upsert

# The source API's rate limit and the HTTP status it returns when throttling.
CALLS_PER_MINUTE = 5
TOO_MANY_REQUESTS = 429

ARRIVALS = Table(
    "arrival_counts",
    "source string, arrival_date date, n_rows bigint, n_late bigint, n_undated bigint, "
    "max_delay_days int",
)
CALLS = Table(
    "calls",
    f"{REQUEST_SCHEMA}, page_no int, status int, fetched_at timestamp",
    partition="run_date",
)
CALL_RATES = Table(
    "call_rates",
    "feed_id bigint, minute_start timestamp, n_calls bigint, n_failed bigint, "
    "n_throttled bigint, day date",
    partition="day",
)


def stream_arrival_counts(
    spark: SparkSession,
    data_dir: str,
    delay_days: int = Periods.delay_days,
    pace: TriggerConfig = TriggerConfig(),
    output: str | None = None,
) -> DataFrame:
    """Count filings and bars per UTC arrival date, and those delayed beyond ``delay_days``."""
    market = MarketData(spark, data_dir)

    def stream_delays(table: InputTable, date_column: str) -> DataFrame:
        arrival_date = utc_date(col("received_at"))
        return market.stream(table, pace.files_per_batch).select(
            lit(table.name).alias("source"),
            arrival_date.alias("arrival_date"),
            datediff(arrival_date, date_column).alias("delay"),
        )

    def upsert_batch(changes: Transaction, updates: DataFrame) -> None:
        upsert(changes, ARRIVALS, materialize(updates), ["source", "arrival_date"])

    counts = (
        stream_delays(DISCLOSURES, "disc_date")
        .unionByName(stream_delays(DAILY_BARS, "bar_date"))
        .groupBy("source", "arrival_date")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("delay") > delay_days).alias("n_late"),
            count_if(col("delay").isNull()).alias("n_undated"),
            F.max("delay").alias("max_delay_days"),
        )
    )
    store = Store(spark, output)
    return run_stream_to_table(
        store, ARRIVALS, counts, upsert_batch, pace, output_mode="update"
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("feed_id", "minute_start", "day").agg(
        *[F.sum(name).alias(name) for name in ("n_calls", "n_failed", "n_throttled")]
    )


def _count_calls(changes: Transaction, batch: DataFrame) -> None:
    """Append previously unseen calls and add only those to the per-minute counts."""
    append_new(changes, CALLS, batch.distinct(), PAGE_KEYS)
    increments = changes.read_written(CALLS).select(
        "feed_id",
        minute_start(col("fetched_at")).alias("minute_start"),
        lit(1).alias("n_calls"),
        call_failed().cast("long").alias("n_failed"),
        col("status").eqNullSafe(TOO_MANY_REQUESTS).cast("long").alias("n_throttled"),
        utc_date(col("fetched_at")).alias("day"),
    )
    merge(changes, CALL_RATES, increments, _sum_counts)


def stream_request_rate(
    spark: SparkSession,
    data_dir: str,
    calls_per_minute: int = CALLS_PER_MINUTE,
    pace: TriggerConfig = TriggerConfig(),
    output: str | None = None,
) -> DataFrame:
    """Count total, failed and throttled calls per feed and minute, flagging rate limit breaches."""
    store = Store(spark, output)
    pages = MarketData(spark, data_dir).stream(LANDED_PAGES, pace.files_per_batch)
    rates = run_stream_to_table(
        store, CALL_RATES, pages.select(CALLS.columns), _count_calls, pace
    ).drop("day")
    return rates.withColumn("over_limit", col("n_calls") > calls_per_minute)
