"""Streaming jobs for filings: deduplication, latest values per company, and valuation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit

from valuesift.functions.dates import is_weekday, month_start
from valuesift.functions.metrics import price_ratios
from valuesift.operators.filings import ACTUALS, last_non_null, parse_measures
from valuesift.operators.joins import join_null_safe, lookup_join, prefilter
from valuesift.operators.sessions import with_price
from valuesift.sources.scratch import materialize, materialize_and_measure
from valuesift.sources.store import Store, Table, Transaction
from valuesift.sources.tables import DAILY_BARS, DISCLOSURES, MarketData, union_batches
from valuesift.streaming.runner import (
    TriggerConfig,
    code_bucket,
    run_stream_to_table,
    read_matching_days,
)
from valuesift.warehouse.merging import deduplicate_by_key, upsert

NEW_FILINGS = Table(
    "new_filings",
    "disc_no bigint, code string, disc_date date, sales string, op string, eps string, "
    "bps string, month date",
    partition="month",
)
LATEST_VALUES = Table(
    "latest_values",
    "code string, last_date date, sales double, op double, eps double, bps double, bucket int",
    partition="bucket",
)
# Filings and bars that may still join with late-arriving rows. Only bars have a price.
VALUATION_JOIN_STATE = Table(
    "valuation_partners",
    "seq bigint, code string, day date, eps double, bps double, price double, month date",
    partition="month",
    compression="zstd",
)
VALUATIONS = Table(
    "filing_valuations",
    "filing_seq bigint, bar_seq bigint, code string, disc_date date, price double, per double, "
    "pbr double, month date",
    partition="month",
)


def stream_new_filings(
    spark: SparkSession,
    data_dir: str,
    pace: TriggerConfig = TriggerConfig(),
    output: str | None = None,
) -> DataFrame:
    """Deduplicate filings, dropping identical redeliveries no matter how late they arrive."""
    dedup_keys = ["disc_no", "code", "disc_date", *ACTUALS]

    def append_new_filings(changes: Transaction, batch: DataFrame) -> None:
        existing = read_matching_days(changes, NEW_FILINGS, batch, "disc_date")
        new_rows = join_null_safe(batch.distinct(), existing, dedup_keys, "left_anti")
        changes.append(
            NEW_FILINGS, new_rows.withColumn("month", month_start(col("disc_date")))
        )

    filings = MarketData(spark, data_dir).stream(DISCLOSURES, pace.files_per_batch)
    store = Store(spark, output)
    return run_stream_to_table(
        store, NEW_FILINGS, filings.select(dedup_keys), append_new_filings, pace
    ).drop("month")


def stream_latest_values(
    spark: SparkSession,
    data_dir: str,
    pace: TriggerConfig = TriggerConfig(),
    output: str | None = None,
) -> DataFrame:
    """Maintain the latest non-null measures per company, handling late and out-of-order filings."""

    def upsert_batch(changes: Transaction, updates: DataFrame) -> None:
        upsert(changes, LATEST_VALUES, materialize(updates), ["code"])

    filings = MarketData(spark, data_dir).stream(DISCLOSURES, pace.files_per_batch)
    latest = (
        parse_measures(
            filings.filter(col("code").isNotNull() & is_weekday(col("disc_date")))
        )
        .groupBy("code")
        .agg(
            F.max("disc_date").alias("last_date"),
            *[last_non_null(measure).alias(measure) for measure in ACTUALS],
        )
        .withColumn("bucket", code_bucket())
    )
    store = Store(spark, output)
    return run_stream_to_table(
        store, LATEST_VALUES, latest, upsert_batch, pace, "update"
    ).drop("bucket")


def _join_filings_to_bars(filing_side: DataFrame, bar_side: DataFrame) -> DataFrame:
    """Join filings in ``filing_side`` to bars in ``bar_side``. Few bars are expected to match."""
    join_keys = ["code", "day"]
    filings = filing_side.filter(col("price").isNull()).select(
        *join_keys, col("seq").alias("filing_seq"), "eps", "bps", "month"
    )
    bars = bar_side.filter(col("price").isNotNull()).select(
        *join_keys, col("seq").alias("bar_seq"), "price"
    )
    # Safe to broadcast: there is only one row per trading day.
    trading_days = broadcast(bars.select("day").distinct())
    candidate_filings = materialize_and_measure(
        filings.join(trading_days, "day", "left_semi")
    )
    if not candidate_filings.is_small:
        bars = prefilter(bars, candidate_filings.rows, join_keys)
    return lookup_join(bars, candidate_filings, join_keys)


def _append_valuations(changes: Transaction, batch: DataFrame) -> None:
    """Append a valuation for each filing-bar pair in the first batch where both have arrived."""
    existing = read_matching_days(changes, VALUATION_JOIN_STATE, batch, "day")
    incoming = batch.withColumn("month", month_start(col("day"))).select(
        VALUATION_JOIN_STATE.columns
    )
    combined = union_batches([incoming, existing.withColumn("is_stored", lit(True))])
    deduplicated = deduplicate_by_key(
        VALUATION_JOIN_STATE, combined, batch.columns, desc("is_stored")
    )
    changes.append(
        VALUATION_JOIN_STATE,
        deduplicated.filter(col("is_stored").isNull()),
        rebalance=False,
    )
    new_rows = changes.read_written(VALUATION_JOIN_STATE)
    joined = _join_filings_to_bars(
        new_rows, existing.unionByName(new_rows)
    ).unionByName(_join_filings_to_bars(existing, new_rows))
    changes.append(
        VALUATIONS, joined.withColumns({"disc_date": col("day"), **price_ratios()})
    )


def stream_filing_valuation(
    spark: SparkSession,
    data_dir: str,
    pace: TriggerConfig = TriggerConfig(),
    output: str | None = None,
) -> DataFrame:
    """Compute each filing's valuation ratios at that day's close, regardless of arrival order."""
    market = MarketData(spark, data_dir)
    filings = (
        parse_measures(market.stream(DISCLOSURES, pace.files_per_batch), ["eps", "bps"])
        .select("seq", "code", col("disc_date").alias("day"), "eps", "bps")
        .dropna(how="all", subset=["eps", "bps"])
    )
    bars = (
        with_price(market.stream(DAILY_BARS, pace.files_per_batch))
        .select("seq", "code", col("bar_date").alias("day"), "price")
        .dropna(subset="price")
    )
    events = union_batches([filings, bars]).dropna(subset=["code", "day"])
    store = Store(spark, output)
    return run_stream_to_table(
        store, VALUATIONS, events, _append_valuations, pace
    ).drop("month")
