"""Merge duplicate, late and corrected deliveries into tables holding the latest row per key.

For each key, the existing or incoming row with the highest ``seq`` is kept. The result is therefore
independent of batch boundaries, batch order and replays.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    lit,
    max_by,
    pmod,
    shiftright,
    when,
)

from valuesift.functions.dates import is_in_dates, month_start, utc_date
from valuesift.operators.filings import ACTUALS, parse_measures
from valuesift.operators.resends import deduplicate_hot_codes
from valuesift.operators.sessions import with_price
from valuesift.sources.store import Store, Table, Transaction
from valuesift.warehouse.merging import (
    append_new,
    deduplicate_by_key,
    merge,
    find_outdated_partitions,
)

FILINGS = Table(
    "filings",
    "disc_no bigint, seq bigint, code string, disc_date date, sales double, op double, "
    "eps double, bps double, first_received_at timestamp, bucket int",
    partition="bucket",
)
BARS = Table(
    "bars",
    "code string, bar_date date, seq bigint, price double, volume bigint, adj_factor double",
    partition="bar_date",
    compression="zstd",
)
REJECTED_FILINGS = Table(
    "quarantined_filings",
    "seq bigint, disc_no bigint, code string, disc_date date, sales string, op string, "
    "eps string, bps string, received_at timestamp, reason string, received_month date",
    partition="received_month",
)
REJECTED_BARS = Table(
    "quarantined_bars",
    "seq bigint, code string, bar_date date, c string, volume bigint, adj_factor double, "
    "received_at timestamp, reason string, received_month date",
    partition="received_month",
)

# A redelivery can change a filing's date, so filings are bucketed by disc_no. Each range of 2**16
# consecutive numbers shares a bucket, so a batch of recent filings skips most buckets.
_BUCKET_RUN_BITS = 16
_BUCKETS = 256


def _quarantine_invalid_rows(
    txn: Transaction,
    batch_df: DataFrame,
    required_columns: Sequence[str],
    quarantine_table: Table,
) -> DataFrame:
    """Return rows with no nulls in the required columns, and quarantine each invalid row once."""
    reason = concat_ws(
        ",", *[when(col(name).isNull(), f"no_{name}") for name in required_columns]
    )
    rejected_df = batch_df.filter(reason != "").withColumns(
        {"reason": reason, "received_month": month_start(utc_date(col("received_at")))}
    )
    append_new(
        txn,
        quarantine_table,
        rejected_df.select(quarantine_table.columns).distinct(),
        ["seq"],
    )
    return batch_df.dropna(subset=list(required_columns))


def _latest_value_aggregates(*columns: str) -> list[Column]:
    return [
        F.max("seq").alias("seq"),
        *[max_by(name, "seq").alias(name) for name in columns],
    ]


def merge_filings(store: Store, batch_df: DataFrame) -> None:
    """Upsert filings by ``disc_no``. The latest delivery replaces the entire row."""

    def get_latest_versions(versions: DataFrame) -> DataFrame:
        return versions.groupBy("bucket", "disc_no").agg(
            *_latest_value_aggregates("code", "disc_date", *ACTUALS),
            F.min("first_received_at").alias("first_received_at"),
        )

    bucket = pmod(shiftright("disc_no", _BUCKET_RUN_BITS), lit(_BUCKETS)).cast("int")
    with store.transaction() as txn:
        valid_df = _quarantine_invalid_rows(
            txn, batch_df, ["disc_no", "code", "disc_date"], REJECTED_FILINGS
        )
        incoming_df = parse_measures(valid_df).withColumns(
            {"first_received_at": col("received_at"), "bucket": bucket}
        )
        merge(txn, FILINGS, incoming_df, get_latest_versions)


def merge_bars(store: Store, batch_df: DataFrame) -> None:
    """Upsert bars by code and date. The latest delivery replaces the entire row.

    Date partitions with no new keys or newer versions in the batch are not rewritten.
    """
    with store.transaction() as txn:
        valid_df = _quarantine_invalid_rows(
            txn, batch_df, ["code", "bar_date"], REJECTED_BARS
        )
        outdated_dates = find_outdated_partitions(txn, BARS, valid_df, ["code"], "seq")
        if outdated_dates:
            priced_df = with_price(
                valid_df.filter(is_in_dates("bar_date", outdated_dates))
            )
            incoming_df = deduplicate_hot_codes(
                priced_df, "bar_date", ["price", "volume", "adj_factor"]
            )
            versions = txn.read(BARS, outdated_dates).unionByName(incoming_df)
            latest_df = deduplicate_by_key(BARS, versions, ["code"], desc("seq"))
            txn.replace(BARS, latest_df, outdated_dates, rebalance=False)
