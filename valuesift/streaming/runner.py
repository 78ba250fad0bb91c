"""Write streams to a store with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from valuesift.errors import ChangedSettingsError
from valuesift.sources.store import Store, Table, TableReader, Transaction
from valuesift.warehouse.merging import collect_distinct_values

# Number of hash buckets for per-company tables. A batch rewrites only the buckets it affects.
CODE_BUCKETS = 16


@dataclass(frozen=True)
class TriggerConfig:
    """Stream trigger settings. With an interval such as "1 minute", a stream runs until stopped."""

    files_per_batch: int | None = None
    interval: str | None = None


def code_bucket() -> Column:
    """Return the hash bucket for the ``code`` column."""
    return pmod(F.hash("code"), lit(CODE_BUCKETS))


def require_same_settings(store: Store, target: Table, settings: tuple) -> None:
    """Raise ``ChangedSettingsError`` if the target table was written with different settings."""
    stored_settings = store.notes.get(target.name, {}).get("settings", repr(settings))
    if stored_settings != repr(settings):
        raise ChangedSettingsError(
            f"{store.root} holds {target.name} for {stored_settings}; other settings need another output"
        )


def run_stream_to_table(
    store: Store,
    target: Table,
    stream: DataFrame,
    process_batch: Callable[[Transaction, DataFrame], None],
    trigger_config: TriggerConfig = TriggerConfig(),
    output_mode: str = "append",
    settings: tuple = (),
) -> DataFrame:
    """Process each micro-batch in a transaction and return ``target`` when the stream terminates.

    Each commit records its batch ID. If the job stops between that commit and Spark's checkpoint,
    the replayed batch is recomputed to update the state store, but is not written again. The
    checkpoint is kept in the store under the target table's name. Resuming with different
    ``settings`` raises ``ChangedSettingsError``.
    """
    require_same_settings(store, target, settings)
    checkpoint = f"{store.root}/_checkpoints/{target.name}"

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        last_batch_id = store.notes.get(target.name, {}).get("batch", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{checkpoint} is older than its store, so batches would repeat"
            )
        if batch_id == last_batch_id:
            batch.write.format("noop").mode("append").save()
            return
        with store.transaction() as txn:
            txn.notes[target.name] = {"batch": batch_id, "settings": repr(settings)}
            process_batch(txn, batch)

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch_once)
        .trigger(**trigger)
    )
    query = writer.option("checkpointLocation", checkpoint).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return store.read(target)


def read_matching_days(
    reader: TableReader, table: Table, df: DataFrame, date_column: str
) -> DataFrame:
    """Read the rows of a month-partitioned table whose date appears in ``df`` or is null.

    Partitions are pruned by month. The date filter is pushed down to the Parquet reader, which can
    skip files because each holds only the few dates that arrived together.
    """
    if not reader.has(table):
        return reader.read(table)
    dates = collect_distinct_values(df, date_column)
    month_rows = reader.read(table, {value and value.replace(day=1) for value in dates})
    return month_rows.filter(
        col(date_column).isNull()
        | col(date_column).isin([value for value in dates if value])
    )
