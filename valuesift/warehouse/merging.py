"""Merge rows into stored tables, reading and rewriting only the affected partitions."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

from valuesift.operators.joins import join_null_safe
from valuesift.sources.store import Table, TableReader, Transaction

ROWS_PER_FILE = 250_000


def collect_distinct_values(df: DataFrame, column: str) -> list:
    """Collect the distinct values of a low-cardinality column, such as a date or bucket."""
    return [row[0] for row in df.select(column).distinct().collect()]


def _find_affected_partitions(
    reader: TableReader, table: Table, df: DataFrame
) -> list | None:
    """Return the partition values in ``df``, or None (all) if there is nothing to prune."""
    if table.partition and reader.has(table):
        return collect_distinct_values(df, table.partition)
    return None


def merge(
    txn: Transaction,
    table: Table,
    df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Union existing and incoming rows, apply ``combine`` (usually an aggregation) and write."""
    affected_partitions = _find_affected_partitions(txn, table, df)
    unioned_df = txn.read(table, affected_partitions).unionByName(
        df.select(table.columns)
    )
    txn.replace(table, combine(unioned_df), affected_partitions)


def deduplicate_by_key(
    table: Table, df: DataFrame, keys: Sequence[str], order: Column
) -> DataFrame:
    """Keep the first row by ``order`` per key and partition, ready to write without a rebalance.

    Partitions are split into file-sized slices by key hash, so a single shuffle both co-locates
    each key's rows and distributes a large partition across many tasks.
    """
    max_partition_rows = (
        df.groupBy(table.partition).count().agg(F.max("count")).first()[0]
    )
    n_slices = math.ceil((max_partition_rows or 1) / ROWS_PER_FILE)
    key_window = Window.partitionBy(table.partition, "_slice", *keys).orderBy(order)
    return (
        df.withColumn("_slice", pmod(xxhash64(*keys), lit(n_slices)))
        .repartition(table.partition, "_slice")
        .withColumn("_place", row_number().over(key_window))
        .filter(col("_place") == 1)
        .drop("_slice", "_place")
    )


def find_outdated_partitions(
    reader: TableReader,
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    version_column: str,
) -> list:
    """Return the partitions for which ``df`` has a new key or a higher version of an existing key.

    Only keys and versions are compared, and only in existing partitions. Keys and partition values
    must not be null.
    """
    affected_partitions = collect_distinct_values(df, table.partition)
    existing_df = reader.read(table, affected_partitions)
    existing_partitions = collect_distinct_values(existing_df, table.partition)
    if not existing_partitions:
        return affected_partitions
    incoming_df = df.filter(col(table.partition).isin(existing_partitions))
    join_conditions = [
        existing_df[key] == incoming_df[key] for key in (*keys, table.partition)
    ]
    join_conditions.append(existing_df[version_column] >= incoming_df[version_column])
    newer_df = incoming_df.join(existing_df.hint("merge"), join_conditions, "left_anti")
    return sorted(
        set(affected_partitions) - set(existing_partitions)
        | set(collect_distinct_values(newer_df, table.partition))
    )


def upsert(txn: Transaction, table: Table, df: DataFrame, keys: Sequence[str]) -> None:
    """Insert the rows of ``df``, replacing existing rows with the same keys."""
    affected_partitions = _find_affected_partitions(txn, table, df)
    unchanged_df = join_null_safe(
        txn.read(table, affected_partitions), df, keys, "left_anti"
    )
    txn.replace(
        table, unchanged_df.unionByName(df.select(table.columns)), affected_partitions
    )


def filter_new_rows(
    reader: TableReader, table: Table, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose keys are not in the table. The keys must determine the partition."""
    existing_df = reader.read(table, _find_affected_partitions(reader, table, df))
    return join_null_safe(df, existing_df, keys, "left_anti")


def append_new(
    txn: Transaction, table: Table, df: DataFrame, keys: Sequence[str]
) -> None:
    """Append rows whose keys are not in the table. ``df`` must be unique on ``keys``."""
    txn.append(table, filter_new_rows(txn, table, df, keys))
