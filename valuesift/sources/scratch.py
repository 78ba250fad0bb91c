"""Intermediate tables in the cluster's shared checkpoint folder."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    lit,
    map_entries,
    octet_length,
    struct,
    transform,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from valuesift.session import WRITE_SETTINGS, scoped_settings
from valuesift.sources.files import Location, TemporaryFolder

# Maximum in-memory size of a broadcast table, regardless of its compressed size on disk.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_block")


def _get_checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).resolve().as_uri()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder scoped to the Spark application and return its URI."""
    folder = TemporaryFolder(spark, _get_checkpoint_folder(spark))
    _scoped_folders.get([]).append(folder)
    return folder.uri


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """On exit, remove the scratch folders created inside the block so they do not accumulate."""
    created_folders = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def _write_and_read(
    df: DataFrame, compression: str = "snappy"
) -> tuple[DataFrame, str]:
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    with scoped_settings(spark, WRITE_SETTINGS):
        df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path), path


def materialize(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write a DataFrame to Parquet and read it back, to reuse it or truncate its lineage.

    The files survive executor loss, allow column pruning for each reader, and give the planner
    accurate size statistics.
    """
    return _write_and_read(df, compression)[0]


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in a row: an 8-byte slot plus any variable-length data."""
    slot = lit(8).cast("long")
    if isinstance(kind, StringType | BinaryType):
        return coalesce(slot + octet_length(value), slot)
    if isinstance(kind, StructType):
        return sum(
            (_estimate_size_bytes(value[field.name], field.dataType) for field in kind),
            slot,
        )
    if isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _estimate_size_bytes(map_entries(value), ArrayType(entry_type))
    if isinstance(kind, ArrayType):
        sizes = transform(
            value, lambda element: _estimate_size_bytes(element, kind.elementType)
        )
        return coalesce(
            aggregate(sizes, 3 * slot, lambda total, size: total + size), slot
        )
    return slot


class MaterializedRows(NamedTuple):
    """A materialized DataFrame and whether it is small enough to broadcast."""

    rows: DataFrame
    is_small: bool


def materialize_and_measure(df: DataFrame) -> MaterializedRows:
    """Materialize a DataFrame and check its size against the broadcast threshold.

    The in-memory size is estimated only if the size on disk is within the threshold.
    """
    materialized, path = _write_and_read(df)
    if Location(df.sparkSession, path).size() > MAX_BROADCAST_BYTES:
        return MaterializedRows(materialized, False)
    size = (
        materialized.coalesce(1)
        .agg(F.sum(_estimate_size_bytes(struct("*"), materialized.schema)))
        .first()[0]
    )
    return MaterializedRows(materialized, (size or 0) <= MAX_BROADCAST_BYTES)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and broadcast it if it is within the threshold.

    Otherwise use a sort-merge join, which shuffles both sides. If the other side may have skewed
    keys, use ``joins.lookup_join`` instead.
    """
    materialized, is_small = materialize_and_measure(df)
    return broadcast(materialized) if is_small else materialized.hint("merge")
