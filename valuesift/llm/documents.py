"""Shared helpers for reading, keying, filtering and deduplicating document tables.

A document is a row with a ``doc_id`` and a ``text``. Ids should be unique and non-null, but this is
not required: rows are the same document only if both their id and their text are equal.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnull,
    length,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from valuesift.operators.joins import lookup_join
from valuesift.sources.scratch import materialize


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def document_key(ids_are_unique: bool = False) -> Column:
    """Build a compact join and sort key that orders documents by id, with null ids last.

    Unless ids are known to be unique, a text hash distinguishes documents that share an id.
    """
    text_hash = lit(0).cast("long") if ids_are_unique else xxhash64("text")
    return struct(
        isnull("doc_id").alias("lacks_id"), "doc_id", text_hash.alias("text_hash")
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns the row to ``fold``. False for null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(False))


def _join_on_keys(docs: DataFrame, key: Column, keys: DataFrame, how: str) -> DataFrame:
    # Pack the input columns into a struct to avoid name collisions with the join columns.
    packed = docs.select(key.alias("key"), struct("*").alias("row"))
    return lookup_join(packed, keys.select("key"), ["key"], how).select("row.*")


def exclude_documents(
    docs: DataFrame, key: Column, excluded_keys: DataFrame
) -> DataFrame:
    """Anti-join ``docs`` against the ``key`` column of ``excluded_keys``, preserving all columns."""
    return _join_on_keys(docs, key, excluded_keys.select("key").distinct(), "left_anti")


def deduplicate_documents(docs: DataFrame) -> tuple[DataFrame, Column]:
    """Return the deduplicated documents and the cheapest ``document_key`` that is unique for them.

    A row hash breaks ties between duplicates that differ only in other columns. Duplicate detection
    reads only the ids, and only rows with a duplicate id are aggregated.
    """
    id_counts = docs.groupBy(col("doc_id").alias("key")).count()
    duplicate_ids = materialize(id_counts.filter(col("count") > 1))
    if duplicate_ids.isEmpty():
        return docs, document_key(ids_are_unique=True)
    deduplicated = (
        _join_on_keys(docs, col("doc_id"), duplicate_ids, "left_semi")
        .select(document_key().alias("key"), struct("*").alias("row"))
        .groupBy("key")
        .agg(min_by("row", xxhash64(to_json("row"))).alias("row"))
    )
    unique_docs = _join_on_keys(docs, col("doc_id"), duplicate_ids, "left_anti")
    return unique_docs.union(deduplicated.select("row.*")), document_key()


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if it is present."""
    updated = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated
    return updated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
