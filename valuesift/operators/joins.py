"""Join helpers for nullable or skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import DateType, NumericType, StringType

from valuesift.functions.numbers import single_bit
from valuesift.sources.scratch import (
    MaterializedRows,
    materialize,
    materialize_and_measure,
)

ROWS_PER_SALT = 100_000
MAX_SALTS = 4096
MAX_HOT_KEYS = 10_000
# Maximum number of 64-bit words in the prefilter bitmap, regardless of key count.
FILTER_WORDS = 2**20


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe key equality."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def prefilter(df: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop most rows whose keys are not in ``wanted`` to reduce shuffle volume.

    Each key in ``wanted`` sets one bit in a fixed-size broadcast bitmap, like a Bloom filter. There
    are no false negatives, but false positives grow with the key count, so a join must follow.
    """
    word = pmod(xxhash64(*keys), lit(FILTER_WORDS))
    bit = pmod(F.hash(*keys), lit(64))
    bitmap = wanted.groupBy(word.alias("_word")).agg(
        bit_or(single_bit(bit)).alias("_bits")
    )
    is_set = (word == col("_word")) & (bit_get("_bits", bit) == 1)
    return df.join(broadcast(bitmap), is_set, "left_semi")


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` of the most skewed keys with their salt counts (``_salts``)."""
    n_salts = least(ceil(col("_rows") / ROWS_PER_SALT), lit(MAX_SALTS)).cast("int")
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > ROWS_PER_SALT)
        .orderBy(desc("_rows"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, n_salts.alias("_salts"))
    )


def _assign_salts(df: DataFrame, hot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``_salt`` column: a hash bucket for rows with a hot key, otherwise 0."""
    hashable_types = NumericType | StringType | DateType
    hash_cols = [
        field.name for field in df.schema if isinstance(field.dataType, hashable_types)
    ]
    # Include the input partition ID in the hash so exact duplicates are also spread across salts.
    salt = pmod(F.hash(*hash_cols, spark_partition_id()), coalesce("_salts", lit(1)))
    with_salt_counts = join_null_safe(df, broadcast(hot), keys, "left")
    return with_salt_counts.withColumn("_salt", salt).drop("_salts")


def _replicate_per_salt(
    df: DataFrame, hot: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replicate each row once per ``_salt`` value of its key."""
    salts = sequence(lit(0), coalesce("_salts", lit(1)) - 1)
    with_salt_counts = join_null_safe(df, broadcast(hot), keys, "left")
    return with_salt_counts.withColumn("_salt", explode(salts))


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    max_right_rows: int | None = None,
) -> DataFrame:
    """Left join with salting to handle key skew on the right side.

    Adaptive query execution cannot split the right side of a left join, so each hot key's right
    rows are distributed across salts and its left rows are replicated per salt. Other rows incur no
    replication or extra shuffle. Only the hot key list is broadcast, and keys not on it are still
    joined in full. Falls back to a plain join if ``max_right_rows``, an upper bound on the right
    side's row count, is too small for any key to be hot.
    """
    if max_right_rows is not None and max_right_rows <= ROWS_PER_SALT:
        return left.join(right, keys, "left")
    hot = _find_hot_keys(right.dropna(subset=keys), keys)
    salted_right = _assign_salts(right, hot, keys).withColumn("_found", lit(True))
    # Hot keys always have a match, so unmatched replicas come from empty salts and are dropped.
    is_valid = col("_found") | col("_salts").isNull()
    joined = (
        _replicate_per_salt(left, hot, keys)
        .join(salted_right, [*keys, "_salt"], "left")
        .filter(is_valid)
    )
    return joined.drop("_salt", "_salts", "_found")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | MaterializedRows,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join to a lookup with few rows per key.

    The lookup is materialized to measure its size. If small, it is broadcast to avoid a shuffle.
    Otherwise both sides are shuffled and hot keys are salted.
    """
    lookup_df, is_small = (
        lookup
        if isinstance(lookup, MaterializedRows)
        else materialize_and_measure(lookup)
    )
    if is_small:
        return join_null_safe(df, broadcast(lookup_df), keys, how)
    hot = materialize(_find_hot_keys(df, keys))
    replicated = _replicate_per_salt(lookup_df, hot, keys).drop("_salts").hint("merge")
    return join_null_safe(
        _assign_salts(df, hot, keys), replicated, [*keys, "_salt"], how
    ).drop("_salt")
