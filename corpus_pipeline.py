"""Five-stage pipeline that builds a training mix from a table of raw documents.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Its
result is written as Parquet to the shared checkpoint directory and read back, so losing an
executor recomputes at most part of one stage.

Stages can also run standalone. Each processes full texts of any length, passes extra columns
through regardless of their names, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from valuesift.llm import decontamination, language, mixing, pii, simhash
from valuesift.llm.documents import read_table
from valuesift.llm.jobs import pseudonym_secret, standard_mix
from valuesift.sources.scratch import materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or where no trained language covers half the text.

    Null and empty texts are dropped. Rows with a null ``lang`` are classified like any other, but
    if ``lang`` is null everywhere, there is no training data and all rows are dropped. Duplicate
    rows are kept or dropped together.
    """
    return language.keep_languages(docs, language.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of exact and near duplicates.

    Null and blank texts form one group. Null IDs sort last, ties on ID are broken by text hash,
    and at most one copy of a duplicate row is kept.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item.

    Null and empty texts are kept. Filtering depends only on the text, so duplicate rows are kept
    or dropped together, and a clean row is kept even if it shares its ID (including null) with a
    contaminated row.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pseudonymize_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace addresses, account numbers, phone numbers and dates with format-preserving pseudonyms.

    All rows are kept, including duplicates. Null and empty texts are unchanged, and ``n_chars`` is
    updated to the length of the new text.
    """
    return pii.pseudonymize(docs, pseudonym_secret(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights.

    Null and empty texts count as zero words, a null source is treated as a separate source, and
    duplicate rows are sampled together. ``copy_no`` numbers the copies and overwrites any existing
    column of that name.
    """
    return mixing.mix_sources(docs, standard_mix())


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", pseudonymize_personal_data),
    ("mixing", mix_sources),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training mix for a corpus directory: the ``documents`` columns plus ``copy_no``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "zstd")
    return docs
