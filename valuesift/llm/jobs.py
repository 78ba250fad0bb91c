"""Jobs that run each operator with production settings on the full tables of a corpus directory.

The directory holds the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url,
html). The classifiers exclude one fold of documents from training and flag it as ``held_out``, so
their accuracy can be measured on every run.
"""

import warnings
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    format_string,
    lit,
    row_number,
    sha2,
    size,
    sort_array,
)

from valuesift.llm import (
    decontamination,
    language,
    mixing,
    pii,
    quality,
    repeats,
    simhash,
    site_templates,
    toxicity,
)
from valuesift.llm.documents import in_fold, read_table

SECRET_CONFIG_KEY = "spark.valuesift.pseudonym.secret"
SOURCE_WEIGHTS = (5, 2, 1)
BENCHMARK_OVERLAP_SQL = (
    files(__package__) / "sql" / "benchmark_overlap.sql"
).read_text("utf-8")


def pseudonym_secret(spark: SparkSession) -> str:
    """Return the configured pseudonymization secret, or warn and use a public trial secret."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        warnings.warn(
            f"{SECRET_CONFIG_KEY} is not set, so anybody can undo these pseudonyms"
        )
    return secret or "public trial secret"


def standard_mix() -> mixing.MixConfig:
    """Return the standard mix: 1.5 times the corpus size, in at most two passes.

    ``SOURCE_WEIGHTS`` are assigned round-robin to the sources in name order.
    """
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weights = lit(list(SOURCE_WEIGHTS))[source_index % len(SOURCE_WEIGHTS)]
    return mixing.MixConfig(weights, scale=1.5, max_passes=2)


def _with_held_out(results: DataFrame, fold: int, n_folds: int) -> DataFrame:
    return results.select(
        "doc_id", in_fold(fold, n_folds).alias("held_out"), *results.columns[1:]
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, training on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    train_labels = read_table(spark, data_dir, "labels").filter(~in_fold(1, 3))
    model = toxicity.train_toxicity_model(docs, train_labels)
    return _with_held_out(toxicity.score_toxicity(docs, model), 1, 3)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training on two thirds of the labels."""
    views = quality.build_document_views(read_table(spark, data_dir, "documents"))
    model = quality.co_train(
        views, read_table(spark, data_dir, "labels").filter(~in_fold(1, 3))
    )
    return _with_held_out(quality.score_quality(views, model), 1, 3)


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document's text with pseudonyms."""
    docs = read_table(spark, data_dir, "documents")
    return pii.find_and_pseudonymize(docs, pseudonym_secret(spark))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines and sentences of each document that occurred earlier in the corpus."""
    return repeats.deduplicate_passages(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words the standard mix takes from each document."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents"), standard_mix())


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matched item ids."""
    contamination = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, training on four fifths of the documents."""
    docs = read_table(spark, data_dir, "documents")
    model = language.train_language_model(docs.filter(~in_fold(0, 5)))
    return _with_held_out(language.identify_languages(docs, model), 0, 5)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    return site_templates.extract_articles(read_table(spark, data_dir, "pages"))
