"""Helpers for building small test corpora."""

from random import Random

from pyspark.sql.functions import create_map, lit

SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row node score count size draw label toxic good bag copies threshold passes text_hash "
    "signatures fingerprint predicted content blocks host result _salt _right_key"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words and English stop words, different for each seed."""
    rng = Random(seed)
    words = [
        (
            rng.choice(["the", "a", "is", "of", "and", "with"])
            if rng.random() < 0.3
            else "".join(
                rng.choices("ba de fi go hu ka le mi no pu ra se ti vo".split(), k=3)
            )
        )
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (i % 12 == 11) for i, word in enumerate(words))


def create_documents_df(spark, rows):
    """Create a DataFrame from texts (IDs start at 0) or tuples of the leading ``SCHEMA`` columns."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    padded_rows = [row + ("en", "web")[len(row) - 2 :] for row in rows]
    return spark.createDataFrame(padded_rows, SCHEMA).coalesce(3)


def with_conflicting_columns(df):
    """Add columns that reuse the operators' internal names, as maps, which many operations reject."""
    return df.withColumns(
        {name: create_map(lit(name), lit(1)) for name in CONFLICTING_COLUMNS}
    )


def collect_by_id(df) -> dict:
    """Collect rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", ""),
    (3, " \t\n", "en", "web"),
    (4, "12 345 !!!", None, "web"),
    (5, generate_text(5, 60), "en", "web"),
    (5, generate_text(5, 60), "en", "web"),
    (6, generate_text(6, 60), "en", "books"),
    (6, generate_text(7, 60), "en", "books"),
    (None, generate_text(8, 60), "en", None),
    (None, None, None, None),
    (-(2**63), "ÉCOLE 東京 🙂 a\x00b", "fr", "web"),
    (2**63 - 1, "x" * 300_000, "en", "web"),
    (9, generate_text(9, 60_000), "en", "books"),
]
