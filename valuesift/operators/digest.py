"""Render screen matches as a digest message."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from valuesift.config import DigestLabels
from valuesift.functions.text import format_digest_body, match_entry
from valuesift.operators.checks import OK
from valuesift.operators.ordering import with_position
from valuesift.sources.scratch import materialize


def _collect_entries(
    matches: DataFrame, run_keys: Sequence[str], labels: DigestLabels
) -> DataFrame:
    rendered = matches.select(
        *run_keys, struct("code", match_entry(labels).alias("text")).alias("e")
    )
    return rendered.groupBy(*run_keys).agg(
        sort_array(collect_list("e"))["text"].alias("entries")
    )


def digest(matches: DataFrame, labels: DigestLabels = DigestLabels()) -> DataFrame:
    """Return one row with ``n_matches`` and the message ``body``, with entries ordered by code.

    Entries are rendered in parallel but collected in one task, since the message is a single value.
    Use ``digest_entries`` when there are too many matches for a readable message.
    """
    return _collect_entries(matches, [], labels).select(
        array_size("entries").cast("long").alias("n_matches"),
        format_digest_body(col("entries"), labels).alias("body"),
    )


def build_run_digests(
    runs: DataFrame,
    matches: DataFrame,
    run_keys: Sequence[str],
    labels: DigestLabels = DigestLabels(),
) -> DataFrame:
    """Build a ``digest`` per run, with its ``status``. Failed runs get a null count and body."""
    succeeded = col("status") == OK
    return runs.join(
        _collect_entries(matches, run_keys, labels), list(run_keys), "left"
    ).select(
        *run_keys,
        "status",
        when(succeeded, zeroifnull(array_size("entries")).cast("long")).alias(
            "n_matches"
        ),
        when(succeeded, format_digest_body(col("entries"), labels)).alias("body"),
    )


def digest_entries(
    matches: DataFrame, labels: DigestLabels = DigestLabels()
) -> DataFrame:
    """Return one ``entry`` row per match, numbered in message order within each run date."""
    entries = materialize(
        matches.select("run_date", "code", match_entry(labels).alias("entry"))
    )
    return with_position(entries, ["run_date"], ["code", "entry"]).select(
        "run_date", col("position").alias("entry_no"), "code", "entry"
    )
