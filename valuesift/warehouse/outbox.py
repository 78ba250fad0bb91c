"""Result tables and the message outbox for runs screened from raw responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from valuesift.config import DigestLabels
from valuesift.operators.checks import OK
from valuesift.operators.digest import build_run_digests
from valuesift.operators.landed_runs import LandedRuns
from valuesift.operators.pages import COMPLETE, RUN_KEYS
from valuesift.sources.scratch import materialize
from valuesift.sources.store import Store, Table, Transaction
from valuesift.warehouse.merging import append_new, collect_distinct_values
from valuesift.warehouse.publishing import METRICS_SCHEMA

MATCHES = Table(
    "feed_matches",
    f"feed_id bigint, run_date date, code string, company_name string, {METRICS_SCHEMA}",
    partition="run_date",
)
FAILED_REQUESTS = Table(
    "failed_requests",
    "feed_id bigint, run_date date, endpoint string, request_date date, outcome string, "
    "end_page int",
    partition="run_date",
)
STATUSES = Table(
    "feed_runs", "feed_id bigint, run_date date, status string", partition="run_date"
)
# One line of UTF-8 JSON per message, to avoid writing a separate small file for every run.
MESSAGES = Table(
    "outbox",
    "feed_id bigint, run_date date, n_matches bigint, body string",
    partition="run_date",
    file_format="json",
)


def _replace_runs(
    txn: Transaction, runs: DataFrame, outputs: dict[Table, DataFrame]
) -> None:
    """Overwrite each table's rows for the given runs, leaving other runs unchanged."""
    run_dates = collect_distinct_values(runs, "run_date")
    for table, df in outputs.items():
        unchanged_df = txn.read(table, run_dates).join(runs, RUN_KEYS, "left_anti")
        txn.replace(
            table, unchanged_df.unionByName(df.select(table.columns)), run_dates
        )


def _build_reports(runs: LandedRuns) -> dict[Table, DataFrame]:
    failed_requests = runs.outcomes.filter(col("outcome") != COMPLETE)
    return {STATUSES: runs.statuses, FAILED_REQUESTS: failed_requests}


def store_matches(store: Store, runs: LandedRuns) -> None:
    """Overwrite the matches, statuses and failed requests of the given runs."""
    with store.transaction() as txn:
        _replace_runs(
            txn, runs.statuses, {MATCHES: runs.matches, **_build_reports(runs)}
        )


def post_messages(
    store: Store, runs: LandedRuns, labels: DigestLabels = DigestLabels()
) -> None:
    """Record every run's status, and add an outbox message for each successful run without one."""
    digests = build_run_digests(
        runs.statuses.filter(col("status") == OK), runs.matches, RUN_KEYS, labels
    )
    with store.transaction() as txn:
        append_new(txn, MESSAGES, materialize(digests), RUN_KEYS)
        _replace_runs(txn, runs.statuses, _build_reports(runs))


def read_run_log(store: Store) -> DataFrame:
    """Return every recorded run with its status and its outbox message, if any."""
    return store.read(STATUSES).join(store.read(MESSAGES), RUN_KEYS, "left")
