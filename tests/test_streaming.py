"""Test that streams match their SQL definitions regardless of ordering, batching and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows, run_sql_definition
from tests.odd_market import generate_edge_case_tables
from tests.tables import (
    NOW,
    make_bar,
    make_filing,
    make_page,
    rows,
    make_passing_filings,
    write_tables,
)
from valuesift import ChangedSettingsError, Thresholds
from valuesift.catalog import JOBS
from valuesift.sources.store import Store, Transaction
from valuesift.streaming.filings import (
    NEW_FILINGS,
    stream_latest_values,
    stream_new_filings,
)
from valuesift.streaming.pages import PENDING_PAGES, stream_page_ingest
from valuesift.streaming.runner import TriggerConfig
from valuesift.streaming.screens import stream_price_alerts, stream_screen


def applied_batches(store: Store | Transaction) -> list[int]:
    return [
        metadata["batch"] for metadata in store.notes.values() if "batch" in metadata
    ]


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_shuffled_stream_recovers_from_failures_before_and_after_commit(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    tables = generate_edge_case_tables()
    for table_rows in tables.values():
        Random(3).shuffle(table_rows)
    for batch_index in range(3):
        write_tables(
            tmp_path,
            **{table: records[batch_index::3] for table, records in tables.items()}
        )
    original_commit = Transaction.commit
    store = Store(spark)

    def run_stream():
        return JOBS[name](
            spark,
            str(tmp_path),
            pace=TriggerConfig(files_per_batch=1),
            output=store.root,
        )

    def fail_before_commit(txn):
        if applied_batches(txn) == [1]:
            raise InterruptedError
        original_commit(txn)

    def fail_after_commit(txn):
        original_commit(txn)
        raise InterruptedError

    for failing_commit in (fail_before_commit, fail_after_commit):
        with monkeypatch.context() as patch:
            patch.setattr(Transaction, "commit", failing_commit)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                run_stream()
    assert_same_rows(run_stream(), run_sql_definition(name, odd_dir))
    assert applied_batches(store) == [2]


def test_stream_screen_inserts_updates_and_deletes_matches(spark, tmp_path):
    store = Store(spark)

    def process_batch(disclosures=(), daily_bars=()):
        write_tables(
            tmp_path, disclosures=list(disclosures), daily_bars=list(daily_bars)
        )
        return rows(
            stream_screen(spark, str(tmp_path), output=store.root), "code", "price"
        )

    assert (
        process_batch(disclosures=make_passing_filings("A") + make_passing_filings("B"))
        == []
    )
    assert process_batch(daily_bars=[make_bar("A", NOW), make_bar("B", NOW)]) == [
        ("A", 1500),
        ("B", 1500),
    ]
    assert process_batch(
        [make_filing("B", eps="1")], [make_bar("A", NOW, c="1400")]
    ) == [("A", 1400)]
    assert process_batch(daily_bars=[make_bar(None)]) == []


def test_records_are_buffered_until_all_pages_arrive(spark, tmp_path):
    store = Store(spark)
    first_page = make_page({"data": [{"Code": "A"}], "pagination_key": "k"})
    last_page = make_page([{"Code": "B"}], page_no=1)

    def ingest_pages(*pages):
        write_tables(tmp_path, landed_pages=list(pages))
        return rows(stream_page_ingest(spark, str(tmp_path), output=store.root), "code")

    assert ingest_pages(last_page) == []
    assert (
        ingest_pages(first_page)
        == ingest_pages(last_page, first_page)
        == [("A",), ("B",)]
    )
    assert store.read(PENDING_PAGES).isEmpty()


def test_watchlist_is_unchanged_across_restarts(spark, tmp_path):
    store = Store(spark)
    monday = date(2024, 5, 20)
    tuesday = date(2024, 5, 21)
    write_tables(
        tmp_path,
        disclosures=make_passing_filings("A"),
        daily_bars=[make_bar("A", monday)],
    )
    stream_price_alerts(spark, str(tmp_path), output=store.root)
    later_bars = [
        make_bar("A", monday, c="9000"),
        make_bar("A", tuesday),
        make_bar("B", tuesday),
    ]
    write_tables(tmp_path, disclosures=make_passing_filings("B"), daily_bars=later_bars)
    alerts_df = stream_price_alerts(spark, str(tmp_path), output=store.root)
    assert rows(alerts_df, "code", "bar_date") == [("A", monday), ("A", tuesday)]


@pytest.mark.parametrize("job", [stream_screen, stream_price_alerts])
def test_restart_with_changed_settings_raises(spark, market, tmp_path, job):
    data_dir = market(disclosures=make_passing_filings("A"), daily_bars=[make_bar("A")])
    job(spark, data_dir, output=tmp_path)
    job(spark, data_dir, thresholds=Thresholds(per_max=20), output=tmp_path)
    for overrides in (
        {"run_date": date(2024, 8, 15)},
        {"thresholds": Thresholds(per_max=1)},
    ):
        with pytest.raises(ChangedSettingsError):
            job(spark, data_dir, output=tmp_path, **overrides)


@pytest.mark.parametrize("job", [stream_screen, stream_latest_values])
def test_single_company_batch_rewrites_one_bucket(spark, market, tmp_path, job):
    filings = [row for code in "ABCDEFGH" for row in make_passing_filings(code)]
    data_dir = market(
        disclosures=filings, daily_bars=[make_bar(code) for code in "ABCDEFGH"]
    )
    job(spark, data_dir, output=tmp_path)
    write_tables(data_dir, disclosures=[make_filing("A", eps="101")])
    assert job(spark, data_dir, output=tmp_path).count() == 8
    assert len({path.name for path in tmp_path.glob("_versions/*/*/bucket=*")}) == 1


def test_streams_sharing_a_store_track_progress_independently(spark, market):
    store = Store(spark)
    data_dir = market(disclosures=[make_filing("A")])
    assert stream_new_filings(spark, data_dir, output=store.root).count() == 1
    assert stream_latest_values(spark, data_dir, output=store.root).count() == 1


def test_stale_checkpoint_raises(spark, market):
    store = Store(spark)
    with store.transaction() as txn:
        txn.notes[NEW_FILINGS.name] = {"batch": 5}
    with pytest.raises(StreamingQueryException, match="older than its store"):
        stream_new_filings(
            spark, market(disclosures=[make_filing("A")]), output=store.root
        )


def test_interval_trigger_processes_new_files_until_stopped(spark, tmp_path):
    store = Store(spark)

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while applied_batches(store) < [batch_id]:
            assert time.monotonic() < deadline
            time.sleep(0.1)

    data_dir = write_tables(tmp_path, disclosures=[make_filing("A")])
    with ThreadPoolExecutor(1) as pool:
        pool.submit(
            stream_new_filings,
            spark,
            data_dir,
            TriggerConfig(interval="1 second"),
            store.root,
        )
        try:
            wait_for_batch(0)
            write_tables(tmp_path, disclosures=[make_filing("B")])
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert rows(Store(spark, store.root).read(NEW_FILINGS), "code") == [("A",), ("B",)]
