"""Test that warehouse loads are order-independent, resumable and idempotent."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same_rows, run_sql_definition
from tests.tables import (
    NOW,
    RUN_DATE,
    make_bar,
    make_filing,
    make_run_pages,
    make_listing_page,
    make_page,
    rows,
    make_run,
    make_passing_filings,
    utc,
    write_tables,
)
from valuesift import DigestLabels, MissingInputError, Thresholds
from valuesift.operators.matches import near_misses
from valuesift.plans import daily, landing, maintenance, schedule
from valuesift.sources.store import Store, Transaction
from valuesift.sources.tables import MarketData
from valuesift.warehouse import deliveries, ingest, match_history, outbox, publishing


@pytest.mark.parametrize(
    ("load", "table", "name"),
    [
        (ingest.load_filing_pages, ingest.FILINGS, "ingest_disclosure_pages"),
        (ingest.load_name_history, ingest.NAME_HISTORY, "listing_name_history"),
    ],
)
def test_loads_are_order_independent_and_idempotent(spark, odd_dir, load, table, name):
    store = Store(spark)
    pages_df = MarketData(spark, odd_dir).pages
    for day in (13, 15, 12, 14, 13):
        load(store, pages_df.filter(col("run_date") == date(2024, 8, day)))
    assert_same_rows(store.read(table), run_sql_definition(name, odd_dir))


def test_empty_refetch_overwrites_date_but_failed_refetch_does_not(spark, market):
    store = Store(spark)
    refetch_date = RUN_DATE + timedelta(1)
    initial_pages = [
        make_page([{"Code": "A"}], feed_id=1),
        make_page([{"Code": "B"}], feed_id=2),
    ]
    refetched_pages = [
        make_page([], feed_id=1, run_date=refetch_date),
        make_page([], feed_id=2, run_date=refetch_date, status=500),
    ]
    for pages in (initial_pages, refetched_pages, initial_pages):
        loaded_df = landing.ingest_disclosure_pages(
            spark, market(landed_pages=pages), store.root
        )
    assert rows(loaded_df, "code", "disc_date") == [("B", NOW)]


def test_failed_listings_and_records_without_code_are_quarantined_once(spark, market):
    store = Store(spark)
    pages = [
        make_listing_page([{"Code": "A"}, {"Code": None}]),
        make_listing_page("cut", feed_id=2),
    ]
    for _ in range(2):
        listings_df = landing.ingest_listing_pages(
            spark, market(landed_pages=pages), store.root
        )
    assert rows(listings_df, "code") == [("A",)]
    assert rows(
        store.read(ingest.QUARANTINE), "feed_id", "reason", "is_fatal", "record"
    ) == [
        (1, "no_code", False, '{"Code":null}'),
        (2, "bad_json", True, None),
    ]


def test_run_posts_one_message_after_missing_page_arrives(spark, market):
    store = Store(spark)
    pages = make_run_pages(1) + make_run_pages(2)
    landing.digest_from_pages(spark, market(landed_pages=pages[:-1]), output=store.root)
    assert rows(store.read(outbox.MESSAGES), "feed_id") == [(1,)]
    run_log_df = landing.digest_from_pages(
        spark, market(landed_pages=pages), output=store.root
    )
    assert rows(store.read(outbox.MESSAGES), "feed_id") == [(1,), (2,)]
    assert rows(run_log_df, "feed_id", "status") == [(1, "ok"), (2, "ok")]


def test_latest_delivery_replaces_entire_filing_when_merged_out_of_order(spark, market):
    store = Store(spark)
    older = make_filing(
        "A", seq=1, disc_no=7, sales="5", eps="1", received_at=utc(2024, 1, 1)
    )
    newer = make_filing("A", seq=2, disc_no=7, eps="2")
    rejected = make_filing(None, None, seq=3, disc_no=7)
    for batch in ([newer, rejected], [older], [older, rejected]):
        deliveries.merge_filings(
            store, MarketData(spark, market(disclosures=batch)).disclosures
        )
    has_earliest_timestamp = col("first_received_at") == utc(2024, 1, 1)
    assert rows(
        store.read(deliveries.FILINGS).filter(has_earliest_timestamp), "sales", "eps"
    ) == [(None, 2)]
    quarantined_df = store.read(deliveries.REJECTED_FILINGS)
    assert rows(quarantined_df, "seq", "reason") == [(3, "no_code,no_disc_date")]


def test_merge_bars_rewrites_only_affected_partitions(spark, market):
    store = Store(spark)
    null_code_bar = make_bar(None)

    def merge_and_list_files(*bars):
        deliveries.merge_bars(
            store, MarketData(spark, market(daily_bars=list(bars))).bars
        )
        return store.read(deliveries.BARS, [NOW]).inputFiles()

    assert merge_and_list_files(
        make_bar("A", NOW), make_bar("A"), null_code_bar, null_code_bar
    ) == merge_and_list_files(make_bar("A", c="7"), null_code_bar)
    assert rows(store.read(deliveries.BARS), "price") == [(7,), (1500,)]
    assert rows(store.read(deliveries.REJECTED_BARS), "reason") == [("no_code",)]


@pytest.fixture
def one_match(market):
    """Write inputs where the first run date has no prices and one company matches the next four."""
    return market(
        disclosures=make_passing_filings("A"),
        daily_bars=[make_bar("A")],
        listing=[],
        run_schedule=[
            make_run(RUN_DATE + timedelta(days)) for days in (-1, 0, 0, 1, 2, 3)
        ],
    )


def test_published_output_is_plain_parquet_overwritten_only_by_successful_rerun(
    spark, one_match, tmp_path
):
    def read_published_output() -> tuple[list, list]:
        digests = [
            path.read_text("utf-8") for path in tmp_path.glob("digests/**/*.txt")
        ]
        return (
            rows(spark.read.parquet(str(tmp_path / "matches")), "run_date", "code"),
            digests,
        )

    for _ in range(2):
        body = daily.screen_digest(spark, one_match, output=tmp_path).first().body
    with pytest.raises(MissingInputError):
        daily.screen_digest(spark, one_match, date(2020, 1, 1), output=tmp_path)
    assert read_published_output() == ([(RUN_DATE, "A")], [body + "\n"])
    daily.screen_digest(
        spark, one_match, thresholds=Thresholds(per_max=0), output=tmp_path
    )
    assert read_published_output() == ([], [DigestLabels().no_matches + "\n"])


def test_backfill_reports_dates_with_missing_inputs(spark, one_match):
    store = Store(spark)
    assert schedule.screen_history(spark, one_match, output=store.root).count() == 4
    assert rows(store.read(schedule.FAILED_RUNS)) == [
        (RUN_DATE - timedelta(1), "no_prices")
    ]


def test_find_near_misses_accepts_stored_metric_history(spark, odd_dir):
    history_df = schedule.metric_history(spark, odd_dir)
    assert_same_rows(
        near_misses(history_df), run_sql_definition("near_misses", odd_dir)
    )


def test_failure_between_write_and_commit_causes_no_data_loss_or_duplicates(
    spark, one_match, monkeypatch
):
    store = Store(spark)
    original_commit = Transaction.commit

    def fail_on_second_commit(txn):
        if txn.commit_no == 2:
            raise InterruptedError
        original_commit(txn)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Transaction, "commit", fail_on_second_commit)
        publishing.publish_pending_dates(
            store, MarketData(spark, one_match), 1, dates_per_commit=3
        )
    run_log_df = schedule.resume_scheduled_runs(
        spark, one_match, [None, None], output=store.root
    )
    assert [row[1:] for row in rows(run_log_df.drop("body"))] == [
        ("no_prices", None, 1),
        *[("ok", 1, 1)] * 2,
        *[("ok", 1, 2)] * 2,
    ]
    assert (
        store.read(publishing.DIGESTS).count()
        == store.read(publishing.MATCHES).count()
        == 4
    )
    assert store.commit_no == 2


def test_refresh_rewrites_only_partitions_affected_by_new_rows(spark, market, tmp_path):
    next_day = date(2024, 5, 17)
    late_arrival = {"received_at": utc(2024, 9, 1)}
    data_dir = market(
        disclosures=[row for code in "ABCD" for row in make_passing_filings(code)],
        daily_bars=[make_bar(code) for code in "ABC"]
        + [
            make_bar(code, next_day, close, **late_arrival)
            for code, close in zip("ABD", ("1500", "1400", "1500"))
        ],
        run_schedule=[make_run(), make_run(RUN_DATE + timedelta(1))],
    )
    changes_df = maintenance.refresh_screen_history(spark, data_dir, output=tmp_path)
    assert [
        change for *_, change in rows(changes_df, "run_date", "code", "change")
    ] == (["same"] * 4 + ["updated", "removed", "added"])
    rewritten_partitions = tmp_path.glob(f"_versions/*/{match_history.HISTORY.name}/*")
    assert [path.name for path in rewritten_partitions] == ["run_date=2024-08-15"]


def test_refresh_persists_high_water_mark_and_settings(spark, market, tmp_path):
    next_day = date(2024, 5, 17)
    history_table = match_history.HISTORY
    data_dir = market(
        disclosures=make_passing_filings("A"),
        daily_bars=[
            make_bar("A", received_at=utc(2024, 9, 1)),
            make_bar("A", next_day),
        ],
        run_schedule=[make_run(), make_run(RUN_DATE + timedelta(1))],
    )

    def refresh(**settings) -> tuple[list, list]:
        changes_df = maintenance.refresh_screen_history(
            spark, data_dir, output=tmp_path, **settings
        )
        first_partition_files = (
            Store(spark, tmp_path).read(history_table, [RUN_DATE]).inputFiles()
        )
        return [
            change for _, change in rows(changes_df, "run_date", "change")
        ], first_partition_files

    changes, files = refresh()
    assert changes == ["added", "same"]
    write_tables(
        data_dir,
        daily_bars=[make_bar("A", next_day, "9000", received_at=utc(2024, 9, 2))],
    )
    assert refresh(built_at=utc(2025, 1, 1)) == (["same", "removed"], files)
    assert refresh(thresholds=Thresholds(per_max=1)) == (["removed"], [])


def test_refresh_includes_newly_scheduled_run_dates(spark, market):
    store = Store(spark)
    tables = {"disclosures": make_passing_filings("A"), "daily_bars": [make_bar("A")]}
    runs = [make_run(), make_run(RUN_DATE + timedelta(1))]
    for scheduled_runs in (runs[:1], runs):
        data_dir = market(**tables, run_schedule=scheduled_runs)
        changes_df = maintenance.refresh_screen_history(
            spark, data_dir, output=store.root
        )
    assert [change for _, change in rows(changes_df, "run_date", "change")] == [
        "same",
        "added",
    ]
