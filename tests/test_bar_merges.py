"""Merging bars shuffles each row once and rewrites only the date partitions that change."""

from tests.tables import ANCHOR, NOW, make_bar, rows
from valuesift.sources.store import Store
from valuesift.sources.tables import MarketData
from valuesift.warehouse import merging
from valuesift.warehouse.deliveries import BARS, merge_bars


def test_partition_is_not_rewritten_without_newer_records(spark, market):
    store = Store(spark)

    def merge_and_list_files(*bars):
        merge_bars(store, MarketData(spark, market(daily_bars=list(bars))).bars)
        return sorted(store.read(BARS, [NOW]).inputFiles())

    late_bar = make_bar("B", c="3")
    older_bar = make_bar("A", NOW, "1")
    newer_bar = make_bar("A", NOW, "2")
    assert merge_and_list_files(newer_bar, make_bar("A")) == merge_and_list_files(
        older_bar, newer_bar, late_bar
    )
    assert rows(store.read(BARS), "code", "bar_date", "price") == [
        ("A", NOW, 2),
        ("A", ANCHOR, 1500),
        ("B", ANCHOR, 3),
    ]


def test_large_partition_is_merged_into_multiple_files_without_extra_shuffle(
    spark, market, monkeypatch, written_plans
):
    monkeypatch.setattr(merging, "ROWS_PER_FILE", 500, raising=False)
    bars = [
        make_bar(str(code), c=price) for price in ("1", None) for code in range(5000)
    ]
    store = Store(spark)
    merge_bars(store, MarketData(spark, market(daily_bars=bars + bars[::7])).bars)
    assert "REBALANCE" not in written_plans[-1]
    assert len(store.read(BARS).inputFiles()) > 1
    assert rows(store.read(BARS), "seq", "price") == [
        (row["seq"], None) for row in bars[5000:]
    ]
