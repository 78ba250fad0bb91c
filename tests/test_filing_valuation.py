"""The valuation stream deduplicates its state and joins only bars that may match a filing."""

from tests.compare import assert_same_rows, run_sql_definition
from tests.tables import NOW, YEAR_AGO, make_bar, make_filing, write_tables
from valuesift.operators.joins import lookup_join
from valuesift.sources import scratch
from valuesift.sources.store import Store
from valuesift.streaming import filings


def test_unmatched_bars_are_filtered_before_shuffle_join(spark, market, monkeypatch):
    join_input_counts = []

    def lookup_join_spy(bars_df, *args):
        join_input_counts.append(bars_df.count())
        return lookup_join(bars_df, *args)

    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(filings, "lookup_join", lookup_join_spy)
    store = Store(spark)
    bars = [make_bar(str(code), NOW) for code in range(200)]
    initial_filings = [
        make_filing("1", eps="100"),
        make_filing("3", YEAR_AGO, eps="100"),
    ]
    data_dir = market(disclosures=initial_filings, daily_bars=bars + bars)
    filings.stream_filing_valuation(spark, data_dir, output=store.root)
    later_bars = [*bars, make_bar("3", YEAR_AGO)]
    write_tables(
        data_dir, disclosures=[make_filing("2", bps="5")], daily_bars=later_bars
    )
    valuations_df = filings.stream_filing_valuation(spark, data_dir, output=store.root)
    assert_same_rows(
        valuations_df, run_sql_definition("stream_filing_valuation", data_dir)
    )
    assert store.read(filings.VALUATION_JOIN_STATE).count() == 204
    assert sum(join_input_counts) == valuations_df.count() == 3
