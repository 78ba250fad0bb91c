"""Test input readers and the store's transactional guarantees."""

import json
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tests.tables import make_bar, rows, make_passing_filings
from valuesift import BrokenFileError, ConcurrentCommitError, SchemaError
from valuesift.plans import daily, maintenance
from valuesift.sources.files import Location
from valuesift.sources.scratch import materialize
from valuesift.sources.store import Store, Table, Transaction
from valuesift.sources.tables import MarketData, union_batches
from valuesift.streaming.filings import stream_new_filings
from valuesift.warehouse import imports

MONDAY = date(2024, 8, 12)
TUESDAY = date(2024, 8, 13)
NOTES = Table("notes", "day date, note string", partition="day")
TOTALS = Table("totals", "id bigint")


def notes(spark, *entries):
    return spark.createDataFrame(list(entries), NOTES.schema)


def test_schema_error_names_missing_table_or_required_columns(spark, tmp_path):
    with pytest.raises(SchemaError, match="no daily_bars table"):
        daily.latest_session(spark, str(tmp_path))
    pq.write_table(
        pa.table({"seq": [1], "code": ["A"]}), tmp_path / "daily_bars.parquet"
    )
    with pytest.raises(SchemaError, match="bar_date, c"):
        daily.latest_session(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("columns", "name"),
    [
        (
            {"NameEnglish": ["ALPHA"], "CoName": ["Alpha"], "SectorName": ["Tools"]},
            "Alpha",
        ),
        ({}, ""),
    ],
)
def test_reads_listing_with_source_column_names(spark, market, columns, name):
    data_dir = market(disclosures=make_passing_filings("A"), daily_bars=[make_bar("A")])
    pq.write_table(
        pa.table({"Code": ["A"], **columns}), Path(data_dir, "listing.parquet")
    )
    assert rows(daily.value_growth_screen(spark, data_dir), "code", "company_name") == [
        ("A", name)
    ]


def test_reads_json_lines_and_partitioned_orc(spark, market, tmp_path):
    source = MarketData(spark, market(daily_bars=[make_bar("007")], listing=[]))
    source.bars.write.partitionBy("bar_date").orc(str(tmp_path / "daily_bars.orc"))
    source.listing.write.parquet(str(tmp_path / "listing.parquet"))
    lines = [
        json.dumps(row, default=str) for row in make_passing_filings("007", sales=1200)
    ]
    (tmp_path / "disclosures.json").write_text("\n".join(lines))
    matches = daily.value_growth_screen(spark, str(tmp_path))
    assert rows(matches, "code", "sales_growth") == [("007", 20)]


def write_lines(path: Path, *records: dict | str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = [
        line if isinstance(line, str) else json.dumps(line, default=str)
        for line in records
    ]
    path.write_text("\n".join(lines))


@pytest.mark.parametrize("names", ["ab", "ba"])
def test_merges_schemas_regardless_of_file_order(spark, market, names):
    data_dir = market(daily_bars=[make_bar("A")])
    batches = {
        "listing": [
            {"code": "B"},
            {"code": "A", "issuer_name": "Alpha", "sector_name": "Tools"},
        ],
        "disclosures": make_passing_filings("A"),
    }
    for table, records in batches.items():
        Path(data_dir, f"{table}.parquet").mkdir()
        for name, record in zip(names, records):
            pq.write_table(
                pa.Table.from_pylist([record]), f"{data_dir}/{table}.parquet/{name}"
            )
    assert rows(daily.value_growth_screen(spark, data_dir), "company_name") == [
        ("Alpha",)
    ]
    assert rows(daily.company_metrics(spark, data_dir), "sector_name") == [("Tools",)]


def test_reads_json_with_source_field_names_alongside_parquet(spark, market):
    prior, current = make_passing_filings("A")
    data_dir = market(disclosures=[prior], daily_bars=[make_bar("A")])
    write_lines(
        Path(data_dir, "disclosures.json"), {"Code": current.pop("code"), **current}
    )
    listing_row = {
        "Code": "A",
        "NameEnglish": "ALPHA",
        "ShortName": "Alpha",
        "BoardName": "Prime",
    }
    write_lines(Path(data_dir, "listing.json"), {"code": "B"}, " ", listing_row)
    assert rows(daily.value_growth_screen(spark, data_dir), "company_name") == [
        ("Alpha",)
    ]
    assert rows(stream_new_filings(spark, data_dir), "code") == [("A",)] * 2


def test_rejects_json_with_missing_required_field_or_malformed_line(spark, market):
    data_dir = market(daily_bars=[make_bar("A")], listing=[])
    filings = make_passing_filings("A")
    # The second line is intentionally malformed.
    write_lines(Path(data_dir, "disclosures.json"), filings[1], '{"seq": 1} trailing')
    with pytest.raises(BrokenFileError, match="disclosures.json"):
        daily.value_growth_screen(spark, data_dir)
    del filings[1]["eps"]
    write_lines(Path(data_dir, "disclosures.json"), *filings)
    with pytest.raises(SchemaError, match="columns eps$"):
        daily.value_growth_screen(spark, data_dir)


def test_rejected_delivery_writes_no_data_and_does_not_block_others(spark, tmp_path):
    prior, current = make_passing_filings("A", sales=1.2e3, eps="x")
    filings = {
        "cut": [prior, '{"seq": 1, "co'],
        "short": [prior],
        "whole": [prior, current],
    }
    for delivery, records in filings.items():
        write_lines(tmp_path / "in" / delivery / "disclosures.json", *records)
        listing_rows = [{"Code": "A", "CoName": name} for name in ("b", None, "B")]
        write_lines(tmp_path / "in" / delivery / "listing.json", *listing_rows)
    result = maintenance.import_deliveries(spark, tmp_path / "in", tmp_path / "out")
    assert rows(result, "delivery", "status", "sales", "eps", "company_name") == [
        ("cut", "bad_json", None, None, None),
        ("short", "missing_column", None, None, None),
        ("whole", "ok", 1000, None, "B"),
        ("whole", "ok", 1200, None, "B"),
    ]
    assert [path.name for path in (tmp_path / "out" / "deliveries").iterdir()] == [
        "whole"
    ]
    details = dict(
        rows(Store(spark, tmp_path / "out").read(imports.IMPORTS), "delivery", "detail")
    )
    assert "cut/disclosures.json" in details["cut"] and details["short"].endswith(
        "eps, bps"
    )


def test_union_batches_aligns_columns_by_name_and_keeps_duplicates(spark):
    first = spark.sql("select 1 as a, 'x' as b")
    second = spark.sql("select 2 as c, 3 as a")
    assert rows(union_batches([first, second, first])) == [(1, "x", None)] * 2 + [
        (3, None, 2)
    ]


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: str(tmp_path))
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", str(tmp_path))
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_transaction_removes_only_its_own_intermediate_tables(spark):
    existing_df = materialize(spark.range(3))
    with Store(spark).transaction():
        txn_files = materialize(spark.range(3)).inputFiles()
    assert existing_df.count() == 3
    assert not any(Path(path.removeprefix("file://")).exists() for path in txn_files)


def test_replace_overwrites_or_clears_only_specified_partitions(spark):
    store = Store(spark)
    assert rows(store.read(NOTES)) == []
    with store.transaction() as txn:
        txn.append(NOTES, notes(spark, (MONDAY, "a"), (TUESDAY, "b"), (None, "c")))
    files_before = store.read(NOTES, [TUESDAY]).inputFiles()
    with store.transaction() as txn:
        txn.replace(NOTES, notes(spark, (None, "d")), [MONDAY, None])
    assert rows(store.read(NOTES)) == [(None, "d"), (TUESDAY, "b")]
    assert store.read(NOTES, [TUESDAY]).inputFiles() == files_before
    assert rows(spark.read.parquet(f"{store.root}/notes"), "note") == [("b",), ("d",)]
    replaced_df = spark.read.parquet(f"{store.root}/_versions/00000001/notes")
    assert rows(replaced_df, "note") == [("a",), ("c",)]


@pytest.mark.parametrize("n_renames", range(1, 6))
def test_store_recovers_commit_interrupted_between_renames(
    spark, monkeypatch, n_renames
):
    store = Store(spark)
    original_rename = Location.rename
    renamed_paths = []

    def rename_or_interrupt(source, target):
        if len(renamed_paths) == n_renames:
            raise InterruptedError
        renamed_paths.append(target)
        return original_rename(source, target)

    def write(note):
        with store.transaction() as txn:
            txn.replace(NOTES, notes(spark, (MONDAY, note)), [MONDAY])
            txn.append(NOTES, notes(spark, (TUESDAY, note)))
            txn.replace(TOTALS, spark.range(len(note)))

    write("a")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "rename", rename_or_interrupt)
        write("bb")
    reopened = Store(spark, store.root)
    assert rows(reopened.read(NOTES)) == [
        (MONDAY, "bb"),
        (TUESDAY, "a"),
        (TUESDAY, "bb"),
    ]
    assert rows(reopened.read(TOTALS)) == [(0,), (1,)]


def test_commit_file_size_is_constant_across_appends_and_partition_can_be_compacted(
    spark, tmp_path
):
    store = Store(spark, tmp_path)
    for note in "abcde":
        with store.transaction() as txn:
            txn.append(NOTES, notes(spark, (MONDAY, note)))
    assert len({path.stat().st_size for path in tmp_path.glob("_commits/*.json")}) == 1
    with store.transaction() as txn:
        txn.replace(NOTES, txn.read(NOTES, [MONDAY]), [MONDAY])
    assert store.commit_no == 6
    assert (len(store.read(NOTES).inputFiles()), store.read(NOTES).count()) == (1, 5)


def test_write_failure_rolls_back_all_tables(spark):
    store = Store(spark)
    with store.transaction() as txn:
        txn.append(NOTES, notes(spark, (MONDAY, "kept")))
    with pytest.raises(PySparkException), store.transaction() as txn:
        txn.replace(NOTES, notes(spark, (MONDAY, "lost")))
        txn.append(TOTALS, spark.range(9).filter(assert_true(col("id") < 8).isNull()))
    assert rows(store.read(NOTES)) == [(MONDAY, "kept")]
    assert rows(store.read(TOTALS)) == []


def test_second_concurrent_commit_is_rejected(spark):
    store = Store(spark)
    first_txn = Transaction(store)
    second_txn = Transaction(store)
    first_txn.append(TOTALS, spark.range(1))
    second_txn.append(TOTALS, spark.range(5))
    first_txn.commit()
    with pytest.raises(ConcurrentCommitError):
        second_txn.commit()
    assert rows(store.read(TOTALS)) == [(0,)]
