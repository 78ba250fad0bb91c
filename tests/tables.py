"""Helpers for building small input tables. All test companies and financials are synthetic."""

import itertools
import json
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from valuesift.sources.tables import INPUTS

# For the default run date: dates in the current and prior filing periods, and the anchor date.
NOW = date(2024, 5, 10)
YEAR_AGO = date(2023, 5, 10)
ANCHOR = date(2024, 5, 16)
RUN_DATE = date(2024, 8, 14)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_id_counter = itertools.count(1)


def utc(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=timezone.utc)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table in the directory. Missing fields are null."""
    for name, table_rows in tables.items():
        columns = (column.split() for column in INPUTS[name].schema.split(", "))
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
        )
        table_path = Path(data_dir, f"{name}.parquet")
        table_path.mkdir(parents=True, exist_ok=True)
        part_file = table_path / f"part-{len(list(table_path.iterdir()))}.parquet"
        pq.write_table(pa.Table.from_pylist(table_rows, schema), part_file)
    return str(data_dir)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples with nulls first."""
    records = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def make_filing(code, disc_date=NOW, **overrides) -> dict:
    seq = next(_id_counter)
    defaults = {
        "seq": seq,
        "disc_no": seq,
        "doc_type": "results",
        "received_at": utc(2024, 8, 1),
    }
    return {**defaults, "code": code, "disc_date": disc_date, **overrides}


def make_bar(code, bar_date=ANCHOR, c="1500", **overrides) -> dict:
    defaults = {
        "seq": next(_id_counter),
        "adj_factor": 1.0,
        "received_at": utc(2024, 8, 1),
    }
    return {**defaults, "code": code, "bar_date": bar_date, "c": c, **overrides}


def make_passing_filings(
    code, sales_prev="1000", op_prev="100", **current_overrides
) -> list[dict]:
    """Build a prior and a current filing that pass the screen at a price of 1500."""
    financials = {
        "sales": "1200",
        "op": "150",
        "eps": "100",
        "bps": "800",
        **current_overrides,
    }
    return [
        make_filing(code, YEAR_AGO, sales=sales_prev, op=op_prev),
        make_filing(code, **financials),
    ]


def make_run(run_date=RUN_DATE, **overrides) -> dict:
    started_at = utc(run_date.year, run_date.month, run_date.day, 1)
    return {
        "run_id": next(_id_counter),
        "run_date": run_date,
        "started_at": started_at,
        **overrides,
    }


def make_page(
    body, request_date=NOW, page_no=0, endpoint="/fins/summary", **overrides
) -> dict:
    """Build a landed page. A list body becomes a final page's payload; a dict is serialized as is."""
    if isinstance(body, list):
        body = {"data": body}
    return {
        "feed_id": 1,
        "run_date": RUN_DATE,
        "endpoint": endpoint,
        "request_date": request_date,
        "page_no": page_no,
        "status": 200,
        "body": json.dumps(body) if isinstance(body, dict) else body,
        "fetched_at": utc(2024, 8, 14, 1),
        **overrides,
    }


def make_listing_page(body, **overrides) -> dict:
    return make_page(body, None, endpoint="/listed/info", **overrides)


def make_bar_page(body, request_date=ANCHOR, **overrides) -> dict:
    return make_page(body, request_date, endpoint="/equities/bars/daily", **overrides)


def make_run_pages(feed_id: int) -> list[dict]:
    """Build the current filing, prior filing, price and empty listing pages for a run with one match."""
    return [
        make_page(
            [{"Code": "A", "Sales": 1200, "OP": "150", "EPS": 100, "BPS": 8e2}],
            feed_id=feed_id,
        ),
        make_page(
            [{"Code": "A", "Sales": "1000", "OP": 100}], YEAR_AGO, feed_id=feed_id
        ),
        make_bar_page([{"Code": "A", "C": 1500}], feed_id=feed_id),
        make_listing_page([], feed_id=feed_id),
    ]
