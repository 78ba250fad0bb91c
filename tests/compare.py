"""Helpers for comparing job output with its SQL definition and inspecting physical plans."""

import json
import re
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from valuesift.definitions import build_definition_sql
from valuesift.sources.tables import INPUTS

# Floating-point sums and products depend on evaluation order, so these columns are compared with
# a tolerance. All other columns must match exactly.
APPROX_COLUMN_PATTERNS = (
    "adj_close",
    "beta",
    "delay_drift",
    "fair_pbr",
    "intercept",
    "mean_",
    "median",
    "pbr_to_fair",
    "reaction",
    "_return",
    "slope",
    "to_peak",
    "volatility",
    "_wealth",
)


def run_sql_definition(name: str, data_dir: str | Path) -> pa.Table:
    """Run the named SQL definition in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in INPUTS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(files)).create_view(table)
        return conn.sql(build_definition_sql(name)).to_arrow_table()


def _is_approx_column(column: str) -> bool:
    return any(pattern in column for pattern in APPROX_COLUMN_PATTERNS)


def _normalize_table(table: pa.Table) -> pa.Table:
    columns = {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.int64())
        elif name == "record":
            texts = [
                json.dumps(json.loads(text), sort_keys=True)
                for text in column.to_pylist()
            ]
            column = pa.array(texts, pa.string())
        columns[name] = column
    sort_columns = sorted(columns, key=_is_approx_column)
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_columns])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        _normalize_table(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        assert left.is_null().equals(right.is_null()), name
        if pa.types.is_floating(left.type):
            tolerance = 1e-9 if _is_approx_column(name) else 0
            np.testing.assert_allclose(
                left.drop_null(), right.drop_null(), tolerance, err_msg=name
            )
        else:
            assert left.to_pylist() == right.to_pylist(), name


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. ``explain`` only prints it, which threads cannot capture."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def get_shuffled_columns(plan: str) -> list[set[str]]:
    """Return the input column names of each shuffle exchange in the plan."""
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]
