"""Helpers for pivoting, unpivoting and creating small literal DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, inline, lit, when
from pyspark.sql.types import ArrayType, StructType


def unpivot(
    df: DataFrame, id_cols: Sequence[str], values: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Unpivot ``values`` into the ``label_col`` and ``value`` columns, dropping null values."""
    wide = df.select(*id_cols, *[value.alias(name) for name, value in values.items()])
    return wide.unpivot(list(id_cols), list(values), label_col, "value").filter(
        col("value").isNotNull()
    )


def pivot_value(value_col: str, label_col: str, label: str) -> Column:
    """Return an aggregate that reverses ``unpivot`` by selecting ``value_col`` for ``label``."""
    return F.max(when(col(label_col) == label, col(value_col)))


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame as a query plan literal, so executors need no Python workers."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row)) for row in rows], default=str
    )
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), ArrayType(row_type)))
    )
