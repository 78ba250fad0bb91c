"""Strict JSON Lines parsing.

Spark's JSON reader turns malformed lines and missing fields into nulls, which a screen would
report as a day without matches. Instead, files are read as text, and an initial pass validates
every line and infers the field names.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    format_string,
    isnotnull,
    lit,
    map_keys,
    monotonically_increasing_id,
    posexplode,
    row_number,
    struct,
)

from valuesift.errors import BrokenFileError, SchemaError
from valuesift.functions import json

MAX_FIELDS = 1000
# Spark uses 33 bits for the row index within a task, and no string can hold 2**30 fields.
_LINES_PER_TASK, _FIELDS_PER_LINE = 2**33, 2**30


def _prepare_records(lines: DataFrame) -> DataFrame:
    non_blank = lines.filter(col("value").rlike(r"\S"))
    return non_blank.withColumn("value", json.mask_numbers(col("value")))


def _malformed_line_message(file_path: Column) -> Column:
    return format_string("%s has a line that is not one valid JSON object", file_path)


def validate_and_infer_fields(lines: DataFrame) -> list[str]:
    """Return the field names of all records, or raise ``BrokenFileError`` naming an invalid file.

    Fields are sorted by their earliest position in any file, so file order does not matter.
    """
    file_path = col("_metadata.file_path").alias("file")
    block_start = col("_metadata.file_block_start").alias("block")
    line_index = (monotonically_increasing_id() % _LINES_PER_TASK).alias("line")
    # Pack line and position into one number: min() over a struct would sort every field read.
    ordinal = col("line") * _FIELDS_PER_LINE + col("position")
    # A malformed line yields a single null field name, which sorts first.
    names = coalesce(map_keys(json.parse_object_strict(col("value"))), array(lit(None)))
    field_rows = (
        _prepare_records(lines.select("value", file_path, block_start, line_index))
        .select("file", "block", "line", posexplode(names).alias("position", "field"))
        .groupBy("file", "block", "field")
        .agg(F.min(ordinal).alias("place"))
        .groupBy("file", "field")
        .agg(F.min(struct("block", "place")).alias("first"))
        .withColumn(
            "rank", row_number().over(Window.partitionBy("file").orderBy("first"))
        )
        .groupBy("field")
        .agg(
            F.min("rank").alias("rank"),
            _malformed_line_message(F.min("file")).alias("complaint"),
        )
        .orderBy(isnotnull("field"), "rank", "field")
        .take(MAX_FIELDS + 1)
    )
    if field_rows and field_rows[0].field is None:
        raise BrokenFileError(field_rows[0].complaint)
    if len(field_rows) > MAX_FIELDS:
        raise SchemaError(f"a JSON table has more than {MAX_FIELDS} different fields")
    return [row.field for row in field_rows]


def fail_on_malformed_lines(lines: DataFrame) -> DataFrame:
    """Make a stream fail on a malformed line, since it cannot be validated up front."""
    line = col("value")
    is_valid = (
        ~line.rlike(r"\S")
        | json.parse_object_strict(json.mask_numbers(line)).isNotNull()
    )
    return lines.filter(
        assert_true(
            is_valid, _malformed_line_message(col("_metadata.file_path"))
        ).isNull()
    )


def extract_columns(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Extract fields as string columns, coalescing those whose names differ only in case."""
    field_by_alias = {f"_field_{index}": field for index, field in enumerate(fields)}
    case_variants = {
        name.lower(): (name, [name]) for name in lines.columns if name != "value"
    }
    for alias, field in field_by_alias.items():
        case_variants.setdefault(field.lower(), (field, []))[1].append(alias)
    columns = [
        json.unmask_numbers(
            coalesce(*(col(source).cast("string") for source in sources))
        ).alias(name)
        for name, sources in case_variants.values()
    ]
    return (
        _prepare_records(lines)
        .select("*", json.extract_fields(col("value"), field_by_alias))
        .select(columns)
    )
