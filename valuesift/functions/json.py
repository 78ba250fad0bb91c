"""Parse JSON whose keys are not known in advance, preserving document order.

Values are returned as strings: JSON strings are decoded and other values remain serialized. This
makes the string "[1]" indistinguishable from an array, so types are inferred from a string-masked
copy of the document, which has the same structure but replaces every string with ``s``.

Spark parses numbers with a fraction or exponent as doubles and reserializes them, which turns
1e999 into "Infinity". Such numbers are therefore masked as sentinel-wrapped strings during parsing.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    concat,
    from_json,
    get,
    inline,
    left,
    lit,
    map_contains_key,
    regexp_replace,
    reverse,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from valuesift.functions.arrays import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_SHORT_INTEGER_PATTERN = r"(?!-0)-?+\d{1,18}+(?![\d.eE])"
_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
# Two Unicode noncharacters, which are reserved for a program's internal use.
_NUMBER_SENTINEL = "\ufdd0\ufdef"


def mask_numbers(json_text: Column) -> Column:
    """Mask all numbers except short integers as sentinel-wrapped strings; validity is unchanged."""
    next_number_pattern = rf'\G((?:[^"\d-]++|{_STRING_PATTERN}|{_SHORT_INTEGER_PATTERN})*+)({_NUMBER_PATTERN})(?!\s*+:)'
    masked = regexp_replace(
        json_text, next_number_pattern, f'$1"{_NUMBER_SENTINEL}$2{_NUMBER_SENTINEL}"'
    )
    # Check first: scanning string literals is slow, and most documents have no numbers to mask.
    may_need_masking = json_text.rlike(r"[:,\[]\s*+(?:-0|-?+\d(?:\d{18}|\d*+[.eE]))")
    return when(may_need_masking, masked).otherwise(json_text)


def unmask_numbers(masked: Column) -> Column:
    """Restore the original numeric literals in masked JSON or a value extracted from it."""
    unmasked = regexp_replace(
        masked,
        f'"?{_NUMBER_SENTINEL}([^{_NUMBER_SENTINEL}]++){_NUMBER_SENTINEL}"?',
        "$1",
    )
    return when(masked.contains(_NUMBER_SENTINEL), unmasked).otherwise(masked)


def is_masked_zero(value: Column) -> Column:
    """Return whether the value is a masked numeric literal equal to zero."""
    return value.rlike(rf"\A{_NUMBER_SENTINEL}-?0(\.0+)?[eE{_NUMBER_SENTINEL}]")


def parse_object(json_object: Column) -> Column:
    """Parse a JSON object into a map of strings, preserving document order."""
    return from_json(json_object, "map<string,string>", _STRICT_JSON_OPTIONS)


def elements(json_array: Column) -> Column:
    """Parse a JSON array into an array of strings."""
    return from_json(json_array, "array<string>", _STRICT_JSON_OPTIONS)


def extract_fields(json_object: Column, wanted: Mapping[str, str]) -> Column:
    """Return a generator expression that extracts JSON fields into columns.

    ``wanted`` maps output column names to case-sensitive field names. Filters cannot be pushed
    down through a generator, so the object is parsed only once.
    """
    schema = StructType([StructField(field, StringType()) for field in wanted.values()])
    return inline(array(from_json(json_object, schema, _STRICT_JSON_OPTIONS))).alias(
        *wanted
    )


def parse_object_strict(json_text: Column) -> Column:
    """Parse like ``parse_object``, but return null unless the input is exactly one valid object.

    Spark stops parsing after the first value. To detect trailing content, the input is parsed as
    the first of two array elements; the second is a sentinel that the input cannot contain.
    """
    sentinel = xxhash64(json_text).cast("string")
    wrapped_json = concat(lit("["), json_text, lit(',{"'), sentinel, lit('":0}]'))

    def unwrap_if_valid(parsed: Column) -> Column:
        is_valid = (array_size(parsed) == 2) & map_contains_key(
            get(parsed, 1), sentinel
        )
        return when(is_valid, get(parsed, 0))

    return let(
        from_json(wrapped_json, "array<map<string,string>>", _STRICT_JSON_OPTIONS),
        unwrap_if_valid,
    )


def mask_strings(json_text: Column) -> Column:
    """Replace every string in valid JSON, including keys, with ``"s"``."""
    return regexp_replace(json_text, _STRING_PATTERN, '"s"')


def may_have_quoted_containers(json_text: Column) -> Column:
    """Return whether any string may start with ``[`` or ``{``. If not, strings need no masking."""
    return (
        json_text.contains('"[')
        | json_text.contains('"{')
        | json_text.contains('"\\u00')
    )


def value_type(value: Column, outlined: Column) -> Column:
    """Classify a number-masked value as ``null``, ``string``, ``number`` or ``other``.

    ``outlined`` is the corresponding value from the string-masked document.
    """
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_NUMBER_SENTINEL), "number")
        .when(outlined == "s", "string")
        .when(left(outlined, lit(1)).isin("[", "{", "t", "f"), "other")
        .otherwise("number")
    )


def lookup_value(keys: Column, values: Column, key: Column) -> Column:
    """Return the value for the last occurrence of ``key``, or null if the key is missing."""
    position_from_end = array_position(reverse(keys), key).cast("int")
    return get(values, array_size(keys) - position_from_end)
