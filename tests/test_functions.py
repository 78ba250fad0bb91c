"""Tests for number parsing, division and formatting."""

import math
import re
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col

from valuesift.functions.dates import parse_iso_date
from valuesift.functions.numbers import divide, growth_pct, parse_number
from valuesift.functions.text import format_metric

INF = math.inf


def evaluate(spark, expression, schema, inputs) -> list:
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_parse_number_accepts_supported_formats(spark):
    cases = {
        "12": 12,
        "007": 7,
        "12.": 12,
        ".5": 0.5,
        "+5": 5,
        "-1.5E+3": -1500,
        " \t\n\v\f\r3\r\n": 3,
        "0.1": 0.1,
        "9007199254740993": 9007199254740992,
        "1e999": INF,
        "1e-999": 0,
        "inf": INF,
        " -INF\n": -INF,
        "+InFiNiTy": INF,
    }
    parsed = evaluate(spark, parse_number(col("text")), "text string", cases)
    assert parsed == list(cases.values())


def test_parse_number_returns_null_for_invalid_input(spark):
    # Synthetic values, deliberately malformed.
    texts = [
        None,
        "",
        " ",
        "-",
        ".",
        "NaN",
        "nan",
        "1,000",
        "1_000",
        "1d",
        "1f",
        "0x1p3",
        "1e",
    ]
    texts += [
        "１２",
        "△5",
        "5円",
        "1 2",
        "--1",
        "infinit",
        "\x001",
        "\u30001",
        "9" * 100_000 + "x",
    ]
    assert set(evaluate(spark, parse_number(col("text")), "text string", texts)) == {
        None
    }


def test_parse_number_matches_decimal_regex_on_all_short_strings(spark):
    decimal_pattern = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *")
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("09.-edxp \0", repeat=length)
    ]
    parsed = evaluate(spark, parse_number(col("text")), "text string", texts)
    assert parsed == [
        float(text) if decimal_pattern.fullmatch(text) else None for text in texts
    ]


def test_divide_uses_numerator_sign_for_zero_divisor_and_never_returns_nan(spark):
    cases = [
        ((6.0, 3.0), 2.0),
        ((5.0, 0.0), INF),
        ((5.0, -0.0), INF),
        ((-5.0, 0.0), -INF),
        ((0.0, 0.0), None),
        ((INF, INF), None),
        ((1.0, INF), 0.0),
        ((None, 0.0), None),
        ((1.0, None), None),
    ]
    inputs, expected = zip(*cases)
    quotients = evaluate(
        spark, divide(col("a"), col("b")), "a double, b double", inputs
    )
    assert quotients == list(expected)


def test_growth_pct_uses_absolute_base_without_rounding(spark):
    cases = {
        (110.0, 100.0): 10.0,
        (3.3, 3.0): 9.999999999999993,
        (-50.0, -100.0): 50.0,
        (50.0, 0.0): INF,
        (0.0, 0.0): None,
        (INF, INF): None,
    }
    growth_rates = evaluate(
        spark, growth_pct(col("a"), col("b")), "a double, b double", cases
    )
    assert growth_rates == list(cases.values())


@pytest.mark.parametrize(("places", "grouped"), [(0, True), (1, False), (2, False)])
def test_format_metric_matches_python_format(spark, places, grouped):
    rng = Random(1)
    values = [
        12.25,
        2.675,
        1030.5,
        0.5,
        0.05,
        -0.04,
        1e15 + 0.125,
        1e23,
        2.0**40,
        INF,
        -INF,
    ]
    values += [step * 0.005 for step in range(2000)]
    values += [2.0**41 + step / 8 for step in range(32)]
    values += [rng.uniform(-1, 1) * 10 ** rng.randrange(34) for _ in range(3000)]
    values += [rng.uniform(-1, 1) * 10.0**power for power in range(309)]
    values += [1e18, 1e35, 2.0**114, 1.7976931348623157e308]
    formatted = evaluate(
        spark, format_metric(col("x"), places, grouped), "x double", values
    )
    assert formatted == [
        format(value, f"{',' * grouped}.{places}f") for value in values
    ]


def test_parse_iso_date_accepts_only_valid_dates_in_exact_format(spark):
    texts = [
        "2024-02-29",
        "2023-02-29",
        "2024-5-1",
        " 2024-05-01",
        "2024-05-01T00",
        "2024-05-01\n",
    ]
    parsed = evaluate(
        spark, parse_iso_date(col("text")).cast("string"), "text string", texts
    )
    assert parsed == ["2024-02-29", None, None, None, None, None]
