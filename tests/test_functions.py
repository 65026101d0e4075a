"""Test column expressions against plain Python references. All malformed input here is synthetic."""

import json
import math
import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotemill.functions import dates, indicators, numbers, text
from tests.awkward import (
    DAY_COUNTS,
    INVALID_DATES,
    INVALID_NUMBERS,
    EDGE_CASE_NUMBERS,
    EDGE_CASE_VOLUMES,
    SYMBOL_LISTS,
)

DECIMAL_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def apply(spark, column_fn, inputs, data_type=None):
    df = spark.createDataFrame(
        pa.table({"value": pa.array(inputs, data_type or pa.string())})
    )
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def as_decimal(cell):
    return (
        Decimal(cell.strip())
        if cell is not None and DECIMAL_PATTERN.fullmatch(cell.strip())
        else None
    )


def generate_numeric_test_strings():
    rng = random.Random(0)
    fuzzed = [
        "".join(rng.choices("0001259..eE+- dfx", k=rng.randint(1, 7)))
        for _ in range(3000)
    ]
    extremes = [
        "1." + "0" * 30 + "1",
        "1e-999999999",
        "0e999999999",
        "0" * 50 + "7",
        f"{7 * 10**40}e-40",
        "9" * 400,
    ]
    return [
        *INVALID_NUMBERS,
        *EDGE_CASE_NUMBERS,
        *EDGE_CASE_VOLUMES,
        *extremes,
        *fuzzed,
    ]


def test_coerce_price_accepts_only_finite_decimals(spark):
    cells = generate_numeric_test_strings()
    decimals = map(as_decimal, cells)
    expected = [
        float(number) if number is not None and math.isfinite(number) else None
        for number in decimals
    ]
    assert dict(zip(cells, apply(spark, numbers.coerce_price, cells))) == dict(
        zip(cells, expected)
    )


def test_coerce_volume_accepts_only_exact_int64_values(spark):
    def to_int64(number):
        if (
            number is not None
            and -(2**63) <= number < 2**63
            and number == number.to_integral_value()
        ):
            return int(number) if number else 0

    cells = generate_numeric_test_strings()
    expected = {cell: to_int64(as_decimal(cell)) for cell in cells}
    assert dict(zip(cells, apply(spark, numbers.coerce_volume, cells))) == expected


def test_whole_number_casts_integral_doubles_to_int64(spark):
    cells = [240.0, 0.5, -(2.0**63), 2.0**63, math.nan, math.inf, None]
    assert apply(spark, numbers.whole_number, cells, pa.float64()) == [
        240,
        None,
        -(2**63),
        None,
        None,
        None,
        None,
    ]


def test_normalize_symbol_uppercases_and_trims_whitespace(spark):
    raw_symbols = ["AAA", " brk.b\t", " öl-a\u3000\n", "a b", "", "   ", None]
    assert apply(spark, text.normalize_symbol, raw_symbols) == [
        "AAA",
        "BRK.B",
        "ÖL-A",
        "A B",
        None,
        None,
        None,
    ]


def test_parse_trade_date_ignores_time_and_utc_offset(spark):
    raw_dates = [
        "2024-01-02 23:30:00-05:00",
        "2024-01-02T00:00:00+09:00",
        "2024-01-02",
        "2024-02-29Z",
    ]
    assert apply(spark, dates.parse_trade_date, raw_dates) == [date(2024, 1, 2)] * 3 + [
        date(2024, 2, 29)
    ]
    assert set(apply(spark, dates.parse_trade_date, INVALID_DATES)) == {None}


def test_timestamp_ntz_ignores_daylight_saving(spark):
    dst_gap_ts = datetime(2025, 3, 9, 2, 30, 0, 7)
    ts_col = dates.timestamp_ntz_literal(dst_gap_ts)
    micros = (dst_gap_ts - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    actual = (
        spark.range(1)
        .select(ts_col, dates.truncate_to_hour(ts_col), dates.epoch_micros(ts_col))
        .first()
    )
    assert tuple(actual) == (dst_gap_ts, datetime(2025, 3, 9, 2), micros)


def test_row_key_is_null_without_a_symbol(spark):
    keys = apply(
        spark,
        lambda symbol: dates.row_key(symbol, F.lit(date(2024, 1, 2))),
        ["AAA", None],
    )
    assert keys == ["AAA-2024-01-02", None]


def test_parse_day_count(spark):
    actual = apply(
        spark, lambda cell: numbers.parse_day_count(cell, 365), [None, *DAY_COUNTS]
    )
    assert actual == [365, 1, 30, 7, 99999, 0, -3, None, None, None, None, None]


def parse_json_string_array(document):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(document, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return (
        [element for element in parsed if isinstance(element, str)]
        if isinstance(parsed, list)
        else None
    )


def test_json_strings_parses_only_strict_json_arrays(spark):
    rng = random.Random(0)
    tokens = [
        "[",
        "]",
        "]",
        ",",
        ",",
        '"a"',
        '"end"',
        '"',
        "\\",
        "1",
        "null",
        "{",
        "}",
        ":",
        " ",
        "'",
        '"\\""',
        "\t",
    ]
    fuzzed = [
        "[" + "".join(rng.choices(tokens, k=rng.randint(0, 6))) + "]"
        for _ in range(4000)
    ]
    documents = [
        *SYMBOL_LISTS,
        *fuzzed,
        json.dumps(["x" * 100_000, "\\" * 50_000, *map(str, range(50_000))]),
    ]
    assert apply(spark, text.json_strings, documents) == [
        parse_json_string_array(document) for document in documents
    ]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.one_of(st.text(), st.integers(), st.none(), st.lists(st.text()))),
        min_size=5,
    )
)
def test_json_strings_survive_a_round_trip(spark, arrays):
    actual = apply(spark, text.json_strings, [json.dumps(array) for array in arrays])
    assert actual == [
        [element for element in array if isinstance(element, str)] for array in arrays
    ]


@pytest.mark.parametrize(
    ("typed", "expected"),
    [
        ('["BBB","AAA"]', ["BBB", "AAA"]),
        ("aaa, BBB,,", ["AAA", "BBB"]),
        ('["AAA","aaa"]', ["AAA"]),
        ("['AAA']", ["['AAA']"]),
        ("[]", []),
    ],
)
def test_split_symbols(spark, typed, expected):
    assert apply(spark, text.split_symbols, [typed]) == [expected]


def test_rsi_zone_thresholds_are_neutral_within_float_tolerance(spark):
    rsi_values = [70.0, 70.00000000001, 70.000001, 30.0, 29.99999999999, 29.999999]
    expected = ["neutral", "neutral", "overbought", "neutral", "neutral", "oversold"]
    assert apply(spark, indicators.rsi_zone, rsi_values, pa.float64()) == expected
