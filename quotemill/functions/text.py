"""Parsing and normalization of user-entered ticker symbols and symbol lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PADDING = r"\A\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"
_CLEAN_TICKER = r"\A[A-Z0-9.^=-]++\z"
_JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+)"'
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Plain ``trim`` would leave tabs and non-breaking spaces."""
    return F.regexp_replace(text, _PADDING, "")


def normalize_symbol(text: Column) -> Column:
    """Trim and uppercase a ticker to its stored form. Blank values become null so they never match."""
    return F.when(text.rlike(_CLEAN_TICKER), text).otherwise(
        F.nullif(F.upper(strip(text)), F.lit(""))
    )


def normalize_symbols(symbols: Column) -> Column:
    """Normalize and deduplicate an array of tickers, dropping blanks and preserving first-occurrence order."""
    return F.array_distinct(F.array_compact(F.transform(symbols, normalize_symbol)))


def json_strings(text: Column) -> Column:
    """Extract the decoded string elements of a strict JSON array, returning null for any other input.

    ``from_json`` coerces numbers and objects to strings and ignores trailing text. To detect both cases, each
    string is prefixed with ``#`` before parsing, and an unprefixed sentinel must directly follow the array.
    """
    prefixed = F.regexp_replace(text, _JSON_STRING, '"#$1"')
    parsed = F.from_json(
        F.concat(F.lit("["), prefixed, F.lit(',["end"]]')),
        "array<array<string>>",
        _STRICT_JSON,
    )
    elements = F.when(F.get(parsed, 1) == F.array(F.lit("end")), F.get(parsed, 0))
    strings = F.filter(elements, lambda element: element.startswith("#"))
    return F.transform(strings, lambda element: F.substr(element, F.lit(2)))


def split_symbols(text: Column) -> Column:
    """Parse normalized tickers from a JSON array, falling back to a comma-separated list."""
    return normalize_symbols(F.coalesce(json_strings(text), F.split(text, ",")))


def unquote(text: Column) -> Column:
    """Remove one pair of enclosing double quotes, if present."""
    return F.regexp_replace(text, r'(?s)\A"(.*)"\z', "$1")
