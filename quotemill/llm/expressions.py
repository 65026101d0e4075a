"""Text column expressions shared by several operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize text into an array of words, preserving order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def split_lines(text: Column) -> Column:
    """Split text on line feeds. An empty string produces one empty line."""
    return F.split(text, "\n")


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only. ASCII text uses ``lower``, which is equivalent and much faster than ``translate``."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``. Catalyst could otherwise inline it in a lambda and rerun it per element."""
    return F.transform(F.array(value), func)[0]
