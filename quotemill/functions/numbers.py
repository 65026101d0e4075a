"""Price, volume and count parsers that return null for invalid input, plus exact numeric helpers."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.functions.text import strip

# Spark's cast also accepts hexadecimal floats and type suffixes ("1.5d", "1.5f"). These characters identify them.
_NON_DECIMAL_CHARS = "xXdDfF"
_PLAIN_INTEGER_PATTERN = r"\A[0-9]{1,18}+(?:\.0*+)?\z"
_DAY_COUNT_PATTERN = r"\A *([+-]?[0-9]{1,5}) *\z"
_SIGN_TOLERANCE = 5e-7


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions)


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities. Spark orders NaN above infinity, so one comparison covers both."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null. The modulo maps infinities to NaN, so ``value`` is evaluated only once."""
    return F.nanvl(value % math.inf, F.lit(None).cast("double"))


def coerce_price(text: Column) -> Column:
    """Parse a finite decimal number, allowing surrounding whitespace and an exponent. Return null if invalid."""
    number = F.coalesce(text.try_cast("double"), strip(text).try_cast("double"))
    return finite_or_null(
        F.when(~any_of(text.contains(char) for char in _NON_DECIMAL_CHARS), number)
    )


def coerce_volume(text: Column) -> Column:
    """Parse an integer-valued decimal, such as ``240.0`` or ``2.4e2``, as a bigint; null if invalid or out of range.

    The result is never converted through a double, which would lose precision above 2^53.
    """
    # The lambda keeps the fallback for rare formats out of codegen. Inlined alongside five price columns, it would
    # make the generated method too large to JIT-compile, and parsing would run several times slower.
    fallback = F.transform(F.array(strip(text)), _to_exact_integer)[0]
    return F.when(
        text.rlike(_PLAIN_INTEGER_PATTERN),
        F.substring_index(text, ".", 1).cast("bigint"),
    ).otherwise(fallback)


def _to_exact_integer(number: Column) -> Column:
    """Parse an exact bigint, or null. The decimal cast is lossless for up to 19 significant digits and magnitude >= 1."""
    magnitude = F.abs(number.try_cast("double"))
    digits = F.btrim(
        F.regexp_replace(number, r"[eE][+-]?[0-9]+\z|[+.-]", ""), F.lit("0")
    )
    decimal_value = number.try_cast("decimal(38,19)")
    is_integer = (
        digits.rlike(r"\A[0-9]{1,19}\z")
        & magnitude.between(1, 1e19)
        & (decimal_value % 1 == 0)
    )
    return F.when((digits == "") & (magnitude == 0), F.lit(0)).when(
        is_integer, decimal_value.try_cast("bigint")
    )


def whole_number(value: Column) -> Column:
    """Cast a double to bigint, returning null unless the conversion is exact."""
    return F.when(
        (value == F.rint(value)) & (value >= -(2.0**63)) & (value < 2.0**63),
        value.try_cast("bigint"),
    )


def parse_day_count(text: Column, default: int) -> Column:
    """Parse a signed integer of up to five digits. Return ``default`` for null input and null for invalid input."""
    digits = F.nullif(F.regexp_extract(text, _DAY_COUNT_PATTERN, 1), F.lit(""))
    return F.when(text.isNull(), default).otherwise(digits.cast("int"))


def simple_return(end_price: Column, start_price: Column) -> Column:
    """Compute the simple return between two prices, or null if ``start_price`` is not positive."""
    return F.when(start_price > 0, end_price / start_price - 1)


def sign_with_tolerance(difference: Column) -> Column:
    """Return the sign of a difference rounded to six decimal places, so floating-point noise counts as zero."""
    return (
        F.when(difference >= _SIGN_TOLERANCE, 1)
        .when(difference <= -_SIGN_TOLERANCE, -1)
        .otherwise(0)
    )


def total_volume(volume: Column) -> Column:
    """Aggregate bigint volumes into an exact sum, returning null if the total overflows a bigint."""
    return F.sum(volume.cast("decimal(20,0)")).try_cast("bigint")


def bit_word(number: Column) -> Column:
    """Return the index of the 64-bit word that holds an integer in a bitmap.

    Grouping by this index and aggregating :func:`bit_mask` with ``bit_or`` supports exact distinct counts, and
    combines up to 64 consecutive integers into one row before the shuffle.
    """
    return F.shiftright(number, 6)


def bit_mask(number: Column) -> Column:
    """Return the single-bit mask for an integer within its :func:`bit_word`."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), number.bitwiseAND(63).cast("int")
    )
