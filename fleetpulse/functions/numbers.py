"""Strict number parsing and the two rounding rules of the metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain finite decimal: optional sign, digits with an optional point, an
# optional exponent, surrounding white space allowed. Rejects nan, inf,
# hexadecimal floats and Java suffixes such as 5d that a bare cast accepts.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# The characters such a decimal may hold: digits, sign, point, exponent mark
# and the white space the pattern allows at either end.
DECIMAL_CHARS = "0123456789+-.eE \t\n\x0b\f\r"


def strict_double(text: Column) -> Column:
    """Text to double, or null unless it is a finite plain decimal.

    Equivalent to matching ``DECIMAL_PATTERN`` before the cast, but cheaper:
    a text made only of ``DECIMAL_CHARS`` that the cast accepts is always of
    that shape, so a character check replaces the regular expression.
    ``1e999`` casts to infinity and is rejected by the finiteness test.
    """
    value = text.try_cast("double")
    ok = (F.translate(text, DECIMAL_CHARS, "") == F.lit("")) & (F.abs(value) < F.lit(float("inf")))
    return F.when(ok, value)


def truncate_to_long(value: Column) -> Column:
    """Double to bigint, truncating toward zero; null when out of range.

    A numeric cast already truncates toward zero; ``try_cast`` turns overflow
    into null instead of an error.
    """
    return value.try_cast("bigint")


def round_half_even_1(value: Column) -> Column:
    """Round to one decimal after scaling: rint(x * 10) / 10.

    This is the rule of the metric percentages: the product is rounded half
    to even in double precision, as array rounding libraries do.
    """
    return F.rint(value * F.lit(10.0)) / F.lit(10.0)


def round_like_python_1(value: Column) -> Column:
    """Round to one decimal from the exact binary value of the double.

    ``format_number`` rounds the exact value half to even, as Python's
    ``round(x, 1)`` does; ``round``/``bround`` go through the shortest decimal
    text and differ on values such as 0.15.
    """
    # A DecimalFormat pattern without grouping: half-even on the exact value.
    return F.call_function("format_number", value, F.lit("0.0")).try_cast("double")


def pct_one_decimal(part: Column, whole: Column) -> Column:
    """Share of ``part`` in ``whole`` as a percentage with one decimal."""
    return round_half_even_1(F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0))
