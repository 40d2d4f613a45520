"""Lenient text-to-number parsing as Column expressions.

Delivered figures mix numbers with remarks, placeholders and locale
formatting.  Only plain decimal numbers (optional sign, digits, optional point
and fraction) are accepted; everything else becomes NULL.  Built on regular
expressions and ``try_cast`` so the work stays inside whole-stage codegen and
never raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits, optional point and fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def trimmed(text: Column) -> Column:
    """The text without white space of any kind at its ends."""
    return F.trim(text, F.lit(" \t\n\r\f\x0b"))


def decimal_or_null(text: Column) -> Column:
    """The trimmed text as a double if it is a plain decimal number, else NULL."""
    t = trimmed(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def decimal_without_commas(text: Column) -> Column:
    """Remove every comma (thousands separators), then read as ``decimal_or_null``."""
    return decimal_or_null(F.regexp_replace(text, ",", ""))


def normalise_postal_code(code: Column) -> Column:
    """Trim white space, then drop one trailing '.0' ('28013.0' -> '28013')."""
    return F.regexp_replace(trimmed(code), r"\.0$", "")
