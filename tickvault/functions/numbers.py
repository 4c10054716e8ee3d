"""Lenient numeric reading of JSON field text.

A JSON field may hold a number, a string holding a number, a bare NaN or
something else entirely.  Fields are first read as text (see ``wire``), then
these helpers turn the text into finite numbers or null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with optional exponent.
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def is_decimal_text(text: Column) -> Column:
    return text.rlike(DECIMAL_TEXT)


def to_finite_double(text: Column) -> Column:
    """Decimal text to a finite double; anything else (NaN, words, objects) to null."""
    d = F.when(is_decimal_text(text), F.trim(text).try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) < F.lit(float("inf"))), d)


def to_whole(text: Column) -> Column:
    """Decimal text to a whole number (bigint); 12345678.0 and 1.2345678E7 both give 12345678."""
    dec = F.when(is_decimal_text(text), F.trim(text).try_cast("decimal(38,6)"))
    return dec.try_cast("bigint")


def nan_to_null(c: Column) -> Column:
    """NaN (pandas' missing value) becomes SQL null; other values pass."""
    return F.when(~F.isnan(c), c)


def double_to_whole(c: Column) -> Column:
    """A finite double to bigint; NaN and null give null."""
    return F.when(~F.isnan(c), c).try_cast("bigint")


def epoch_text_to_timestamp(text: Column) -> Column:
    """Fractional epoch seconds (number or numeric text) to a timestamp, to the microsecond."""
    secs = F.when(is_decimal_text(text), F.trim(text).try_cast("decimal(38,6)"))
    micros = (secs * F.lit(1000000)).try_cast("bigint")
    return F.timestamp_micros(micros)
