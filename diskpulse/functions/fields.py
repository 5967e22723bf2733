"""Parsing and typing of the text fields of a reading.

Every function returns NULL where the text is not valid, so a cleaning step can
keep a row by checking its typed fields for NULL.  All of it is built from
Spark's JVM expressions (regular expressions, ``try_*`` casts), so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A reading date: ISO date and time with 1 to 6 fraction digits, no zone.
READING_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}\z"
# Parse format; six S digits accept one to six fraction digits.
READING_DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# A decimal integer with an optional sign.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# A finite decimal number with an optional sign and fraction.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def parse_reading_time(col: Column) -> Column:
    """The reading date as a timestamp, or NULL when the text is malformed.

    The shape is checked by pattern first (``try_to_timestamp`` alone is lenient
    about some shapes); the parse then rejects impossible calendar times.
    """
    return F.when(
        col.rlike(READING_DATE_PATTERN),
        F.try_to_timestamp(col, F.lit(READING_DATE_FORMAT)),
    )


def to_millis_precision(ts: Column) -> Column:
    """Cut a timestamp to whole milliseconds (extra digits are dropped)."""
    return F.timestamp_millis(F.unix_millis(ts))


def is_present(col: Column) -> Column:
    """Neither NULL nor the empty string (a value of spaces counts as present)."""
    return col.isNotNull() & (col != F.lit(""))


def is_integer_text(col: Column) -> Column:
    return col.rlike(INTEGER_PATTERN)


def is_decimal_number(col: Column) -> Column:
    return col.rlike(DECIMAL_PATTERN)


def failure_flag(col: Column) -> Column:
    """True when the integer is not zero; NULL when the text is no integer.

    Works on the digits, so integers of any length are read exactly.
    """
    return F.when(is_integer_text(col), col.rlike("[1-9]"))


def vault_number(col: Column) -> Column:
    """The vault as a 32-bit integer; NULL when malformed or out of range."""
    return F.when(is_integer_text(col), col.try_cast("int"))


def temperature_degrees(col: Column) -> Column:
    """Whole degrees: the number truncated toward zero; NULL when malformed.

    Truncation drops the fraction digits of the text itself, so it is exact for
    any number of digits (no detour through floating point).
    """
    whole = F.regexp_replace(col, r"\.[0-9]*\z", "")
    whole = F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)
    return F.when(is_decimal_number(col), whole.try_cast("int"))
