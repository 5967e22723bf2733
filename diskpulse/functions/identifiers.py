"""Identifier patterns for disk serial numbers and model names.

Both patterns are ASCII-only and case-sensitive.  A single trailing line feed
is tolerated (and kept in the value), matching how line-based inputs often end
a field; a trailing carriage return is not.  ``\\A`` and ``\\z`` anchor at the
absolute start and end, so Java's ``$``-before-final-terminator rule cannot
widen the match.
"""

from __future__ import annotations

from pyspark.sql import Column

# Serial numbers: upper-case letters, digits, underscore and hyphen.
SERIAL_NUMBER_PATTERN = r"\A[A-Z0-9_-]+\n?\z"
# Model names: letters, digits, space, underscore, dot and hyphen.
MODEL_PATTERN = r"\A[A-Za-z0-9 _.-]+\n?\z"


def valid_serial_number(col: Column) -> Column:
    return col.rlike(SERIAL_NUMBER_PATTERN)


def valid_model(col: Column) -> Column:
    return col.rlike(MODEL_PATTERN)
