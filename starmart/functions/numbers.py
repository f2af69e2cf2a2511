"""Strict parsing of numbers sent as text.

ANSI casts raise on bad input, so every conversion here first checks the
text shape with a regular expression and then uses ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integer(c) -> Column:
    """Text with blanks trimmed, read as an optional sign and digits; else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def is_integer_text(c) -> Column:
    return F.trim(_col(c)).rlike(INTEGER_TEXT)


def is_decimal_text(c) -> Column:
    return F.trim(_col(c)).rlike(DECIMAL_TEXT)


def parse_decimal(c, precision: int, scale: int) -> Column:
    """Text with blanks trimmed, read as sign, digits and fraction, rounded half up.

    NULL when the text has another shape or does not fit the type.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(f"decimal({precision},{scale})"))
