"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written in place of a missing attribute in the mart.
MISSING_TEXT = "-"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits(c) -> Column:
    """Keep only ASCII digits: '1,200' -> '1200', '-12.5' -> '125', 'n/a' -> ''.

    NULL stays NULL.
    """
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def digits_or_null(c) -> Column:
    """Like :func:`digits`, but text without any digit becomes NULL."""
    d = digits(c)
    return F.when(d != "", d)


def title_case(c) -> Column:
    """Upper-case the first letter of each space-separated word, lower-case the rest.

    Blanks are kept as they are.
    """
    return F.initcap(_col(c))


def fill_text(c, filler: str = MISSING_TEXT) -> Column:
    """Replace NULL text by a visible filler."""
    return F.coalesce(_col(c), F.lit(filler))
