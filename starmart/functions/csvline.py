"""Splitting one raw CSV line into fields, RFC 4180 style, with built-in regexes.

A field is any run of quoted segments ("..." with "" for a quote) and of
characters other than comma and quote.  Quotes are removed from quoted
segments, so ``"SNACKS, SALTY"`` is one field ``SNACKS, SALTY``.  An empty
field, quoted or not, becomes NULL.  A line that cannot be split this way (an unbalanced
quote) yields NULL instead of an array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive repeats never try a field again, so long or badly quoted lines cost one pass.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]++)*+'
_LINE = rf"^{_FIELD}(?:,{_FIELD})*+$"
# Every field, the first included, is matched after a leading comma.
_EACH_FIELD = rf",({_FIELD})"
_QUOTED = r'"((?:[^"]++|"")*+)"'


def csv_fields(line) -> Column:
    """Array of the unquoted fields of a CSV line, or NULL when the line is malformed."""
    c = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(_EACH_FIELD), 1)
    unquoted = F.transform(
        raw, lambda f: F.replace(F.regexp_replace(f, _QUOTED, "$1"), F.lit('""'), F.lit('"'))
    )
    unquoted = F.transform(unquoted, lambda v: F.when(v != "", v))
    return F.when(c.rlike(_LINE), unquoted)
