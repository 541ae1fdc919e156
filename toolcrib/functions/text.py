"""Text expressions: whitespace stripping, name folding and regex search."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Every character Python's ``str.isspace`` accepts: the set a form's ``strip()``
#: removes (space, tab, CR, LF, VT, FF, NBSP and the other Unicode spaces).
WHITESPACE = "".join(ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace())

#: The same characters as a DuckDB/SQL ``chr(...)`` concatenation, for oracle SQL.
WHITESPACE_SQL = " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE)


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing whitespace of every Unicode kind (NULL stays NULL)."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def fold_name(col: Column | str) -> Column:
    """Strip outer whitespace, then lower-case every Unicode letter."""
    return F.lower(strip_ws(col))


def regex_search(col: Column | str, pattern: str) -> Column:
    """Unanchored, Unicode case-insensitive regex match; NULL never matches.

    The pattern is used as given (not escaped), so ``1.5`` also matches ``1x5``.
    An empty pattern matches every row, as an empty search box does.
    """
    c = F.col(col) if isinstance(col, str) else col
    if not pattern:
        return F.lit(True)
    return F.coalesce(c.rlike("(?iu)" + pattern), F.lit(False))


def blank(col: Column | str) -> Column:
    """True where the text is NULL or empty after stripping."""
    c = strip_ws(col)
    return c.isNull() | (F.length(c) == 0)
