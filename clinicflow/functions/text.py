"""Search text handling.

Search is a case-insensitive substring match in which `%` and `_` keep their
wildcard meaning, as in an unescaped SQL ILIKE.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_pattern(search: str) -> str:
    """ILIKE pattern matching `search` anywhere.

    A backslash escapes only `%`, `_` and itself; before any other character it
    is dropped, because Spark rejects such an escape.
    """
    out, i = [], 0
    while i < len(search):
        ch = search[i]
        if ch == "\\":
            nxt = search[i + 1] if i + 1 < len(search) else ""
            if nxt in ("%", "_", "\\"):
                out.append("\\" + nxt)
                i += 2
                continue
            i += 1
            continue
        out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"


def matches_any(search: str | None, *cols: str) -> Column:
    """True when any of `cols` contains `search`; always true for no search."""
    if search is None or search == "":
        return F.lit(True)
    pattern = contains_pattern(search)
    cond = None
    for c in cols:
        m = F.coalesce(F.col(c).ilike(pattern), F.lit(False))
        cond = m if cond is None else (cond | m)
    return cond
