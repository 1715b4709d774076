"""Name matching with the vault's collation: Unicode case-insensitive, accent-sensitive.

File, folder, status and attribute names are compared the way the vault's database
compares them: letter case is ignored (for Cyrillic as well as Latin letters), while
accents, decomposed letters and Latin look-alikes of Cyrillic letters stay different.
Every helper returns a built-in Spark ``Column`` expression, so matching runs inside
whole-stage code generation and simple patterns become ``startsWith``/``contains`` tests.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_ESCAPE = "\\"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def like_pattern(pattern: str) -> str:
    """A LIKE pattern whose backslashes are literal characters.

    Vault patterns have no escape character, but Spark's LIKE treats a backslash as one,
    so literal backslashes are doubled.
    """
    return pattern.replace(_ESCAPE, _ESCAPE * 2)


def like_regex(pattern: str) -> str:
    """The regular expression that fits what the LIKE pattern fits (``%`` and ``_`` only)."""
    return "".join({"%": "(?s:.*)", "_": "(?s:.)"}.get(c) or re.escape(c) for c in pattern)


def any_text_regex(pattern: str) -> str:
    """The regular expression of a pattern in which ``%`` is any text and all else stands for itself."""
    return "(?s:.*)".join(map(re.escape, pattern.split("%")))


def matches(c: str | Column, pattern: str, case_sensitive: bool = False) -> Column:
    """``c LIKE pattern``: ``%`` is any run of characters (newlines included), ``_`` one
    character, everything else literal; the whole value must match."""
    pat = F.lit(like_pattern(pattern))
    if case_sensitive:
        return F.like(_col(c), pat, F.lit(_ESCAPE))
    return F.ilike(_col(c), pat, F.lit(_ESCAPE))


def matches_any(c: str | Column, patterns: tuple[str, ...] | list[str], case_sensitive: bool = False) -> Column:
    """True when ``c`` matches at least one of ``patterns``."""
    cond = F.lit(False)
    for p in patterns:
        cond = cond | matches(c, p, case_sensitive)
    return cond


def name_equals(c: str | Column, name: str) -> Column:
    """Equality as the vault compares names: case ignored, trailing spaces ignored."""
    return F.lower(F.rtrim(_col(c))) == F.lower(F.rtrim(F.lit(name)))


def full_match(c: str | Column, regex: str, case_sensitive: bool = False) -> Column:
    """``c`` matches ``regex`` as a whole.

    Letters compare Unicode case-insensitively unless ``case_sensitive``; ``.`` also
    matches newlines; a trailing newline is not forgiven (``\\z``, not ``$``).
    """
    flags = "(?s)" if case_sensitive else "(?ius)"
    return _col(c).rlike(f"{flags}\\A(?:{regex})\\z")
