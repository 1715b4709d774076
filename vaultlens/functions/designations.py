"""Designations: the fixed-width part number at the start of a vault file name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vaultlens.settings import DESIGNATION_LENGTH, DRAWING_SUFFIX


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def designation(name: str | Column, length: int = DESIGNATION_LENGTH) -> Column:
    """The first ``length`` characters (code points) of a name, case kept."""
    return F.substring(_col(name), 1, length)


def designation_key(name: str | Column, length: int = DESIGNATION_LENGTH) -> Column:
    """The designation lower-cased, for case-insensitive matching between files."""
    return F.lower(designation(name, length))


def name_remainder(name: str | Column, length: int = DESIGNATION_LENGTH) -> Column:
    """What follows the designation in a name (empty when the name is not longer)."""
    return F.substring(_col(name), length + 1, 1 << 30)


def related_pattern(name: str | Column, length: int = DESIGNATION_LENGTH, suffix: str = DRAWING_SUFFIX) -> Column:
    """The LIKE pattern of a document's drawings: its designation followed by ``suffix``.

    A NULL name counts as empty text.
    """
    return F.concat_ws("", designation(name, length), F.lit(suffix))
