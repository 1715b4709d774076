"""Row filters used by the reports: live rows, name exclusions, templates, ages, staleness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultlens.functions.dates import days_between
from vaultlens.functions.matching import full_match, matches_any
from vaultlens.settings import COMPANION_TEMPLATE


def live(df: DataFrame, flag: str = "deleted") -> DataFrame:
    """Rows whose ``flag`` is 0; any other value, NULL included, drops the row."""
    return df.where(F.col(flag) == 0)


def exclude_names(df: DataFrame, col: str, patterns: tuple[str, ...] | list[str]) -> DataFrame:
    """Rows whose ``col`` matches none of the LIKE ``patterns`` (case-insensitive).

    A NULL name drops, as it would in a SQL ``NOT LIKE`` filter.
    """
    return df.where(F.col(col).isNotNull() & ~matches_any(col, patterns))


def match_template(df: DataFrame, col: str, template: str = COMPANION_TEMPLATE) -> DataFrame:
    """Rows whose whole ``col`` fits the regular-expression ``template``."""
    return df.where(full_match(col, template))


def stale(df: DataFrame, target_ts: str, source_ts: str) -> DataFrame:
    """Rows with a ``target_ts`` whose ``source_ts`` is NULL or on a later calendar day."""
    lag = days_between(target_ts, source_ts)
    return df.where(F.col(target_ts).isNotNull() & (F.col(source_ts).isNull() | (lag > 0)))
