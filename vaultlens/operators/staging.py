"""Typed staging of report rows, with width and required-value checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class StagingError(RuntimeError):
    """A staged row violates the staging table's widths or required values."""


def violation(
    max_lengths: Mapping[str, int], not_null: Sequence[str] = ()
) -> Column:
    """Text describing the first violation of a row, NULL when it has none.

    Lengths count code points, trailing spaces included; NULL is never too long.
    """
    checks = [F.when(F.col(c).isNull(), F.lit(f"{c} is NULL")) for c in not_null]
    checks += [
        F.when(
            F.length(c) > n,
            F.concat(F.lit(f"{c} longer than {n} characters: "), F.length(c).cast("string")),
        )
        for c, n in max_lengths.items()
    ]
    return F.coalesce(*checks) if checks else F.lit(None).cast("string")


def stage(
    df: DataFrame,
    schema: StructType,
    max_lengths: Mapping[str, int],
    not_null: Sequence[str] = (),
    name: str = "staging",
) -> DataFrame:
    """Cast ``df`` to ``schema`` (columns it lacks become NULL) and check every row.

    A row with a NULL in ``not_null`` or a value longer than ``max_lengths`` raises an error
    when the row is computed. The check is folded into the first ``not_null`` column (or
    the first column), which every consumer of the staged rows reads, so it cannot be
    pruned away.
    """
    cols = []
    for f in schema.fields:
        cols.append(
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        )
    typed = df.select(cols)
    guard = (list(not_null) or [schema.fields[0].name])[0]
    problem = violation(max_lengths, not_null)
    checked = F.when(
        problem.isNotNull(), F.raise_error(F.concat(F.lit(f"{name}: "), problem))
    ).otherwise(F.col(guard))
    return typed.select(
        [checked.cast(schema[guard].dataType).alias(guard) if c == guard else F.col(c) for c in typed.columns]
    )


def violations(df: DataFrame, key: Sequence[str], max_lengths: Mapping[str, int]) -> DataFrame:
    """One row per key and too-long field: ``field`` and its ``length``."""
    parts = [
        df.where(F.length(c) > n).select(
            *key, F.lit(c).alias("field"), F.length(c).cast("int").alias("length")
        )
        for c, n in max_lengths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
