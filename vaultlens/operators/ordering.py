"""Report order and row positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultlens.sources.workspace import materialize


def with_position(df: DataFrame, order: Sequence[Column], name: str = "Position", kind: str = "int") -> DataFrame:
    """``df`` with ``name`` = 1..n in ``order`` (which must be a total order), computed
    without pulling all rows into one task. Tables beyond 2**31 rows need ``kind`` "long".

    The rows are range-partitioned and sorted by ``order`` and written once to the
    checkpoint folder; each row's id encodes its partition and its index within it. Only
    the per-partition row counts (one row per partition) are then prefix-summed, and each
    row's position is its partition's offset plus its index.
    """
    row_id = "__row_id"
    part = "__part"
    sorted_rows = materialize(
        df.orderBy(*order).withColumn(row_id, F.monotonically_increasing_id())
    ).withColumn(part, F.shiftright(F.col(row_id), 33))
    counts = sorted_rows.groupBy(part).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        part,
        (F.sum("__n").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    )
    local_index = F.col(row_id) - F.shiftleft(F.col(part), 33)
    return (
        sorted_rows.join(F.broadcast(offsets), part)
        .withColumn(name, (F.coalesce(F.col("__offset"), F.lit(0)) + local_index + 1).cast(kind))
        .drop(row_id, part, "__offset")
    )
