"""Running totals over time, computed a day at a time.

A window over a whole key would bring all of a busy file's or project's events into one task. Here each day is
sorted on its own, and only one row per key and day carries the total on to the next days.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _running(events: DataFrame, keys: Sequence[str], time: str, value: str, total: Callable, join: Callable) -> DataFrame:
    events = events.withColumn("_day", F.to_date(time))
    days = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy(*keys, "_day").agg(total(value).alias("_total")).select(*keys, "_day", total("_total").over(days).alias("_carried"))
    day = Window.partitionBy(*keys, "_day").orderBy(time)
    now, earlier = day.rowsBetween(Window.unboundedPreceding, 0), day.rowsBetween(Window.unboundedPreceding, -1)
    within = events.withColumns({"_now": total(value).over(now), "_earlier": total(value).over(earlier)})
    both = {f"{value}_now": join("_carried", "_now"), f"{value}_before": join("_carried", "_earlier")}
    return within.join(carried, [*keys, "_day"]).withColumns(both).drop("_day", "_carried", "_now", "_earlier")


def running_max(events: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """Add ``<value>_now`` and ``<value>_before``: the greatest ``value`` of the key until this time, with and
    without this row. ``keys`` and ``time`` are never NULL and identify a row. NULL values are passed over."""
    return _running(events, keys, time, value, F.max, F.greatest)


def running_sum(events: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """Like :func:`running_max` with sums, 0 where there is nothing to add."""

    def join(carried: str, within: str) -> Column:
        return F.coalesce(carried, F.lit(0)) + F.coalesce(within, F.lit(0))

    return _running(events, keys, time, value, F.sum, join)
