"""History tables: latest rows per key, last revision dates and first-revision authors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Rows holding the greatest non-null ``order`` of their ``keys``, all ties kept.

    Written as ``rank() == 1`` so that Spark inserts a partial group limit before the
    shuffle: each map task keeps only its local top rows per key, so a key holding a large
    share of the history (a change log with millions of moves) is reduced before it reaches
    a single reducer.
    """
    rank_col = "__latest_rank"
    window = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return (
        df.where(F.col(order).isNotNull())
        .withColumn(rank_col, F.rank().over(window))
        .where(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def latest_transitions(transitions: DataFrame) -> DataFrame:
    """Each document's workflow moves with its highest transition number, ties kept."""
    return latest_per_key(transitions, ["document_id"], "transition_nr")


def last_revision(user_revs: DataFrame) -> DataFrame:
    """Per document in ``user_revs``: ``last_ts`` (latest non-null time) and ``revisions``
    (rows, repeats counted). A grouped aggregate, combined map-side before the shuffle."""
    return user_revs.groupBy("document_id").agg(
        F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("revisions")
    )


def with_last_revision(docs: DataFrame, user_revs: DataFrame, alias: str = "last_ts") -> DataFrame:
    """``docs`` with the latest revision date of each document; NULL when it has none."""
    dates = last_revision(user_revs).select("document_id", F.col("last_ts").alias(alias))
    return docs.join(dates, "document_id", "left")


def first_revision_authors(revisions: DataFrame, users: DataFrame, rev_nr: int = 1) -> DataFrame:
    """Distinct documents whose revision ``rev_nr`` was made by a user in ``users``."""
    known = revisions.where(F.col("rev_nr") == rev_nr).join(
        users.select("user_id"), "user_id", "left_semi"
    )
    return known.select("document_id").distinct()


def with_known_author(docs: DataFrame, revisions: DataFrame, users: DataFrame, rev_nr: int = 1) -> DataFrame:
    """``docs`` that have a revision ``rev_nr`` by a known user; an existence test that
    never multiplies rows."""
    known = revisions.where(F.col("rev_nr") == rev_nr).join(
        users.select("user_id"), "user_id", "left_semi"
    )
    return docs.join(known.select("document_id"), "document_id", "left_semi")
