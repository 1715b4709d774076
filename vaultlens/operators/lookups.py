"""Lookups: statuses, named attributes, and the newest drawing of each designation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultlens.functions.designations import designation_key, name_remainder
from vaultlens.functions.matching import full_match, matches, name_equals
from vaultlens.operators.filters import live
from vaultlens.operators.history import last_revision
from vaultlens.settings import CORRECTION_STATUS, DESIGNATION_LENGTH, DRAWING_SUFFIX_REGEX


def lookup_scalar(df: DataFrame, predicate: Column, column: str) -> Column:
    """``column`` of the single row of ``df`` matching ``predicate``, as a scalar subquery.

    NULL when no row matches; evaluating it fails when two or more rows match.
    """
    return df.where(predicate).select(column).scalar()


def attribute_id(variables: DataFrame, name: str) -> Column:
    """Id of the attribute called ``name`` (case and trailing spaces ignored)."""
    return lookup_scalar(variables, name_equals("name", name), "variable_id")


def matching_statuses(statuses: DataFrame, pattern: str = CORRECTION_STATUS) -> DataFrame:
    """Enabled statuses whose name is LIKE ``pattern`` (case-insensitive)."""
    return statuses.where((F.col("enabled") == 1) & matches("name", pattern))


def in_status(docs: DataFrame, statuses: DataFrame, pattern: str = CORRECTION_STATUS) -> DataFrame:
    """``docs`` whose current ``status_id`` is an enabled status matching ``pattern``.

    A semi-join against the handful of matching statuses; Spark broadcasts that side when
    its measured size is under the broadcast threshold and shuffles otherwise.
    """
    return docs.join(matching_statuses(statuses, pattern).select("status_id"), "status_id", "left_semi")


def attribute_values(values: DataFrame, variables: DataFrame, name: str, alias: str) -> DataFrame:
    """``(document_id, alias)``: each document's value of attribute ``name``.

    Only non-NULL, non-empty values count. The value of the greatest revision wins, ties
    broken by the greatest value (code-point order); it is returned as stored. The
    aggregate is a max over ``(rev_nr, value)`` structs, combined map-side, so documents
    with very many values do not pile up in one task.
    """
    var_id = attribute_id(variables, name)
    picked = values.where(
        (F.col("variable_id") == var_id) & F.col("value").isNotNull() & (F.col("value") != "")
    )
    return picked.groupBy("document_id").agg(
        F.max(F.struct("rev_nr", "value")).getField("value").alias(alias)
    )


def with_attribute(df: DataFrame, values: DataFrame, variables: DataFrame, name: str, alias: str) -> DataFrame:
    """``df`` with the attribute ``name`` of each row's document as column ``alias``."""
    return df.join(attribute_values(values, variables, name, alias), "document_id", "left")


def drawings(documents: DataFrame, length: int = DESIGNATION_LENGTH, suffix_regex: str = DRAWING_SUFFIX_REGEX) -> DataFrame:
    """Live assembly drawings with their lower-cased designation as ``designation``.

    A drawing's name is longer than ``length`` characters and what follows its designation
    matches ``suffix_regex`` case-insensitively. Folder, author and caret do not matter.
    """
    return live(documents).where(
        (F.length("filename") > length) & full_match(name_remainder("filename", length), suffix_regex)
    ).select("document_id", "filename", designation_key("filename", length).alias("designation"))


def newest_related(
    documents: DataFrame,
    user_revs: DataFrame,
    length: int = DESIGNATION_LENGTH,
    suffix_regex: str = DRAWING_SUFFIX_REGEX,
) -> DataFrame:
    """Per designation: ``drawings`` (count) and ``drawing_ts``, the newest revision date
    among its live drawings (NULL when none is dated).

    This replaces a pattern search per document (``name LIKE designation + suffix``) with
    one grouped aggregate: the designation is a fixed-width, wildcard-free prefix, so a
    file matches exactly when its lower-cased prefix equals the designation and its
    remainder fits the suffix. Drawings are reduced to one row per designation before any
    join, so the later equi-join cannot fan out.
    """
    dated = drawings(documents, length, suffix_regex).join(
        last_revision(user_revs).select("document_id", "last_ts"), "document_id", "left"
    )
    return dated.groupBy("designation").agg(
        F.count(F.lit(1)).alias("drawings"), F.max("last_ts").alias("drawing_ts")
    )


def fill_from(df: DataFrame, lookup: DataFrame, key: Column, lookup_key: str, column: str) -> DataFrame:
    """Set ``column`` of every row of ``df`` from ``lookup`` (unique on ``lookup_key``),
    matched on ``key``; NULL when nothing matches. No row is added or removed."""
    key_col = "__fill_key"
    right = lookup.select(F.col(lookup_key).alias(key_col), F.col(column).alias("__fill_value"))
    cols = [F.col("__fill_value").alias(c) if c == column else F.col(c) for c in df.columns]
    return df.withColumn(key_col, key).join(right, key_col, "left").select(cols)
