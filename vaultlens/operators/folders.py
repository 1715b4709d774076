"""Folder links, the folder hierarchy and the project level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultlens.settings import PROJECTS_ANCHOR


def in_folders(docs: DataFrame, doc_folders: DataFrame) -> DataFrame:
    """One row per folder link of each document (inner join on ``document_id``)."""
    return docs.join(doc_folders.select("document_id", "folder_id"), "document_id")


def anchor_folder_id(folders: DataFrame, anchor: str = PROJECTS_ANCHOR) -> Column:
    """Id of the live folder whose whole name is ``anchor`` (case-insensitive).

    A scalar subquery: NULL when there is none, an error when two or more qualify.
    """
    found = folders.where((F.col("deleted") == 0) & (F.lower("name") == F.lower(F.lit(anchor))))
    return found.select("folder_id").scalar()


def project_level(folders: DataFrame, tree: DataFrame, anchor: str = PROJECTS_ANCHOR) -> Column:
    """The level at which projects sit: one more than the anchor's greatest level in the
    ancestry table. A scalar subquery evaluated once per query; NULL without an anchor."""
    anchor_id = anchor_folder_id(folders, anchor)
    return tree.where(F.col("folder_id") == anchor_id).agg(
        (F.max("level") + 1).cast("int").alias("level")
    ).scalar()


def ancestors_at_level(tree: DataFrame, level: Column) -> DataFrame:
    """``(folder_id, project_id)`` pairs: each folder's ancestor at ``level``."""
    return tree.where(F.col("level") == level).select(
        "folder_id", F.col("ancestor_id").alias("project_id")
    )


def ancestor_at_level(df: DataFrame, tree: DataFrame, folders: DataFrame, level: Column) -> DataFrame:
    """Roll each row's ``folder_id`` up to its ancestor at ``level``, adding ``project_id``,
    ``project_name`` and ``project_deleted``. Rows whose folder has no such ancestor, or
    whose ancestor is not a known folder, drop out; deleted projects are kept.

    Folders get their project's name first, so the rows themselves are joined once, by folder."""
    names = folders.select(
        F.col("folder_id").alias("project_id"),
        F.col("name").alias("project_name"),
        F.col("deleted").alias("project_deleted"),
    )
    return df.join(ancestors_at_level(tree, level).join(names, "project_id"), "folder_id")


def project_links(doc_folders: DataFrame, tree: DataFrame, folders: DataFrame, level: Column) -> DataFrame:
    """Every folder link rolled up to its project."""
    return ancestor_at_level(doc_folders.select("document_id", "folder_id"), tree, folders, level)
