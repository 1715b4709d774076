"""The folder hierarchy rebuilt from direct parent links: paths, depths and ancestry.

Parent links are followed upward one level per round: each round joins the still-open
chains with the folder table once, so the number of rounds is the depth of the deepest
folder, and each round's chains are written to the checkpoint folder so lineage stays
short. A chain ends at the root (NULL parent), at an unknown parent id, or when it comes
back to a folder it already passed (a loop); only chains ending at the root are valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultlens.sources.vault import Vault
from vaultlens.sources.workspace import materialize


def walk_to_root(folders: DataFrame) -> DataFrame:
    """Every folder with ``chain`` (its ids from itself up to the root) and ``names`` (their
    names in the same order); both NULL when the chain is broken or loops."""
    nodes = folders.select("folder_id", "name", "parent_id")
    frontier = materialize(
        nodes.select(
            "folder_id",
            F.array("folder_id").alias("chain"),
            F.array("name").alias("names"),
            F.col("parent_id").alias("next_id"),
        )
    )
    parents = nodes.select(
        F.col("folder_id").alias("next_id"),
        F.col("name").alias("next_name"),
        F.col("parent_id").alias("next_parent"),
        F.lit(True).alias("known"),
    )
    finished = []
    while True:
        finished.append(frontier.where(F.col("next_id").isNull()).select("folder_id", "chain", "names"))
        open_chains = frontier.where(
            F.col("next_id").isNotNull() & ~F.array_contains("chain", F.col("next_id"))
        )
        stepped = open_chains.join(parents, "next_id", "left").where(F.col("known"))
        frontier = materialize(
            stepped.select(
                "folder_id",
                F.concat("chain", F.array("next_id")).alias("chain"),
                F.concat("names", F.array("next_name")).alias("names"),
                F.col("next_parent").alias("next_id"),
            )
        )
        if frontier.isEmpty():
            break
    valid = finished[0]
    for part in finished[1:]:
        valid = valid.unionByName(part)
    return nodes.select("folder_id").join(valid, "folder_id", "left")


def folder_paths(vault: Vault) -> DataFrame:
    """Every folder's depth (root 0) and path of names from the root, joined with '/'."""
    walked = walk_to_root(vault.folders)
    return walked.select(
        "folder_id",
        (F.size("chain") - 1).cast("int").alias("depth"),
        F.array_join(F.reverse("names"), "/").alias("path"),
    ).select(
        "folder_id",
        F.when(F.col("path").isNotNull(), F.col("depth")).alias("depth"),
        "path",
    )


def folder_tree_closure(vault: Vault) -> DataFrame:
    """The ancestry table derived from parent links: one row per folder and each of its
    ancestors (itself included), with the ancestor's depth as ``level``."""
    walked = walk_to_root(vault.folders).where(F.col("chain").isNotNull())
    return walked.select(
        "folder_id", (F.size("chain") - 1).alias("depth"), F.posexplode("chain").alias("pos", "ancestor_id")
    ).select("ancestor_id", "folder_id", (F.col("depth") - F.col("pos")).cast("int").alias("level"))


def folder_tree_consistency(vault: Vault) -> DataFrame:
    """Rows only in the derived ancestry (``missing``) or only in the stored one (``extra``)."""
    derived = folder_tree_closure(vault)
    stored = vault.folder_tree.select("ancestor_id", "folder_id", "level")
    missing = derived.subtract(stored).withColumn("side", F.lit("missing"))
    extra = stored.subtract(derived).withColumn("side", F.lit("extra"))
    return missing.unionByName(extra)


# The same results as plain SQL over the vault tables, for the tests' independent check:
# a recursive walk from every folder up its parent links.
_WALK_CTE = """walk(folder_id, node, next_id, steps, path, seen) AS (
    SELECT folder_id, folder_id, parent_id, 0, name, [folder_id]
    FROM v_folders
    UNION ALL
    SELECT w.folder_id, f.folder_id, f.parent_id, w.steps + 1, f.name || '/' || w.path,
           list_append(w.seen, f.folder_id)
    FROM walk w JOIN v_folders f ON f.folder_id = w.next_id
    WHERE NOT list_contains(w.seen, f.folder_id)
)"""

_ROOTED_CTE = """rooted AS (
    SELECT folder_id, steps AS depth, path FROM walk WHERE next_id IS NULL
)"""

FOLDER_PATHS_SQL = "WITH RECURSIVE " + _WALK_CTE + ",\n" + _ROOTED_CTE + """
SELECT f.folder_id, CAST(r.depth AS INTEGER) AS depth, r.path
FROM v_folders f LEFT JOIN rooted r ON r.folder_id = f.folder_id
"""

_CLOSURE_SELECT = """SELECT w.node AS ancestor_id, w.folder_id, CAST(r.depth - w.steps AS INTEGER) AS level
FROM walk w JOIN rooted r ON r.folder_id = w.folder_id
"""

FOLDER_TREE_CLOSURE_SQL = "WITH RECURSIVE " + _WALK_CTE + ",\n" + _ROOTED_CTE + "\n" + _CLOSURE_SELECT

FOLDER_TREE_CONSISTENCY_SQL = "WITH RECURSIVE " + _WALK_CTE + ",\n" + _ROOTED_CTE + f""",
derived AS (
{_CLOSURE_SELECT})
(SELECT ancestor_id, folder_id, level, 'missing' AS side FROM (
    SELECT * FROM derived EXCEPT SELECT ancestor_id, folder_id, level FROM v_folder_tree) m)
UNION ALL
(SELECT ancestor_id, folder_id, level, 'extra' AS side FROM (
    SELECT ancestor_id, folder_id, level FROM v_folder_tree EXCEPT SELECT * FROM derived) e)
"""
