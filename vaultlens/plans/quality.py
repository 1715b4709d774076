"""Data-quality jobs: table sizes, dangling references and a cleaned, quarantined load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultlens.sources.vault import TABLES, Vault, row_counts
from vaultlens.sources.workspace import materialize, release

# Tables whose rows refer to a document, and the history tables whose repeated rows a
# clean load drops.
DOCUMENT_CHILDREN = ("v_transitions", "v_user_revs", "v_revisions", "v_variable_values", "v_doc_folders")
HISTORY_TABLES = ("v_transitions", "v_user_revs", "v_revisions", "v_variable_values")


def vault_scan(vault: Vault) -> DataFrame:
    """One row per vault table with the number of rows read."""
    return row_counts(vault)


def _count_missing(rows: DataFrame, col: str, known: DataFrame, known_col: str, check: str) -> DataFrame:
    ids = known.select(F.col(known_col).alias(col))
    bad = rows.where(F.col(col).isNotNull()).join(ids, col, "left_anti")
    return bad.agg(F.count(F.lit(1)).alias("bad_rows")).select(F.lit(check).alias("check"), "bad_rows")


def vault_integrity_check(vault: Vault) -> DataFrame:
    """Rows referring to a document, folder, user or status that does not exist.

    Each check is an anti-join counted in a global aggregate; all eleven are combined into
    one job, and each always yields a row (0 when clean).
    """
    docs, folders, users = vault.documents, vault.folders, vault.users
    tree = vault.folder_tree
    folder_ids = folders.select(F.col("folder_id").alias("fid"))
    tree_bad = (
        tree.join(folder_ids.withColumnRenamed("fid", "ancestor_id").withColumn("a_ok", F.lit(1)), "ancestor_id", "left")
        .join(folder_ids.withColumnRenamed("fid", "folder_id").withColumn("f_ok", F.lit(1)), "folder_id", "left")
        .where(F.col("a_ok").isNull() | F.col("f_ok").isNull())
        .agg(F.count(F.lit(1)).alias("bad_rows"))
        .select(F.lit("tree_unknown_folder").alias("check"), "bad_rows")
    )
    parts = [
        _count_missing(vault.transitions, "document_id", docs, "document_id", "transitions_unknown_document"),
        _count_missing(vault.user_revs, "document_id", docs, "document_id", "user_revs_unknown_document"),
        _count_missing(vault.revisions, "document_id", docs, "document_id", "revisions_unknown_document"),
        _count_missing(vault.variable_values, "document_id", docs, "document_id", "values_unknown_document"),
        _count_missing(vault.doc_folders, "document_id", docs, "document_id", "doc_folders_unknown_document"),
        _count_missing(vault.doc_folders, "folder_id", folders, "folder_id", "doc_folders_unknown_folder"),
        tree_bad,
        _count_missing(folders.select("parent_id"), "parent_id", folders, "folder_id", "folders_unknown_parent"),
        _count_missing(vault.revisions, "user_id", users, "user_id", "revisions_unknown_user"),
        _count_missing(vault.transitions, "user_id", users, "user_id", "transitions_unknown_user"),
        _count_missing(docs, "status_id", vault.statuses, "status_id", "documents_unknown_status"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_unknown(vault: Vault, table: str) -> DataFrame:
    """Rows of a table that refers to documents, with whether their document, or the folder of a
    folder link, is ``unknown``."""
    rows = vault.table(table)
    documents = vault.documents.select("document_id", F.lit(True).alias("has_document"))
    found = rows.join(documents, "document_id", "left")
    unknown = F.col("has_document").isNull()
    if table == "v_doc_folders":
        found = found.join(vault.folders.select("folder_id", F.lit(True).alias("has_folder")), "folder_id", "left")
        unknown = unknown | F.col("has_folder").isNull()
    return found.select(*rows.columns, unknown.alias("unknown"))


def clean_load(vault: Vault, output: str) -> DataFrame:
    """Write a clean copy of every table to ``output/clean/<table>`` and the quarantined
    rows (as JSON, with their table name) to ``output/quarantine``, replacing earlier
    outputs. Returns per table the rows kept, quarantined and dropped as repeats.

    Rows that refer to an unknown document or folder are quarantined; repeated rows of the
    history tables are dropped from the clean rows. Each table is joined to the documents once.
    """
    spark = vault.documents.sparkSession
    checked = {table: materialize(with_unknown(vault, table)) for table in DOCUMENT_CHILDREN}
    for table in TABLES:
        clean = checked[table].where("not unknown").drop("unknown") if table in checked else vault.table(table)
        clean = clean.distinct() if table in HISTORY_TABLES else clean
        clean.write.mode("overwrite").parquet(f"{output}/clean/{table}")
    bad = [
        rows.where("unknown").select(F.lit(table).alias("table_name"), F.to_json(F.struct(*rows.drop("unknown").columns)).alias("row"))
        for table, rows in checked.items()
    ]
    quarantine = reduce(DataFrame.unionByName, bad)
    quarantine.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("table_name").parquet(f"{output}/quarantine")
    for rows in checked.values():
        release(rows)
    written_bad = (
        spark.read.schema("row string, table_name string")
        .parquet(f"{output}/quarantine")
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("quarantined"))
    )
    counts = []
    for table in TABLES:
        kept = spark.read.parquet(f"{output}/clean/{table}").agg(F.count(F.lit(1)).alias("kept"))
        counts.append(kept.select(F.lit(table).alias("table_name"), "kept"))
    return (
        row_counts(vault).join(reduce(DataFrame.unionByName, counts), "table_name")
        .join(written_bad, "table_name", "left")
        .select(
            "table_name",
            "kept",
            F.coalesce("quarantined", F.lit(0)).cast("long").alias("quarantined"),
            (F.col("row_count") - F.col("kept") - F.coalesce("quarantined", F.lit(0))).cast("long").alias("dropped_repeats"),
        )
    )


# The same results as plain SQL over the vault tables, for the tests' independent check.
VAULT_SCAN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in TABLES
) + "\n"

_REFERENCE_CHECKS = (
    ("transitions_unknown_document", "v_transitions", "document_id", "v_documents", "document_id"),
    ("user_revs_unknown_document", "v_user_revs", "document_id", "v_documents", "document_id"),
    ("revisions_unknown_document", "v_revisions", "document_id", "v_documents", "document_id"),
    ("values_unknown_document", "v_variable_values", "document_id", "v_documents", "document_id"),
    ("doc_folders_unknown_document", "v_doc_folders", "document_id", "v_documents", "document_id"),
    ("doc_folders_unknown_folder", "v_doc_folders", "folder_id", "v_folders", "folder_id"),
    ("folders_unknown_parent", "v_folders", "parent_id", "v_folders", "folder_id"),
    ("revisions_unknown_user", "v_revisions", "user_id", "v_users", "user_id"),
    ("transitions_unknown_user", "v_transitions", "user_id", "v_users", "user_id"),
    ("documents_unknown_status", "v_documents", "status_id", "v_statuses", "status_id"),
)

VAULT_INTEGRITY_CHECK_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{check}' AS check, count(*) AS bad_rows FROM {table} t\n"
        f"WHERE t.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {ref} r WHERE r.{ref_col} = t.{col})"
        for check, table, col, ref, ref_col in _REFERENCE_CHECKS
    ]
    + [
        "SELECT 'tree_unknown_folder' AS check, count(*) AS bad_rows FROM v_folder_tree t\n"
        "WHERE t.ancestor_id NOT IN (SELECT folder_id FROM v_folders)\n"
        "   OR t.folder_id NOT IN (SELECT folder_id FROM v_folders)"
    ]
) + "\n"


def _clean_load_part(table: str) -> str:
    checks = []
    if table in DOCUMENT_CHILDREN:
        checks.append("t.document_id NOT IN (SELECT document_id FROM v_documents)")
    if table == "v_doc_folders":
        checks.append("t.folder_id NOT IN (SELECT folder_id FROM v_folders)")
    bad = " OR ".join(checks) or "false"
    distinct = "DISTINCT " if table in HISTORY_TABLES else ""
    good = f"(SELECT count(*) FROM (SELECT {distinct}* FROM {table} t WHERE NOT ({bad})) g)"
    return (
        f"SELECT '{table}' AS table_name, {good} AS kept,\n"
        f"       (SELECT count(*) FROM {table} t WHERE {bad}) AS quarantined,\n"
        f"       (SELECT count(*) FROM {table} t WHERE NOT ({bad})) - {good} AS dropped_repeats"
    )


VAULT_CLEAN_LOAD_SQL = "\nUNION ALL\n".join(_clean_load_part(t) for t in TABLES) + "\n"
