"""Document-level views: names, statuses, folder links, projects and attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultlens.functions.designations import designation, related_pattern
from vaultlens.functions.matching import matches, name_equals
from vaultlens.operators.filters import exclude_names, live, match_template
from vaultlens.operators.folders import anchor_folder_id, in_folders, project_level, project_links
from vaultlens.operators.lookups import attribute_id, attribute_values, matching_statuses
from vaultlens.operators.staging import violations
from vaultlens.plans.vault_sql import (
    DESIGNER_CTE,
    PROJECT_LEVEL_CTE,
    PROJECT_LINKS_CTE,
    attribute_cte,
    with_ctes,
)
from vaultlens.settings import (
    CHECKER_ATTRIBUTE,
    COMPANION_TEMPLATE,
    CORRECTION_EXCLUSIONS,
    CORRECTION_STATUS,
    DESIGNER_ATTRIBUTE,
    PROJECTS_ANCHOR,
    STAGING_WIDTHS,
    TITLE_ATTRIBUTE,
)
from vaultlens.sources.vault import Vault


def live_documents(vault: Vault) -> DataFrame:
    """Documents not marked deleted, all columns unchanged."""
    return live(vault.documents)


def name_match(vault: Vault, pattern: str = "%сб%.slddrw") -> DataFrame:
    """Documents (deleted included) whose whole name is LIKE ``pattern``, case-insensitive."""
    return vault.documents.where(matches("filename", pattern)).select("document_id", "filename")


def filename_exclusions(vault: Vault, exclude: tuple[str, ...] = CORRECTION_EXCLUSIONS) -> DataFrame:
    """Documents (deleted included) whose names survive the overdue report's exclusions."""
    return exclude_names(vault.documents, "filename", exclude).select("document_id", "filename")


def filename_template(vault: Vault, template: str = COMPANION_TEMPLATE) -> DataFrame:
    """Documents (deleted included) whose whole name fits the companion template, with
    their designation."""
    return match_template(vault.documents, "filename", template).select(
        "document_id", "filename", designation("filename").alias("designation")
    )


def designation_keys(vault: Vault) -> DataFrame:
    """Every document's designation: the first 21 characters of its name, case kept."""
    return vault.documents.select("document_id", "filename", designation("filename").alias("designation"))


def drawing_patterns(vault: Vault, template: str = COMPANION_TEMPLATE) -> DataFrame:
    """For every document fitting the companion template, the LIKE pattern of its drawings."""
    return match_template(vault.documents, "filename", template).select(
        "document_id", related_pattern("filename").alias("drawing_pattern")
    )


def status_semi_join(vault: Vault, pattern: str = CORRECTION_STATUS) -> DataFrame:
    """Documents (deleted included) whose current status is an enabled correction status."""
    statuses = matching_statuses(vault.statuses, pattern).select(
        "status_id", F.col("name").alias("status_name")
    )
    return vault.documents.select("document_id", "status_id").join(statuses, "status_id").select(
        "document_id", "status_id", "status_name"
    )


def document_folders(vault: Vault) -> DataFrame:
    """Every folder link of every existing document."""
    return in_folders(vault.documents, vault.doc_folders).select(
        "document_id", "folder_id", "filename", "deleted"
    )


def ancestor_at_level(vault: Vault, anchor: str = PROJECTS_ANCHOR) -> DataFrame:
    """Every folder link rolled up to its project (the folder's ancestor at the project
    level), with the project's name and deleted flag."""
    level = project_level(vault.folders, vault.folder_tree, anchor)
    return project_links(vault.doc_folders, vault.folder_tree, vault.folders, level).select(
        "document_id", "folder_id", "project_id", "project_name", "project_deleted"
    )


def attribute_id_lookup(vault: Vault, name: str = DESIGNER_ATTRIBUTE) -> DataFrame:
    """One row: the id of attribute ``name`` (NULL when unknown); fails when the name is
    ambiguous."""
    found = vault.variables.where(name_equals("name", name))
    return found.agg(
        F.when(
            F.count(F.lit(1)) > 1,
            F.raise_error(F.lit(f"attribute {name!r} matches more than one attribute")),
        )
        .otherwise(F.max("variable_id"))
        .cast("int")
        .alias("variable_id")
    )


def project_level_lookup(vault: Vault, anchor: str = PROJECTS_ANCHOR) -> DataFrame:
    """One row: the level at which projects sit (NULL without an anchor folder); fails when
    two live folders carry the anchor's name."""
    anchor_id = anchor_folder_id(vault.folders, anchor)
    return vault.folder_tree.where(F.col("folder_id") == anchor_id).agg(
        (F.max("level") + 1).cast("int").alias("level")
    )


def document_attribute(vault: Vault, name: str = DESIGNER_ATTRIBUTE, alias: str = "designer") -> DataFrame:
    """Every document with its value of attribute ``name`` (NULL when it has none)."""
    values = attribute_values(vault.variable_values, vault.variables, name, alias)
    return vault.documents.select("document_id").join(values, "document_id", "left")


def document_attributes_wide(
    vault: Vault,
    names: tuple[tuple[str, str], ...] = (
        ("designer", DESIGNER_ATTRIBUTE),
        ("checker", CHECKER_ATTRIBUTE),
        ("title", TITLE_ATTRIBUTE),
    ),
) -> DataFrame:
    """Every document with several attributes side by side.

    One pass over the attribute values: each column is a conditional max over
    ``(rev_nr, value)`` structs, so all attributes share a single grouped shuffle.
    """
    ids = {alias: attribute_id(vault.variables, name) for alias, name in names}
    wanted = F.lit(False)
    for var_id in ids.values():
        wanted = wanted | (F.col("variable_id") == var_id)
    picked = vault.variable_values.where(
        wanted & F.col("value").isNotNull() & (F.col("value") != "")
    )
    aggs = [
        F.max(F.when(F.col("variable_id") == var_id, F.struct("rev_nr", "value")))
        .getField("value")
        .alias(alias)
        for alias, var_id in ids.items()
    ]
    wide = picked.groupBy("document_id").agg(*aggs)
    return vault.documents.select("document_id").join(wide, "document_id", "left")


def documents_without_folder(vault: Vault) -> DataFrame:
    """Live documents that no folder shows (links to unknown folders still count)."""
    return live(vault.documents).join(vault.doc_folders.select("document_id"), "document_id", "left_anti").select(
        "document_id", "filename"
    )


def documents_outside_projects(vault: Vault, anchor: str = PROJECTS_ANCHOR) -> DataFrame:
    """Live linked documents none of whose folders reaches the project level."""
    level = project_level(vault.folders, vault.folder_tree, anchor)
    at_level = vault.folder_tree.where(F.col("level") == level).select("folder_id").distinct().withColumn(
        "reaches", F.lit(1)
    )
    per_doc = (
        vault.doc_folders.select("document_id", "folder_id")
        .join(at_level, "folder_id", "left")
        .groupBy("document_id")
        .agg(F.count(F.lit(1)).alias("links"), F.max("reaches").alias("reaches"))
        .where(F.col("reaches").isNull())
    )
    return live(vault.documents).join(per_doc, "document_id").select("document_id", "filename", "links")


def duplicate_filenames(vault: Vault) -> DataFrame:
    """Groups of live documents whose names coincide ignoring case and trailing spaces."""
    keyed = live(vault.documents).select("document_id", F.lower(F.rtrim("filename")).alias("name_key"))
    return (
        keyed.groupBy("name_key")
        .agg(F.count(F.lit(1)).alias("documents"), F.min("document_id").alias("min_document_id"))
        .where(F.col("documents") >= 2)
    )


def staging_violations(vault: Vault, attribute: str = DESIGNER_ATTRIBUTE) -> DataFrame:
    """Documents whose designer (over 100 characters) or name (over 255) would not fit the
    outdated-drawings staging table."""
    docs = vault.documents.select("document_id", "filename").join(
        attribute_values(vault.variable_values, vault.variables, attribute, "designer"),
        "document_id",
        "left",
    )
    widths = {"designer": STAGING_WIDTHS["designer"], "filename": STAGING_WIDTHS["filename"]}
    return violations(docs, ["document_id"], widths)


def status_counts_by_project(vault: Vault, anchor: str = PROJECTS_ANCHOR) -> DataFrame:
    """Live documents per project and workflow status (NULL status for unknown ids)."""
    level = project_level(vault.folders, vault.folder_tree, anchor)
    links = project_links(vault.doc_folders, vault.folder_tree, vault.folders, level)
    docs = live(vault.documents).select("document_id", "status_id").join(
        vault.statuses.select("status_id", F.col("name").alias("status_name")), "status_id", "left"
    )
    placed = links.select("document_id", "project_id", "project_name").join(docs, "document_id")
    return placed.groupBy("project_id", "project_name", "status_name").agg(
        F.count_distinct("document_id").alias("documents")
    ).select("project_id", "project_name", "status_name", "documents")


def project_file_counts(vault: Vault, anchor: str = PROJECTS_ANCHOR) -> DataFrame:
    """Per project: distinct live and deleted documents and the number of links."""
    level = project_level(vault.folders, vault.folder_tree, anchor)
    links = project_links(vault.doc_folders, vault.folder_tree, vault.folders, level)
    rows = links.join(vault.documents.select("document_id", "deleted"), "document_id")
    return rows.groupBy("project_id", "project_name").agg(
        F.count_distinct(F.when(F.col("deleted") == 0, F.col("document_id"))).alias("live_documents"),
        F.count_distinct(F.when(F.col("deleted") == 1, F.col("document_id"))).alias("deleted_documents"),
        F.count(F.lit(1)).alias("links"),
    )


# The same results as plain SQL over the vault tables, for the tests' independent check.

LIVE_DOCUMENTS_SQL = "SELECT document_id, filename, status_id, deleted FROM v_documents WHERE deleted = 0\n"

NAME_MATCH_SQL = "SELECT document_id, filename FROM v_documents WHERE lower(filename) LIKE '%сб%.slddrw'\n"

FILENAME_EXCLUSIONS_SQL = """SELECT document_id, filename
FROM v_documents
WHERE lower(filename) NOT LIKE '%^игт.%'
  AND lower(filename) NOT LIKE 'элемент%'
  AND lower(filename) NOT LIKE 'sheet%'
  AND lower(filename) NOT LIKE '%^копия%'
"""

FILENAME_TEMPLATE_SQL = r"""SELECT document_id, filename, substr(filename, 1, 21) AS designation
FROM v_documents
WHERE regexp_full_match(filename, '(?is)ИГТ\.[0-9]{6}\.[0-9]{3}\.[0-9]{2}\.[0-9]{3}И1.*\.docx')
"""

DESIGNATION_KEY_SQL = "SELECT document_id, filename, substr(filename, 1, 21) AS designation FROM v_documents\n"

DRAWING_PATTERN_SQL = r"""SELECT document_id, substr(filename, 1, 21) || 'СБ%.slddrw' AS drawing_pattern
FROM v_documents
WHERE regexp_full_match(filename, '(?is)ИГТ\.[0-9]{6}\.[0-9]{3}\.[0-9]{2}\.[0-9]{3}И1.*\.docx')
"""

STATUS_SEMI_JOIN_SQL = """SELECT d.document_id, d.status_id, s.name AS status_name
FROM v_documents d
JOIN v_statuses s ON s.status_id = d.status_id
WHERE s.enabled = 1 AND lower(s.name) LIKE '%корректировка%'
"""

DOCUMENT_FOLDERS_SQL = """SELECT d.document_id, l.folder_id, d.filename, d.deleted
FROM v_documents d JOIN v_doc_folders l ON l.document_id = d.document_id
"""

ANCESTOR_AT_LEVEL_SQL = with_ctes(PROJECT_LEVEL_CTE, PROJECT_LINKS_CTE) + (
    "SELECT document_id, folder_id, project_id, project_name, project_deleted FROM project_links\n"
)

ATTRIBUTE_ID_LOOKUP_SQL = f"""SELECT (
    SELECT variable_id FROM v_variables WHERE lower(rtrim(name)) = lower('{DESIGNER_ATTRIBUTE}')
) AS variable_id
"""

PROJECT_LEVEL_SQL = with_ctes(PROJECT_LEVEL_CTE) + "SELECT level FROM project_level\n"

DOCUMENT_ATTRIBUTE_SQL = with_ctes(DESIGNER_CTE) + """SELECT d.document_id, g.value AS designer
FROM v_documents d LEFT JOIN designer g ON g.document_id = d.document_id
"""

DOCUMENT_ATTRIBUTES_WIDE_SQL = with_ctes(
    DESIGNER_CTE, attribute_cte("checker", CHECKER_ATTRIBUTE), attribute_cte("title", TITLE_ATTRIBUTE)
) + """SELECT d.document_id, g.value AS designer, c.value AS checker, t.value AS title
FROM v_documents d
LEFT JOIN designer g ON g.document_id = d.document_id
LEFT JOIN checker c ON c.document_id = d.document_id
LEFT JOIN title t ON t.document_id = d.document_id
"""

DOCUMENTS_WITHOUT_FOLDER_SQL = """SELECT d.document_id, d.filename
FROM v_documents d
WHERE d.deleted = 0 AND NOT EXISTS (SELECT 1 FROM v_doc_folders l WHERE l.document_id = d.document_id)
"""

DOCUMENTS_OUTSIDE_PROJECTS_SQL = with_ctes(PROJECT_LEVEL_CTE) + """SELECT d.document_id, d.filename, count(*) AS links
FROM v_documents d
JOIN v_doc_folders l ON l.document_id = d.document_id
WHERE d.deleted = 0
GROUP BY d.document_id, d.filename
HAVING count(*) FILTER (WHERE l.folder_id IN (
    SELECT folder_id FROM v_folder_tree WHERE level = (SELECT level FROM project_level))) = 0
"""

DUPLICATE_FILENAMES_SQL = """SELECT rtrim(lower(filename), ' ') AS name_key, count(*) AS documents,
       min(document_id) AS min_document_id
FROM v_documents
WHERE deleted = 0
GROUP BY rtrim(lower(filename), ' ')
HAVING count(*) >= 2
"""

STAGING_VIOLATIONS_SQL = with_ctes(DESIGNER_CTE) + """SELECT document_id, 'designer' AS field, CAST(length(value) AS INTEGER) AS length
FROM designer
WHERE length(value) > 100 AND document_id IN (SELECT document_id FROM v_documents)
UNION ALL
SELECT document_id, 'filename' AS field, CAST(length(filename) AS INTEGER) AS length
FROM v_documents
WHERE length(filename) > 255
"""

STATUS_COUNTS_BY_PROJECT_SQL = with_ctes(PROJECT_LEVEL_CTE, PROJECT_LINKS_CTE) + """SELECT pl.project_id, pl.project_name, s.name AS status_name, count(DISTINCT d.document_id) AS documents
FROM project_links pl
JOIN v_documents d ON d.document_id = pl.document_id
LEFT JOIN v_statuses s ON s.status_id = d.status_id
WHERE d.deleted = 0
GROUP BY pl.project_id, pl.project_name, s.name
"""

PROJECT_FILE_COUNTS_SQL = with_ctes(PROJECT_LEVEL_CTE, PROJECT_LINKS_CTE) + """SELECT pl.project_id, pl.project_name,
       count(DISTINCT d.document_id) FILTER (WHERE d.deleted = 0) AS live_documents,
       count(DISTINCT d.document_id) FILTER (WHERE d.deleted = 1) AS deleted_documents,
       count(*) AS links
FROM project_links pl
JOIN v_documents d ON d.document_id = pl.document_id
GROUP BY pl.project_id, pl.project_name
"""
