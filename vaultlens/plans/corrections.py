"""Overdue corrections: files left in a correction status for longer than a grace period.

A live file qualifies when its current workflow status is an enabled correction status,
its name is not one of the excluded kinds, and the move carrying its highest transition
number happened more than ``grace_days`` calendar days before the run. The report lists it
once per folder link, rolled up to the project that folder belongs to, with the day of
that move, its age in days and the file's designer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultlens.functions.dates import as_of_column, date_label, days_between, delay
from vaultlens.operators.filters import exclude_names, live
from vaultlens.operators.folders import ancestor_at_level, in_folders, project_level
from vaultlens.operators.history import latest_transitions
from vaultlens.operators.lookups import in_status, with_attribute
from vaultlens.operators.ordering import with_position
from vaultlens.plans.vault_sql import (
    AS_OF_DAY,
    CORRECTION_CANDIDATES_CTE,
    DESIGNER_CTE,
    LATEST_MOVES_CTE,
    PROJECT_LEVEL_CTE,
    PROJECT_LINKS_CTE,
    age_days,
    with_ctes,
)
from vaultlens.settings import (
    CORRECTION_EXCLUSIONS,
    CORRECTION_STATUS,
    DESIGNER_ATTRIBUTE,
    GRACE_DAYS,
    PROJECTS_ANCHOR,
)
from vaultlens.sources.vault import Vault

OVERDUE_COLUMNS = ("FileName", "Date", "Delay", "DocID", "Designer", "FolderID", "ProjID", "ProjName")


def correction_candidates(
    vault: Vault,
    status_like: str = CORRECTION_STATUS,
    exclude: tuple[str, ...] = CORRECTION_EXCLUSIONS,
) -> DataFrame:
    """Live documents in an enabled correction status whose names are not excluded."""
    docs = exclude_names(live(vault.documents), "filename", exclude)
    return in_status(docs, vault.statuses, status_like).select("document_id", "filename")


def report_order() -> list[Column]:
    """Delay, then designer (lower-cased, NULL first), then the ids.

    A total order: a document has one designer, and equal delays mean equal days.
    """
    return [
        F.col("Delay").asc(),
        F.lower("Designer").asc_nulls_first(),
        F.col("DocID").asc(),
        F.col("FolderID").asc(),
        F.col("ProjID").asc(),
    ]


def correction_moves(
    vault: Vault,
    status_like: str = CORRECTION_STATUS,
    exclude: tuple[str, ...] = CORRECTION_EXCLUSIONS,
    anchor: str = PROJECTS_ANCHOR,
    attribute: str = DESIGNER_ATTRIBUTE,
) -> DataFrame:
    """The latest dated moves of the correction candidates, with designer, folder link
    and project: the report's rows before any age test.

    Latest moves are found over the whole history first: the partial group limit keeps
    the shuffle at about one row per document and map task, however skewed the history.
    Everything keyed by document (candidates, latest moves, designer, folder links) then
    joins on the same partitioning before rows are rolled up to projects. An age filter
    applied to the result is pushed below these joins to the latest moves.
    """
    level = project_level(vault.folders, vault.folder_tree, anchor)
    latest = latest_transitions(vault.transitions.select("document_id", "transition_nr", "ts")).where(
        F.col("ts").isNotNull()
    )
    rows = correction_candidates(vault, status_like, exclude).join(latest.drop("transition_nr"), "document_id")
    rows = with_attribute(rows, vault.variable_values, vault.variables, attribute, "designer")
    rows = in_folders(rows, vault.doc_folders)
    return ancestor_at_level(rows, vault.folder_tree, vault.folders, level)


def report_columns(rows: DataFrame, age: Column, grace_days: int) -> list[Column]:
    """The report's eight columns of :func:`correction_moves` rows aged ``age`` days."""
    return [
        F.col("filename").alias("FileName"),
        date_label("ts").alias("Date"),
        delay(age, grace_days).alias("Delay"),
        F.col("document_id").alias("DocID"),
        F.col("designer").alias("Designer"),
        F.col("folder_id").alias("FolderID"),
        F.col("project_id").alias("ProjID"),
        F.col("project_name").alias("ProjName"),
    ]


def overdue_rows(vault: Vault, as_of=None, grace_days: int = GRACE_DAYS, **params) -> DataFrame:
    """The report's columns for every joined row, before duplicates are removed."""
    rows = correction_moves(vault, **params)
    age = days_between("ts", as_of_column(as_of))
    return rows.where(age > grace_days).select(*report_columns(rows, age, grace_days))


def overdue_unordered(vault: Vault, **params) -> DataFrame:
    """The report's distinct rows, in no particular order."""
    return overdue_rows(vault, **params).distinct()


def overdue_corrections(vault: Vault, **params) -> DataFrame:
    """The overdue-corrections report, ordered by delay, then designer.

    Parameters (all keyword): ``as_of`` run time (default: now), ``grace_days``,
    ``status_like``, ``exclude``, ``anchor`` and ``attribute``.
    """
    return overdue_unordered(vault, **params).orderBy(*report_order())


def overdue_with_position(vault: Vault, **params) -> DataFrame:
    """The report with each row's 1-based ``Position`` in the report order."""
    return with_position(overdue_unordered(vault, **params), report_order())


# The report as plain SQL over the vault tables, for the tests' independent check.
def overdue_sql(run_day: str = AS_OF_DAY, grace_days: int = GRACE_DAYS, distinct: bool = True) -> str:
    """The report's rows (unordered) at the run day ``run_day`` (a SQL date literal)."""
    age = age_days("m.ts", run_day)
    return with_ctes(
        DESIGNER_CTE, PROJECT_LEVEL_CTE, PROJECT_LINKS_CTE, LATEST_MOVES_CTE, CORRECTION_CANDIDATES_CTE
    ) + f"""SELECT {"DISTINCT" if distinct else ""}
    c.filename AS FileName,
    strftime(m.ts, '%d.%m.%Y') || '  ' AS Date,
    CASE WHEN {age} - {grace_days} IN (0, -1) THEN 1 ELSE {age} END AS Delay,
    c.document_id AS DocID,
    g.value AS Designer,
    pl.folder_id AS FolderID,
    pl.project_id AS ProjID,
    pl.project_name AS ProjName
FROM candidates c
JOIN latest_moves m ON m.document_id = c.document_id
JOIN project_links pl ON pl.document_id = c.document_id
LEFT JOIN designer g ON g.document_id = c.document_id
WHERE {age} > {grace_days}
"""


_REPORT_ORDER = "Delay, lower(Designer) NULLS FIRST, DocID, FolderID, ProjID"

OVERDUE_CORRECTIONS_SQL = overdue_sql() + f"ORDER BY {_REPORT_ORDER}\n"

REPORT_PROJECTION_SQL = overdue_sql(distinct=False)

DISTINCT_REPORT_ROWS_SQL = overdue_sql()

REPORT_ORDER_SQL = (
    f"SELECT *, CAST(row_number() OVER (ORDER BY {_REPORT_ORDER}) AS INTEGER) AS Position\n"
    f"FROM ({overdue_sql()}) report\n"
)

# The dated history of the reports of two weekly runs, each under its run day.
OVERDUE_HISTORY_SQL = "\nUNION ALL\n".join(
    f"SELECT *, {day} AS run_date FROM ({overdue_sql(run_day=day)}) run_{i}"
    for i, day in enumerate(("DATE '2026-09-24'", AS_OF_DAY))
) + "\n"
