"""Building blocks of the plain-SQL statements of the reports.

Each plan module states what its main queries return as standard SQL over the vault tables
(registered as views under their own names, ``v_documents`` ...), written independently of
the DataFrame code: correlated ``NOT EXISTS`` for latest rows, a true ``LIKE`` join for
drawings. The tests run those statements in DuckDB and compare the rows with the Spark
jobs. This module holds the pieces several statements share. The run time is fixed at the
default run time of the jobs.
"""

from __future__ import annotations

from vaultlens.settings import DESIGNER_ATTRIBUTE, PROJECTS_ANCHOR, RUN_AS_OF

# The run time and its calendar day as SQL literals.
AS_OF = f"TIMESTAMP '{RUN_AS_OF}'"
AS_OF_DAY = f"DATE '{RUN_AS_OF[:10]}'"


def age_days(ts: str, run_day: str = AS_OF_DAY) -> str:
    """Calendar days from ``ts`` to ``run_day`` (a SQL date), as INTEGER."""
    return f"CAST(date_diff('day', CAST({ts} AS DATE), {run_day}) AS INTEGER)"


def attribute_cte(cte: str, attribute: str) -> str:
    """``cte(document_id, value)``: per document, the non-empty value of ``attribute``
    with the greatest revision number, then the greatest value."""
    return f"""{cte} AS (
    SELECT document_id, value
    FROM (
        SELECT document_id, value,
               row_number() OVER (PARTITION BY document_id ORDER BY rev_nr DESC, value DESC) AS rn
        FROM v_variable_values
        WHERE variable_id = (
                SELECT variable_id FROM v_variables
                WHERE lower(rtrim(name)) = lower('{attribute}'))
          AND value IS NOT NULL AND value <> ''
    ) ranked
    WHERE rn = 1
)"""


DESIGNER_CTE = attribute_cte("designer", DESIGNER_ATTRIBUTE)

PROJECT_LEVEL_CTE = f"""project_level AS (
    SELECT CAST(max(level) + 1 AS INTEGER) AS level
    FROM v_folder_tree
    WHERE folder_id = (
        SELECT folder_id FROM v_folders
        WHERE deleted = 0 AND lower(name) = lower('{PROJECTS_ANCHOR}'))
)"""

# Every link whose folder has an ancestor at the project level, with that project.
PROJECT_LINKS_CTE = """project_links AS (
    SELECT l.document_id, l.folder_id, t.ancestor_id AS project_id, p.name AS project_name,
           p.deleted AS project_deleted
    FROM v_doc_folders l
    JOIN v_folder_tree t ON t.folder_id = l.folder_id
    JOIN v_folders p ON p.folder_id = t.ancestor_id
    WHERE t.level = (SELECT level FROM project_level)
)"""

# Each document's transition rows carrying its greatest transition number.
LATEST_MOVES_CTE = """latest_moves AS (
    SELECT t.*
    FROM v_transitions t
    WHERE t.transition_nr IS NOT NULL
      AND NOT EXISTS (
        SELECT 1 FROM v_transitions u
        WHERE u.document_id = t.document_id AND u.transition_nr > t.transition_nr)
)"""

# Latest dated revision per document.
DOCUMENT_TS_CTE = """document_ts AS (
    SELECT document_id, max(ts) AS ts FROM v_user_revs GROUP BY document_id
)"""

# Live documents in an enabled correction status whose names are not excluded.
CORRECTION_CANDIDATES_CTE = """candidates AS (
    SELECT d.document_id, d.filename
    FROM v_documents d
    WHERE d.deleted = 0
      AND d.status_id IN (
        SELECT status_id FROM v_statuses
        WHERE enabled = 1 AND lower(name) LIKE '%корректировка%')
      AND lower(d.filename) NOT LIKE '%^игт.%'
      AND lower(d.filename) NOT LIKE 'элемент%'
      AND lower(d.filename) NOT LIKE 'sheet%'
      AND lower(d.filename) NOT LIKE '%^копия%'
)"""

# Companion documents: live, no caret, whole name fitting the template.
COMPANIONS_CTE = r"""companions AS (
    SELECT d.document_id, d.filename
    FROM v_documents d
    WHERE d.deleted = 0
      AND d.filename NOT LIKE '%^%'
      AND regexp_full_match(d.filename,
            '(?is)ИГТ\.[0-9]{6}\.[0-9]{3}\.[0-9]{2}\.[0-9]{3}И1.*\.docx')
)"""

# Newest revision date of the live drawings each companion's pattern matches, found with
# a LIKE join on the pattern itself.
COMPANION_DRAWINGS_CTE = """companion_drawings AS (
    SELECT c.document_id, max(r.ts) AS drawing_ts, count(dr.document_id) AS drawings
    FROM companions c
    LEFT JOIN v_documents dr
      ON dr.deleted = 0
     AND lower(dr.filename) LIKE lower(substr(c.filename, 1, 21) || 'СБ%.slddrw')
    LEFT JOIN document_ts r ON r.document_id = dr.document_id
    GROUP BY c.document_id
)"""


def with_ctes(*ctes: str) -> str:
    """A ``WITH`` clause over the given common table expressions."""
    return "WITH " + ",\n".join(ctes) + "\n"
