"""Outdated drawings: companion documents revised after their newest assembly drawing.

A companion document (``ИГТ.dddddd.ddd.dd.dddИ1….docx``) accompanies the assembly
drawings that share its 21-character designation (``…СБ….slddrw``). When the companion
was revised on a later day than the newest of those drawings, or has never been dated,
the drawing is probably out of date. The report lists such companions per folder link
with their project, designer and the drawing's age in days.

The work is staged like a typed table: candidate rows are selected, checked against the
staging widths, and written once; drawing dates are then merged in by designation with
one grouped aggregate and one equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from vaultlens.functions.dates import as_of_column, days_between
from vaultlens.functions.designations import designation_key, related_pattern
from vaultlens.functions.matching import like_regex
from vaultlens.operators.filters import exclude_names, live, match_template, stale
from vaultlens.operators.folders import ancestor_at_level, in_folders, project_level
from vaultlens.operators.history import with_known_author, with_last_revision
from vaultlens.operators.lookups import fill_from, newest_related, with_attribute
from vaultlens.operators.ordering import with_position
from vaultlens.operators.staging import stage
from vaultlens.plans.vault_sql import (
    COMPANION_DRAWINGS_CTE,
    COMPANIONS_CTE,
    DESIGNER_CTE,
    DOCUMENT_TS_CTE,
    PROJECT_LEVEL_CTE,
    PROJECT_LINKS_CTE,
    age_days,
    with_ctes,
)
from vaultlens.settings import (
    COMPANION_EXCLUSIONS,
    COMPANION_TEMPLATE,
    DESIGNATION_LENGTH,
    DESIGNER_ATTRIBUTE,
    DRAWING_SUFFIX,
    DRAWING_SUFFIX_REGEX,
    PROJECTS_ANCHOR,
    STAGING_WIDTHS,
)
from vaultlens.sources.vault import Vault
from vaultlens.sources.workspace import materialize, release

STAGED_SCHEMA = StructType(
    [
        StructField("document_id", LongType(), False),
        StructField("folder_id", LongType(), False),
        StructField("filename", StringType(), True),
        StructField("project_name", StringType(), True),
        StructField("document_ts", TimestampNTZType(), True),
        StructField("designer", StringType(), True),
        StructField("drawing_pattern", StringType(), True),
        StructField("drawing_ts", TimestampNTZType(), True),
    ]
)

OUTDATED_COLUMNS = ("DocumentID", "ProjectID", "Filename", "ProjName", "Designer", "Delay")


def companions(
    documents: DataFrame,
    template: str = COMPANION_TEMPLATE,
    exclude: tuple[str, ...] = COMPANION_EXCLUSIONS,
) -> DataFrame:
    """Live documents without a caret whose whole name fits the companion template."""
    docs = exclude_names(live(documents), "filename", exclude)
    return match_template(docs, "filename", template).select("document_id", "filename")


def staged_candidates(
    vault: Vault,
    template: str = COMPANION_TEMPLATE,
    exclude: tuple[str, ...] = COMPANION_EXCLUSIONS,
    key_length: int = DESIGNATION_LENGTH,
    drawing_suffix: str = DRAWING_SUFFIX,
    anchor: str = PROJECTS_ANCHOR,
    attribute: str = DESIGNER_ATTRIBUTE,
) -> DataFrame:
    """Typed staging rows: one per companion and folder link reaching a project.

    Companions need a first revision by a known user. ``document_ts`` is the latest
    revision date, ``drawing_pattern`` the LIKE pattern of its drawings and ``drawing_ts``
    is NULL until :func:`drawing_date_update`. A row with a NULL id, a designer over 100
    or another text over 255 characters fails the job when it is computed.
    """
    level = project_level(vault.folders, vault.folder_tree, anchor)
    rows = companions(vault.documents, template, exclude)
    rows = with_known_author(rows, vault.revisions, vault.users)
    rows = with_last_revision(rows, vault.user_revs, "document_ts")
    rows = with_attribute(rows, vault.variable_values, vault.variables, attribute, "designer")
    rows = in_folders(rows, vault.doc_folders)
    rows = ancestor_at_level(rows, vault.folder_tree, vault.folders, level)
    rows = rows.select(
        "document_id",
        "folder_id",
        "filename",
        "project_name",
        "document_ts",
        "designer",
        related_pattern("filename", key_length, drawing_suffix).alias("drawing_pattern"),
    ).distinct()
    return stage(
        rows,
        STAGED_SCHEMA,
        STAGING_WIDTHS,
        not_null=("document_id", "folder_id"),
        name="outdated-drawings staging",
    )


def drawing_date_update(
    staged: DataFrame,
    vault: Vault,
    key_length: int = DESIGNATION_LENGTH,
    suffix_regex: str = DRAWING_SUFFIX_REGEX,
) -> DataFrame:
    """Set each staged row's ``drawing_ts`` to the newest revision date of the live
    drawings sharing its designation; NULL when there is none."""
    newest = newest_related(vault.documents, vault.user_revs, key_length, suffix_regex)
    return fill_from(staged, newest, designation_key("filename", key_length), "designation", "drawing_ts")


def filled_candidates(vault: Vault, **params) -> DataFrame:
    """The staging table with drawing dates: rows are checked and stored, then replaced by the same
    rows with their dates."""
    key_length = params.get("key_length", DESIGNATION_LENGTH)
    staged = materialize(staged_candidates(vault, **params))
    suffix = like_regex(params.get("drawing_suffix", DRAWING_SUFFIX))
    filled = materialize(drawing_date_update(staged, vault, key_length, suffix))
    release(staged)
    return filled


def outdated_companions(vault: Vault, **params) -> DataFrame:
    """Staged companions that are undated or revised on a later day than their newest drawing."""
    return stale(filled_candidates(vault, **params), "drawing_ts", "document_ts")


def outdated_columns(as_of=None) -> list[Column]:
    """The report's columns of staged rows that have a drawing date."""
    return [
        F.col("document_id").alias("DocumentID"),
        F.col("folder_id").alias("ProjectID"),
        F.col("filename").alias("Filename"),
        F.col("project_name").alias("ProjName"),
        F.col("designer").alias("Designer"),
        days_between("drawing_ts", as_of_column(as_of)).alias("Delay"),
    ]


def outdated_unordered(vault: Vault, as_of=None, **params) -> DataFrame:
    """The report's rows in no particular order."""
    return outdated_companions(vault, **params).select(*outdated_columns(as_of))


def drawings_ahead_of_companions(vault: Vault, min_days: int = 0, **params) -> DataFrame:
    """Staged companions whose newest drawing was revised more than ``min_days`` calendar
    days after the companion itself: drawings changed since the document was last
    revised, the reverse of the outdated test. ``lead_days`` is that difference."""
    filled = filled_candidates(vault, **params)
    lead = days_between("document_ts", "drawing_ts")
    return filled.where(lead > min_days).select(
        "document_id", "folder_id", "filename", "project_name", "document_ts", "drawing_ts",
        lead.cast("int").alias("lead_days"),
    )


def report_order() -> list[Column]:
    """Delay, then document and folder ids: a total order."""
    return [F.col("Delay").asc(), F.col("DocumentID").asc(), F.col("ProjectID").asc()]


def outdated_drawings(vault: Vault, as_of=None, **params) -> DataFrame:
    """The outdated-drawings report, ordered by delay.

    Parameters (all keyword): ``as_of`` run time (default: now), ``template``,
    ``exclude``, ``key_length``, ``drawing_suffix``, ``anchor`` and ``attribute``.
    """
    return outdated_unordered(vault, as_of, **params).orderBy(*report_order())


def outdated_with_position(vault: Vault, as_of=None, **params) -> DataFrame:
    """The report with each row's 1-based ``Position`` in the report order."""
    return with_position(outdated_unordered(vault, as_of, **params), report_order())


def newest_matching_drawing(vault: Vault, **params) -> DataFrame:
    """Per designation: number of live drawings and their newest revision date."""
    key_length = params.get("key_length", DESIGNATION_LENGTH)
    suffix_regex = params.get("suffix_regex", DRAWING_SUFFIX_REGEX)
    return newest_related(vault.documents, vault.user_revs, key_length, suffix_regex).select(
        "designation", "drawings", "drawing_ts"
    )


def stale_dependency(vault: Vault, key_length: int = DESIGNATION_LENGTH) -> DataFrame:
    """Live companions, whatever their folder or author, that are undated or revised on
    a later day than their newest drawing, with the lag in days."""
    rows = with_last_revision(companions(vault.documents), vault.user_revs, "document_ts")
    newest = newest_related(vault.documents, vault.user_revs, key_length)
    rows = rows.withColumn("designation", designation_key("filename", key_length)).join(
        newest.select("designation", "drawing_ts"), "designation", "left"
    )
    return stale(rows, "drawing_ts", "document_ts").select(
        "document_id",
        "document_ts",
        "drawing_ts",
        days_between("drawing_ts", "document_ts").alias("lag_days"),
    )


def drawing_lag_days(vault: Vault, **params) -> DataFrame:
    """Staged companions that have a dated drawing, with the day lag behind it and the
    stale flag the report filters on."""
    filled = filled_candidates(vault, **params).where(F.col("drawing_ts").isNotNull())
    lag = days_between("drawing_ts", "document_ts")
    return filled.select(
        "document_id",
        "folder_id",
        "document_ts",
        "drawing_ts",
        lag.alias("lag_days"),
        (lag.isNull() | (lag > 0)).alias("stale"),
    )


def companions_without_drawing(vault: Vault, **params) -> DataFrame:
    """Staged companions that get no drawing date: ``no drawing`` when no live drawing
    carries the designation, ``undated drawing`` when none of those has a date."""
    key_length = params.get("key_length", DESIGNATION_LENGTH)
    staged = materialize(staged_candidates(vault, **params))
    suffix = like_regex(params.get("drawing_suffix", DRAWING_SUFFIX))
    newest = newest_related(vault.documents, vault.user_revs, key_length, suffix).select(
        "designation", "drawings", "drawing_ts"
    )
    rows = staged.select(
        "document_id", "folder_id", "filename", "project_name",
        designation_key("filename", key_length).alias("designation"),
    ).join(newest, "designation", "left")
    return rows.where(F.col("drawing_ts").isNull()).select(
        "document_id",
        "folder_id",
        "filename",
        "project_name",
        F.when(F.col("drawings").isNull(), F.lit("no drawing")).otherwise(F.lit("undated drawing")).alias("reason"),
    )


def drawings_without_companion(vault: Vault, key_length: int = DESIGNATION_LENGTH) -> DataFrame:
    """Drawing designations that no live companion document carries."""
    keys = companions(vault.documents).select(designation_key("filename", key_length).alias("designation"))
    return newest_related(vault.documents, vault.user_revs, key_length).join(keys, "designation", "left_anti").select(
        "designation", "drawings", "drawing_ts"
    )


def designation_summary(vault: Vault, key_length: int = DESIGNATION_LENGTH) -> DataFrame:
    """Per designation: live companions and drawings carrying it and their newest dates."""
    companion_rows = (
        with_last_revision(companions(vault.documents), vault.user_revs, "last_ts")
        .groupBy(designation_key("filename", key_length).alias("designation"))
        .agg(F.count(F.lit(1)).alias("companions"), F.max("last_ts").alias("companion_ts"))
    )
    drawing_rows = newest_related(vault.documents, vault.user_revs, key_length)
    return companion_rows.join(drawing_rows, "designation", "full").select(
        "designation",
        F.coalesce("companions", F.lit(0)).cast("long").alias("companions"),
        F.coalesce("drawings", F.lit(0)).cast("long").alias("drawings"),
        "companion_ts",
        "drawing_ts",
    )


def outdated_by_designer(vault: Vault, as_of=None, **params) -> DataFrame:
    """Per designer as stored (all NULL designers together): distinct companion documents
    to bring up to date, report rows, and the oldest drawing's age in days."""
    report = outdated_unordered(vault, as_of, **params)
    return report.groupBy("Designer").agg(
        F.count_distinct("DocumentID").alias("documents"),
        F.count(F.lit(1)).alias("report_rows"),
        F.max("Delay").alias("max_delay"),
    )


# Age bands of the drawings in the outdated-drawings report, in days (bounds inclusive;
# None = open-ended). Drawings dated after the run fall in the first band.
DRAWING_AGE_BANDS = (("<=30", None, 30), ("31-90", 31, 90), ("91-365", 91, 365), (">365", 366, None))


def outdated_by_project_age(vault: Vault, as_of=None, bands=DRAWING_AGE_BANDS, **params) -> DataFrame:
    """Outdated-drawings rows per project name and age band of the drawing, to plan
    drawing updates by urgency: distinct documents and report rows per band."""
    report = outdated_unordered(vault, as_of, **params)
    band = F.lit(None).cast("string")
    for name, low, high in reversed(bands):
        cond = F.lit(True)
        if low is not None:
            cond = cond & (F.col("Delay") >= low)
        if high is not None:
            cond = cond & (F.col("Delay") <= high)
        band = F.when(cond, F.lit(name)).otherwise(band)
    return report.withColumn("band", band).groupBy("ProjName", "band").agg(
        F.count_distinct("DocumentID").alias("documents"), F.count(F.lit(1)).alias("report_rows")
    )


def outdated_by_project(vault: Vault, as_of=None, **params) -> DataFrame:
    """Per project name: distinct documents, rows and the least and greatest delay."""
    report = outdated_unordered(vault, as_of, **params)
    return report.groupBy("ProjName").agg(
        F.count_distinct("DocumentID").alias("documents"),
        F.count(F.lit(1)).alias("report_rows"),
        F.min("Delay").alias("min_delay"),
        F.max("Delay").alias("max_delay"),
    )


# The same results as plain SQL over the vault tables, for the tests' independent check.
# Drawings are found with a true LIKE join on each companion's drawing pattern.

_STAGED_CTE = """staged AS (
    SELECT DISTINCT
        c.document_id, pl.folder_id, c.filename, pl.project_name, r.ts AS document_ts,
        g.value AS designer, substr(c.filename, 1, 21) || 'СБ%.slddrw' AS drawing_pattern
    FROM companions c
    JOIN project_links pl ON pl.document_id = c.document_id
    LEFT JOIN document_ts r ON r.document_id = c.document_id
    LEFT JOIN designer g ON g.document_id = c.document_id
    WHERE EXISTS (
        SELECT 1 FROM v_revisions rv JOIN v_users u ON u.user_id = rv.user_id
        WHERE rv.document_id = c.document_id AND rv.rev_nr = 1)
)"""

_FILLED_CTE = """filled AS (
    SELECT s.*, cd.drawing_ts, cd.drawings
    FROM staged s JOIN companion_drawings cd ON cd.document_id = s.document_id
)"""

_STAGING = with_ctes(
    DESIGNER_CTE, PROJECT_LEVEL_CTE, PROJECT_LINKS_CTE, DOCUMENT_TS_CTE, COMPANIONS_CTE,
    COMPANION_DRAWINGS_CTE, _STAGED_CTE, _FILLED_CTE,
)

_STALE = "f.drawing_ts IS NOT NULL AND (f.document_ts IS NULL OR CAST(f.document_ts AS DATE) > CAST(f.drawing_ts AS DATE))"

STAGED_CANDIDATES_SQL = _STAGING + """SELECT document_id, folder_id, filename, project_name, document_ts, designer,
       drawing_pattern, CAST(NULL AS TIMESTAMP) AS drawing_ts
FROM staged
"""

DRAWING_DATE_UPDATE_SQL = _STAGING + """SELECT document_id, folder_id, filename, project_name, document_ts, designer,
       drawing_pattern, drawing_ts
FROM filled
"""

_OUTDATED_SELECT = f"""SELECT f.document_id AS DocumentID, f.folder_id AS ProjectID, f.filename AS Filename,
       f.project_name AS ProjName, f.designer AS Designer, {age_days('f.drawing_ts')} AS Delay
FROM filled f
WHERE {_STALE}
"""

OUTDATED_DRAWINGS_SQL = _STAGING + _OUTDATED_SELECT + "ORDER BY Delay, DocumentID, ProjectID\n"

OUTDATED_DRAWINGS_ORDER_SQL = (
    _STAGING
    + "SELECT *, CAST(row_number() OVER (ORDER BY Delay, DocumentID, ProjectID) AS INTEGER) AS Position\n"
    + f"FROM ({_OUTDATED_SELECT}) report\n"
)

OUTDATED_DRAWINGS_BY_PROJECT_SQL = (
    _STAGING
    + """SELECT ProjName, count(DISTINCT DocumentID) AS documents, count(*) AS report_rows,
       min(Delay) AS min_delay, max(Delay) AS max_delay
"""
    + f"FROM ({_OUTDATED_SELECT}) report\nGROUP BY ProjName\n"
)

OUTDATED_DRAWINGS_BY_DESIGNER_SQL = (
    _STAGING
    + "SELECT Designer, count(DISTINCT DocumentID) AS documents, count(*) AS report_rows, max(Delay) AS max_delay\n"
    + f"FROM ({_OUTDATED_SELECT}) report\nGROUP BY Designer\n"
)

DRAWINGS_AHEAD_OF_COMPANIONS_SQL = _STAGING + """SELECT document_id, folder_id, filename, project_name, document_ts, drawing_ts,
       CAST(date_diff('day', CAST(document_ts AS DATE), CAST(drawing_ts AS DATE)) AS INTEGER) AS lead_days
FROM filled
WHERE date_diff('day', CAST(document_ts AS DATE), CAST(drawing_ts AS DATE)) > 0
"""

OUTDATED_DRAWINGS_BY_PROJECT_AGE_SQL = (
    _STAGING
    + """SELECT ProjName,
       CASE WHEN Delay <= 30 THEN '<=30' WHEN Delay <= 90 THEN '31-90'
            WHEN Delay <= 365 THEN '91-365' ELSE '>365' END AS band,
       count(DISTINCT DocumentID) AS documents, count(*) AS report_rows
"""
    + f"FROM ({_OUTDATED_SELECT}) report\nGROUP BY ALL\n"
)

DRAWING_LAG_DAYS_SQL = _STAGING + """SELECT document_id, folder_id, document_ts, drawing_ts,
       CAST(date_diff('day', CAST(drawing_ts AS DATE), CAST(document_ts AS DATE)) AS INTEGER) AS lag_days,
       coalesce(CAST(document_ts AS DATE) > CAST(drawing_ts AS DATE), true) AS stale
FROM filled
WHERE drawing_ts IS NOT NULL
"""

COMPANIONS_WITHOUT_DRAWING_SQL = _STAGING + """SELECT document_id, folder_id, filename, project_name,
       CASE WHEN drawings = 0 THEN 'no drawing' ELSE 'undated drawing' END AS reason
FROM filled
WHERE drawing_ts IS NULL
"""

STALE_DEPENDENCY_SQL = (
    with_ctes(DOCUMENT_TS_CTE, COMPANIONS_CTE, COMPANION_DRAWINGS_CTE)
    + f"""SELECT c.document_id, r.ts AS document_ts, cd.drawing_ts,
       CAST(date_diff('day', CAST(cd.drawing_ts AS DATE), CAST(r.ts AS DATE)) AS INTEGER) AS lag_days
FROM companions c
JOIN companion_drawings cd ON cd.document_id = c.document_id
LEFT JOIN document_ts r ON r.document_id = c.document_id
WHERE {_STALE.replace('f.document_ts', 'r.ts').replace('f.drawing_ts', 'cd.drawing_ts')}
"""
)

_DRAWINGS_CTE = r"""drawing_keys AS (
    SELECT lower(substr(d.filename, 1, 21)) AS designation, count(*) AS drawings, max(r.ts) AS drawing_ts
    FROM v_documents d
    LEFT JOIN document_ts r ON r.document_id = d.document_id
    WHERE d.deleted = 0
      AND length(d.filename) > 21
      AND regexp_full_match(substr(d.filename, 22), '(?is)СБ.*\.slddrw')
    GROUP BY lower(substr(d.filename, 1, 21))
)"""

NEWEST_MATCHING_DRAWING_SQL = with_ctes(DOCUMENT_TS_CTE, _DRAWINGS_CTE) + "SELECT designation, drawings, drawing_ts FROM drawing_keys\n"

DRAWINGS_WITHOUT_COMPANION_SQL = with_ctes(DOCUMENT_TS_CTE, COMPANIONS_CTE, _DRAWINGS_CTE) + """SELECT designation, drawings, drawing_ts
FROM drawing_keys
WHERE designation NOT IN (SELECT lower(substr(filename, 1, 21)) FROM companions)
"""

_COMPANION_KEYS_CTE = """companion_keys AS (
    SELECT lower(substr(c.filename, 1, 21)) AS designation, count(*) AS companions, max(r.ts) AS companion_ts
    FROM companions c LEFT JOIN document_ts r ON r.document_id = c.document_id
    GROUP BY lower(substr(c.filename, 1, 21))
)"""

DESIGNATION_SUMMARY_SQL = with_ctes(DOCUMENT_TS_CTE, COMPANIONS_CTE, _DRAWINGS_CTE, _COMPANION_KEYS_CTE) + """SELECT coalesce(k.designation, dk.designation) AS designation,
       coalesce(k.companions, 0) AS companions, coalesce(dk.drawings, 0) AS drawings,
       k.companion_ts, dk.drawing_ts
FROM companion_keys k FULL OUTER JOIN drawing_keys dk ON dk.designation = k.designation
"""
