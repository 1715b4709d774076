"""Summaries of the overdue-corrections report: per project, per designer, by age band,
across grace periods and between two run dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultlens.functions.dates import as_of_column, date_label, days_between, delay
from vaultlens.operators.filters import live
from vaultlens.operators.lookups import attribute_id, attribute_values, in_status
from vaultlens.plans.corrections import OVERDUE_HISTORY_SQL, correction_moves, overdue_sql, overdue_unordered
from vaultlens.plans.vault_sql import DESIGNER_CTE, with_ctes
from vaultlens.settings import DESIGNER_ATTRIBUTE, GRACE_DAYS
from vaultlens.sources.vault import Vault

# Age bands of the backlog report, in days (bounds inclusive; None = open-ended).
AGE_BANDS = (("2-7", 2, 7), ("8-30", 8, 30), ("31-90", 31, 90), ("91-365", 91, 365), (">365", 366, None))


def overdue_by_project(vault: Vault, **params) -> DataFrame:
    """Per project: distinct overdue documents, report rows and the greatest delay."""
    report = overdue_unordered(vault, **params)
    return report.groupBy("ProjID", "ProjName").agg(
        F.count_distinct("DocID").alias("documents"),
        F.count(F.lit(1)).alias("report_rows"),
        F.max("Delay").alias("max_delay"),
    )


def overdue_by_folder(vault: Vault, **params) -> DataFrame:
    """Per linked folder and its project: distinct overdue documents, report rows and the
    greatest delay, to find the folder where corrections pile up."""
    report = overdue_unordered(vault, **params)
    return report.groupBy("FolderID", "ProjID", "ProjName").agg(
        F.count_distinct("DocID").alias("documents"),
        F.count(F.lit(1)).alias("report_rows"),
        F.max("Delay").alias("max_delay"),
    )


def overdue_by_status(vault: Vault, **params) -> DataFrame:
    """Per workflow status of the overdue files: distinct documents, report rows and the
    greatest delay, to show which correction stage holds the backlog."""
    report = overdue_unordered(vault, **params)
    status = vault.documents.select(F.col("document_id").alias("DocID"), "status_id").join(
        vault.statuses.select("status_id", F.col("name").alias("status_name")), "status_id"
    )
    return (
        report.join(status, "DocID")
        .groupBy("status_id", "status_name")
        .agg(
            F.count_distinct("DocID").alias("documents"),
            F.count(F.lit(1)).alias("report_rows"),
            F.max("Delay").alias("max_delay"),
        )
    )


def backlog_trend(history: DataFrame) -> DataFrame:
    """Per run date and project of a dated report history: distinct overdue documents,
    report rows and the greatest delay."""
    return history.groupBy("run_date", "ProjID", "ProjName").agg(
        F.count_distinct("DocID").alias("documents"),
        F.count(F.lit(1)).alias("report_rows"),
        F.max("Delay").alias("max_delay"),
    )


def overdue_by_designer(vault: Vault, **params) -> DataFrame:
    """Per designer as stored (all NULL designers together): distinct documents and the
    greatest delay."""
    report = overdue_unordered(vault, **params)
    return report.groupBy("Designer").agg(
        F.count_distinct("DocID").alias("documents"), F.max("Delay").alias("max_delay")
    )


def approx_overdue_per_project(vault: Vault, rsd: float = 0.02, **params) -> DataFrame:
    """Per project: exact report rows and a HyperLogLog estimate of distinct documents.

    ``rsd`` is the estimator's relative standard deviation; 0.02 keeps the error well
    inside 10% while each project's sketch stays a few kilobytes.
    """
    report = overdue_unordered(vault, **params)
    return report.groupBy("ProjID", "ProjName").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.approx_count_distinct("DocID", rsd).alias("documents_estimate"),
    )


def approx_delay_quantiles(vault: Vault, accuracy: int = 10000, **params) -> DataFrame:
    """Per project: report rows and approximate median and 90th percentile of the delay.

    The quantile sketch's rank error is at most ``1/accuracy`` of the project's rows.
    """
    report = overdue_unordered(vault, **params)
    q = F.percentile_approx("Delay", [0.5, 0.9], accuracy)
    return report.groupBy("ProjID").agg(F.count(F.lit(1)).alias("report_rows"), q.alias("q")).select(
        "ProjID",
        "report_rows",
        F.col("q")[0].cast("int").alias("median_delay"),
        F.col("q")[1].cast("int").alias("p90_delay"),
    )


def correction_backlog_ageing(vault: Vault, bands=AGE_BANDS, **params) -> DataFrame:
    """Distinct overdue documents per age band of their delay; every band appears."""
    spark: SparkSession = vault.documents.sparkSession
    report = overdue_unordered(vault, **params)
    band = F.lit(None).cast("string")
    for name, low, high in reversed(bands):
        cond = F.col("Delay") >= low if high is None else F.col("Delay").between(low, high)
        band = F.when(cond, F.lit(name)).otherwise(band)
    counts = (
        report.select(band.alias("band"), "DocID")
        .where(F.col("band").isNotNull())
        .groupBy("band")
        .agg(F.count_distinct("DocID").alias("documents"))
    )
    all_bands = spark.createDataFrame([(name, i) for i, (name, _, _) in enumerate(bands)], "band string, ord int")
    return (
        all_bands.join(counts, "band", "left")
        .select("band", F.coalesce("documents", F.lit(0)).cast("long").alias("documents"), "ord")
        .orderBy("ord")
        .drop("ord")
    )


def overdue_grace_curve(vault: Vault, max_grace: int = 30, **params) -> DataFrame:
    """Report rows and distinct documents for every grace period 0..``max_grace``.

    One report is computed (grace 0); a row is in the report for grace ``g`` exactly when
    its delay exceeds ``g``. Delays are capped at ``max_grace + 1`` and counted per value,
    so the curve is built from at most ``max_grace + 1`` histogram buckets.
    """
    spark: SparkSession = vault.documents.sparkSession
    params = {k: v for k, v in params.items() if k != "grace_days"}
    report = overdue_unordered(vault, grace_days=0, **params)
    cap = max_grace + 1
    capped = F.least(F.col("Delay"), F.lit(cap))
    row_hist = report.groupBy(capped.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    doc_hist = (
        report.groupBy("DocID")
        .agg(F.max("Delay").alias("max_delay"))
        .groupBy(F.least(F.col("max_delay"), F.lit(cap)).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def curve(hist: DataFrame, name: str) -> DataFrame:
        # a bucket b counts for every grace g < b (g from 0 to max_grace)
        return (
            hist.select(F.explode(F.sequence(F.lit(0), F.col("bucket") - 1)).alias("grace_days"), "n")
            .where(F.col("grace_days") <= max_grace)
            .groupBy("grace_days")
            .agg(F.sum("n").alias(name))
        )

    graces = spark.range(0, max_grace + 1).select(F.col("id").cast("int").alias("grace_days"))
    return (
        graces.join(curve(row_hist, "report_rows"), "grace_days", "left")
        .join(curve(doc_hist, "documents"), "grace_days", "left")
        .select(
            F.col("grace_days").cast("int"),
            F.coalesce("report_rows", F.lit(0)).cast("long").alias("report_rows"),
            F.coalesce("documents", F.lit(0)).cast("long").alias("documents"),
        )
        .orderBy("grace_days")
    )


def overdue_changes(
    vault: Vault, before, after, grace_days: int = GRACE_DAYS, attribute: str = DESIGNER_ATTRIBUTE, **params
) -> DataFrame:
    """Report rows present at only one of two run dates: ``new`` (only ``after``) or
    ``cleared`` (only ``before``), matched on document, folder, project and day.

    Both runs see the same tables, so their rows differ only in the age test: one pass
    over the report's candidate rows ages each at both run dates.
    """
    rows = correction_moves(vault, attribute=attribute, **params)
    # No designer is returned, so Spark drops that join. This test, true for every id, keeps the
    # lookup: an ambiguous attribute fails here as it does in the report.
    found = attribute_id(vault.variables, attribute)
    rows = rows.where(found.isNull() | (found >= -(2**31)))
    age_before = days_between("ts", as_of_column(before))
    age_after = days_between("ts", as_of_column(after))
    in_before, in_after = age_before > grace_days, age_after > grace_days
    return (
        rows.where(in_before != in_after)
        .select(
            F.col("document_id").alias("DocID"),
            F.col("folder_id").alias("FolderID"),
            F.col("project_id").alias("ProjID"),
            date_label("ts").alias("Date"),
            F.when(in_after, F.lit("new")).otherwise(F.lit("cleared")).alias("change"),
            F.when(in_after, delay(age_after, grace_days)).otherwise(delay(age_before, grace_days)).alias("Delay"),
        )
        .distinct()
    )


def designer_workload(vault: Vault, attribute: str = DESIGNER_ATTRIBUTE, **params) -> DataFrame:
    """Per designer: live documents, how many are in a correction status and how many are
    overdue."""
    designers = attribute_values(vault.variable_values, vault.variables, attribute, "designer")
    docs = live(vault.documents).select("document_id", "status_id").join(designers, "document_id")
    in_correction = in_status(vault.documents.select("document_id", "status_id"), vault.statuses).select(
        "document_id", F.lit(1).alias("in_correction")
    )
    overdue = (
        overdue_unordered(vault, attribute=attribute, **params)
        .select(F.col("DocID").alias("document_id"))
        .distinct()
        .withColumn("overdue", F.lit(1))
    )
    flagged = docs.join(in_correction, "document_id", "left").join(overdue, "document_id", "left")
    return flagged.groupBy("designer").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count("in_correction").alias("in_correction"),
        F.count("overdue").alias("overdue"),
    )


# The same summaries as plain SQL over the vault tables, for the tests' independent check.
_REPORT = f"({overdue_sql()}) report"

OVERDUE_BY_PROJECT_SQL = f"""SELECT ProjID, ProjName, count(DISTINCT DocID) AS documents, count(*) AS report_rows,
       max(Delay) AS max_delay
FROM {_REPORT}
GROUP BY ProjID, ProjName
"""

OVERDUE_BY_FOLDER_SQL = f"""SELECT FolderID, ProjID, ProjName, count(DISTINCT DocID) AS documents,
       count(*) AS report_rows, max(Delay) AS max_delay
FROM {_REPORT}
GROUP BY FolderID, ProjID, ProjName
"""

OVERDUE_BY_STATUS_SQL = f"""SELECT s.status_id, s.name AS status_name, count(DISTINCT r.DocID) AS documents,
       count(*) AS report_rows, max(r.Delay) AS max_delay
FROM {_REPORT.replace(') report', ') r')}
JOIN v_documents d ON d.document_id = r.DocID
JOIN v_statuses s ON s.status_id = d.status_id
GROUP BY s.status_id, s.name
"""

PROJECT_BACKLOG_TREND_SQL = f"""SELECT run_date, ProjID, ProjName, count(DISTINCT DocID) AS documents,
       count(*) AS report_rows, max(Delay) AS max_delay
FROM ({OVERDUE_HISTORY_SQL}) history
GROUP BY run_date, ProjID, ProjName
"""

OVERDUE_BY_DESIGNER_SQL = f"""SELECT Designer, count(DISTINCT DocID) AS documents, max(Delay) AS max_delay
FROM {_REPORT}
GROUP BY Designer
"""

CORRECTION_BACKLOG_AGEING_SQL = f"""SELECT b.band, count(DISTINCT r.DocID) AS documents
FROM (VALUES ('2-7', 2, 7), ('8-30', 8, 30), ('31-90', 31, 90), ('91-365', 91, 365), ('>365', 366, NULL))
     AS b(band, low, high)
LEFT JOIN {_REPORT.replace(') report', ') r')}
  ON r.Delay >= b.low AND (b.high IS NULL OR r.Delay <= b.high)
GROUP BY b.band
"""

OVERDUE_GRACE_CURVE_SQL = "\nUNION ALL\n".join(
    f"SELECT {g} AS grace_days, count(*) AS report_rows, count(DISTINCT DocID) AS documents\n"
    f"FROM ({overdue_sql(grace_days=g)}) report_{g}"
    for g in range(31)
) + "\n"

OVERDUE_CHANGES_SQL = f"""SELECT coalesce(a.DocID, b.DocID) AS DocID, coalesce(a.FolderID, b.FolderID) AS FolderID,
       coalesce(a.ProjID, b.ProjID) AS ProjID, coalesce(a.Date, b.Date) AS Date,
       CASE WHEN b.DocID IS NULL THEN 'new' ELSE 'cleared' END AS change,
       coalesce(a.Delay, b.Delay) AS Delay
FROM ({overdue_sql()}) a
FULL OUTER JOIN ({overdue_sql(run_day="DATE '2026-09-24'")}) b
  ON a.DocID = b.DocID AND a.FolderID = b.FolderID AND a.ProjID = b.ProjID AND a.Date = b.Date
WHERE a.DocID IS NULL OR b.DocID IS NULL
"""

DESIGNER_WORKLOAD_SQL = with_ctes(DESIGNER_CTE) + f"""SELECT g.value AS designer, count(*) AS documents,
       count(*) FILTER (WHERE d.status_id IN (
           SELECT status_id FROM v_statuses
           WHERE enabled = 1 AND lower(name) LIKE '%корректировка%')) AS in_correction,
       count(*) FILTER (WHERE d.document_id IN (SELECT DocID FROM {_REPORT})) AS overdue
FROM v_documents d
JOIN designer g ON g.document_id = d.document_id
WHERE d.deleted = 0
GROUP BY g.value
"""
