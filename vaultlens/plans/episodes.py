"""Corrections through time: when files entered and left the correction statuses.

The status entered at each numbered move tells when a correction began and ended. Numbers give the
order of a file's moves, also where their times disagree. A file's moves are never sorted in one
task: neighbours are found in blocks of numbers and times are joined by file and number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultlens.functions.dates import as_of_column, days_between
from vaultlens.operators.filters import exclude_names, live
from vaultlens.operators.folders import project_level, project_links
from vaultlens.operators.lookups import matching_statuses
from vaultlens.plans.stays import with_neighbours, workflow_steps
from vaultlens.plans.vault_sql import AS_OF, PROJECT_LEVEL_CTE, PROJECT_LINKS_CTE, age_days, with_ctes
from vaultlens.settings import CORRECTION_EXCLUSIONS, CORRECTION_STATUS, GRACE_DAYS, PROJECTS_ANCHOR, RUN_AS_OF
from vaultlens.sources.vault import Vault

# The monthly backlog is taken on the first day of each month, this many hours after midnight.
BACKLOG_HOUR = 9
FIRST_MONTH = "2019-02-01"


def entered_statuses(vault: Vault, status_like: str = CORRECTION_STATUS) -> DataFrame:
    """One row per file and move number with a known status, and whether that is a correction status."""
    correction = matching_statuses(vault.statuses, status_like).select("status_id", F.lit(True).alias("found"))
    moves = vault.move_statuses.where("status_id IS NOT NULL").distinct()
    return moves.join(correction, "status_id", "left").select(
        "document_id", "transition_nr", F.coalesce("found", F.lit(False)).alias("correcting")
    )


def correction_runs(vault: Vault, status_like: str = CORRECTION_STATUS) -> DataFrame:
    """Each unbroken run of moves in correction statuses: ``start_nr`` is its first move and
    ``end_nr`` the first move after it, NULL while the correction is open."""
    moves = with_neighbours(entered_statuses(vault, status_like), "correcting")
    changes = moves.where(F.col("correcting") != F.coalesce("prev_correcting", F.lit(False)))
    changes = changes.select("document_id", "transition_nr", F.struct("transition_nr", "correcting").alias("change"))
    return with_neighbours(changes, "change").where("change.correcting").select(
        "document_id", F.col("transition_nr").alias("start_nr"), F.col("next_change.transition_nr").alias("end_nr")
    )


def _with_time(rows: DataFrame, vault: Vault, number: str, time: str) -> DataFrame:
    """Add when the file first reached the move ``number``; NULL when no dated move has it."""
    times = workflow_steps(vault).select("document_id", F.col("transition_nr").alias(number), F.col("ts").alias(time))
    return rows.join(times, ["document_id", number], "left")


def correction_episodes(vault: Vault, as_of=None, status_like: str = CORRECTION_STATUS) -> DataFrame:
    """Every correction of every file with its first move, the move that ended it, their times and
    the calendar days between. Open corrections are aged to the run time; days are NULL when a time
    is missing and negative when the end is stamped earlier than the start."""
    runs = _with_time(_with_time(correction_runs(vault, status_like), vault, "start_nr", "start_ts"), vault, "end_nr", "end_ts")
    end = F.when(F.col("end_nr").isNull(), as_of_column(as_of)).otherwise(F.col("end_ts"))
    return runs.select("document_id", "start_nr", "end_nr", "start_ts", "end_ts", days_between("start_ts", end).cast("int").alias("days"))


def correction_reentries(vault: Vault, status_like: str = CORRECTION_STATUS) -> DataFrame:
    """Live files that returned to correction after leaving it: how often, and the last return."""
    runs = correction_runs(vault, status_like).groupBy("document_id").agg(
        (F.count(F.lit(1)) - 1).alias("reentries"), F.max("start_nr").alias("last_nr")
    )
    files = live(vault.documents).select("document_id", "filename")
    returned = files.join(runs.where("reentries > 0"), "document_id")
    return _with_time(returned, vault, "last_nr", "last_ts").select("document_id", "filename", "reentries", "last_nr", "last_ts")


def correction_backlog_history(
    vault: Vault,
    first: str = FIRST_MONTH,
    last: str = RUN_AS_OF[:10],
    grace_days: int = GRACE_DAYS,
    status_like: str = CORRECTION_STATUS,
    exclude: tuple[str, ...] = CORRECTION_EXCLUSIONS,
    anchor: str = PROJECTS_ANCHOR,
) -> DataFrame:
    """Files in correction, and overdue ones among them, per project at the start of every month.

    A file stands at its highest-numbered move made by then. Moves are first reduced to the highest
    one of each file and month, so even a file with millions of moves keeps one row a month.
    """
    shifted = F.col("ts") - F.expr(f"INTERVAL {BACKLOG_HOUR} HOURS")
    month = F.trunc(shifted, "month")
    seen_from = F.when(month.cast("timestamp_ntz") == shifted, month).otherwise(F.add_months(month, 1))
    files = exclude_names(live(vault.documents), "filename", exclude).select("document_id")
    moves = entered_statuses(vault, status_like).join(workflow_steps(vault), ["document_id", "transition_nr"])
    monthly = moves.groupBy("document_id", F.greatest(seen_from, F.lit(first).cast("date")).alias("month")).agg(
        F.max(F.struct("transition_nr", "correcting", "ts")).alias("move")
    )
    months = Window.partitionBy("document_id").orderBy("month")
    standing = monthly.select(
        "document_id",
        "month",
        F.max("move").over(months).alias("move"),
        F.coalesce(F.add_months(F.lead("month").over(months), -1), F.lit(last).cast("date")).alias("until"),
    )
    until = F.least("until", F.lit(last).cast("date"))
    standing = standing.where(F.col("move.correcting") & (F.col("month") <= until)).join(files, "document_id")
    level = project_level(vault.folders, vault.folder_tree, anchor)
    links = project_links(vault.doc_folders, vault.folder_tree, vault.folders, level)
    projects = links.select("document_id", "project_id", "project_name").distinct()
    each_month = standing.join(projects, "document_id").select(
        F.explode(F.sequence("month", until, F.expr("INTERVAL 1 MONTH"))).alias("month"), "project_id", "project_name", "move.ts"
    )
    return each_month.groupBy("month", "project_id", "project_name").agg(
        F.count(F.lit(1)).alias("in_correction"), F.count_if(days_between("ts", "month") > grace_days).alias("overdue")
    )


ENTERED_STATUSES_CTES = """entered AS (
    SELECT DISTINCT m.document_id, m.transition_nr, m.status_id IN (
               SELECT status_id FROM v_statuses WHERE enabled = 1 AND lower(name) LIKE '%корректировка%') AS correcting
    FROM v_move_statuses m
    WHERE m.status_id IS NOT NULL
),
times AS (
    SELECT document_id, transition_nr, min(ts) AS ts FROM v_transitions GROUP BY ALL
),
starts AS (
    SELECT document_id, transition_nr AS start_nr
    FROM (SELECT *, lag(correcting, 1, false) OVER (PARTITION BY document_id ORDER BY transition_nr) AS before FROM entered)
    WHERE correcting AND NOT before
)"""

CORRECTION_EPISODES_SQL = with_ctes(ENTERED_STATUSES_CTES) + f"""SELECT r.*, b.ts AS start_ts, e.ts AS end_ts,
       CASE WHEN r.end_nr IS NULL THEN {age_days('b.ts')} ELSE {age_days('b.ts', 'CAST(e.ts AS DATE)')} END AS days
FROM (
    SELECT s.document_id, s.start_nr, min(n.transition_nr) AS end_nr
    FROM starts s
    LEFT JOIN entered n ON n.document_id = s.document_id AND n.transition_nr > s.start_nr AND NOT n.correcting
    GROUP BY s.document_id, s.start_nr
) r
LEFT JOIN times b ON b.document_id = r.document_id AND b.transition_nr = r.start_nr
LEFT JOIN times e ON e.document_id = r.document_id AND e.transition_nr = r.end_nr
"""

CORRECTION_REENTRIES_SQL = with_ctes(ENTERED_STATUSES_CTES) + """SELECT d.document_id, d.filename, r.reentries, r.last_nr, t.ts AS last_ts
FROM (
    SELECT document_id, count(*) - 1 AS reentries, max(start_nr) AS last_nr FROM starts GROUP BY document_id
) r
JOIN v_documents d ON d.document_id = r.document_id AND d.deleted = 0
LEFT JOIN times t ON t.document_id = r.document_id AND t.transition_nr = r.last_nr
WHERE r.reentries > 0
"""

CORRECTION_BACKLOG_HISTORY_SQL = with_ctes(PROJECT_LEVEL_CTE, PROJECT_LINKS_CTE, ENTERED_STATUSES_CTES) + f"""SELECT
    CAST(s.moment AS DATE) AS month, p.project_id, p.project_name, count(*) AS in_correction,
    count(*) FILTER (WHERE date_diff('day', CAST(s.ts AS DATE), CAST(s.moment AS DATE)) > 1) AS overdue
FROM (
    SELECT g.moment, e.document_id, arg_max(e.correcting, e.transition_nr) AS correcting, arg_max(t.ts, e.transition_nr) AS ts
    FROM generate_series(TIMESTAMP '2019-02-01 09:00:00', {AS_OF}, INTERVAL 1 MONTH) g(moment)
    JOIN times t ON t.ts <= g.moment
    JOIN entered e ON e.document_id = t.document_id AND e.transition_nr = t.transition_nr
    GROUP BY g.moment, e.document_id
) s
JOIN v_documents d ON d.document_id = s.document_id
JOIN (SELECT DISTINCT document_id, project_id, project_name FROM project_links) p ON p.document_id = s.document_id
WHERE s.correcting AND d.deleted = 0
  AND lower(d.filename) NOT LIKE '%^игт.%' AND lower(d.filename) NOT LIKE 'элемент%'
  AND lower(d.filename) NOT LIKE 'sheet%' AND lower(d.filename) NOT LIKE '%^копия%'
GROUP BY ALL
"""
