"""The workflow over time: states at revisions, steps between states, load and length of corrections.

Times are those of ``v_transitions``, states those of ``v_move_statuses``. A file stands at its
highest-numbered move made so far, also where the times of its moves disagree with their numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultlens.functions.dates import as_of_column, days_between
from vaultlens.operators.filters import exclude_names, live
from vaultlens.operators.folders import project_level, project_links
from vaultlens.operators.lookups import with_attribute
from vaultlens.operators.running import running_max, running_sum
from vaultlens.plans.episodes import CORRECTION_EPISODES_SQL, ENTERED_STATUSES_CTES, correction_episodes, entered_statuses
from vaultlens.plans.stays import with_neighbours, workflow_steps
from vaultlens.plans.vault_sql import AS_OF, DESIGNER_CTE, PROJECT_LEVEL_CTE, PROJECT_LINKS_CTE, with_ctes
from vaultlens.settings import CORRECTION_EXCLUSIONS, CORRECTION_STATUS, DESIGNER_ATTRIBUTE, GRACE_DAYS, PROJECTS_ANCHOR
from vaultlens.sources.vault import Vault
from vaultlens.sources.workspace import materialize


def _projects(vault: Vault, anchor: str) -> DataFrame:
    """Each file once with every project that shows it."""
    level = project_level(vault.folders, vault.folder_tree, anchor)
    links = project_links(vault.doc_folders, vault.folder_tree, vault.folders, level)
    return links.select("document_id", "project_id", "project_name").distinct()


def status_at_revision(vault: Vault) -> DataFrame:
    """The move and the workflow status at which each file stood at each of its dated revisions.

    A move made at the very time of a revision counts. Revisions before the first dated move stay, without
    a status. Moves and revisions are put in one order by time, so no revision is compared with all moves.
    """
    moves = vault.move_statuses.where("status_id IS NOT NULL").distinct().join(workflow_steps(vault), ["document_id", "transition_nr"])
    moves = moves.select("document_id", "ts", F.struct("transition_nr", "status_id").alias("move"), F.lit(False).alias("revision"))
    revisions = vault.user_revs.where("ts IS NOT NULL").select("document_id", "ts", F.lit(None).cast(moves.schema["move"].dataType).alias("move"), F.lit(True).alias("revision"))
    events = moves.union(revisions).groupBy("document_id", "ts").agg(F.max("move").alias("move"), F.max("revision").alias("revision"))
    standing = running_max(events, ["document_id"], "ts", "move").where("revision")
    found = standing.select("document_id", "ts", "move_now.transition_nr", "move_now.status_id")
    names = vault.statuses.select("status_id", F.col("name").alias("status_name"))
    return found.join(names, "status_id", "left").select("document_id", "ts", "transition_nr", "status_id", "status_name")


def workflow_map(vault: Vault) -> DataFrame:
    """How often files step from each workflow status to each other one, how many files do, and the median
    of the days in between (NULL where no step has both times)."""
    moves = vault.move_statuses.where("status_id IS NOT NULL").distinct().join(workflow_steps(vault), ["document_id", "transition_nr"], "left")
    moves = moves.select("document_id", "transition_nr", F.struct("status_id", "ts").alias("entry"))
    steps = with_neighbours(moves, "entry").where("next_entry IS NOT NULL")
    counted = steps.groupBy(F.col("entry.status_id").alias("from_id"), F.col("next_entry.status_id").alias("to_id")).agg(
        F.count(F.lit(1)).alias("steps"),
        F.count_distinct("document_id").alias("documents"),
        F.median(days_between("entry.ts", "next_entry.ts")).alias("median_days"),
    )
    for end in ("from", "to"):
        counted = counted.join(vault.statuses.select(F.col("status_id").alias(f"{end}_id"), F.col("name").alias(f"{end}_name")), f"{end}_id", "left")
    return counted.select("from_id", "to_id", "from_name", "to_name", "steps", "documents", "median_days")


def peak_correction_load(
    vault: Vault,
    as_of=None,
    status_like: str = CORRECTION_STATUS,
    exclude: tuple[str, ...] = CORRECTION_EXCLUSIONS,
    anchor: str = PROJECTS_ANCHOR,
) -> DataFrame:
    """The most files that each project ever had in correction at one moment, and the first such moment.

    Every file adds one to its projects when it enters correction and takes one away when it leaves. Changes
    of the same moment count together. Projects that never had a file in correction are left out.
    """
    files = exclude_names(live(vault.documents), "filename", exclude).select("document_id")
    moves = entered_statuses(vault, status_like).join(workflow_steps(vault), ["document_id", "transition_nr"]).join(files, "document_id")
    moves = moves.where(F.col("ts") <= as_of_column(as_of))
    moves = moves.groupBy("document_id", "ts").agg(F.max(F.struct("transition_nr", "correcting")).alias("move"))
    standing = running_max(moves, ["document_id"], "ts", "move")
    change = F.col("move_now.correcting").cast("long") - F.coalesce(F.col("move_before.correcting").cast("long"), F.lit(0))
    changes = standing.select("document_id", "ts", change.alias("files")).where("files != 0").join(_projects(vault, anchor), "document_id")
    together = changes.groupBy("project_id", "project_name", "ts").agg(F.sum("files").alias("files"))
    loads = running_sum(together, ["project_id"], "ts", "files")
    first = loads.groupBy("project_id", "project_name", F.col("files_now").alias("peak")).agg(F.min("ts").alias("peak_ts"))
    peaks = first.groupBy("project_id", "project_name").agg(F.max(F.struct("peak", "peak_ts")).alias("top"))
    return peaks.select("project_id", "project_name", "top.*").where("peak > 0")


def correction_survival(vault: Vault, as_of=None, status_like: str = CORRECTION_STATUS, anchor: str = PROJECTS_ANCHOR) -> DataFrame:
    """The chance that a correction lasts longer than each number of days, per project and over all (NULL project).

    Open corrections count as long as they have lasted so far and never as closed. There is one row for each
    length that a closed correction had. Corrections are counted by length first, so a curve has as many rows
    as days, however many corrections it covers.
    """
    lengths = correction_episodes(vault, as_of, status_like).where("days >= 0").select("document_id", "days", F.col("end_nr").isNotNull().cast("long").alias("closed"))
    placed = lengths.join(_projects(vault, anchor).select("document_id", "project_id"), "document_id")
    curves = placed.select("project_id", "days", "closed").union(lengths.select(F.lit(None).cast("long"), "days", "closed"))
    counted = curves.groupBy("project_id", "days").agg(F.count(F.lit(1)).alias("corrections"), F.sum("closed").alias("closed"))
    longest_first = Window.partitionBy("project_id").orderBy(F.desc("days"))
    at_risk = counted.withColumn("at_risk", F.sum("corrections").over(longest_first)).where("closed > 0")
    still_open = F.product(1 - F.col("closed") / F.col("at_risk")).over(Window.partitionBy("project_id").orderBy("days"))
    return at_risk.select("project_id", "days", "at_risk", "closed", still_open.alias("still_open"))


def overdue_alerts(
    vault: Vault,
    as_of=None,
    grace_days: int = GRACE_DAYS,
    status_like: str = CORRECTION_STATUS,
    exclude: tuple[str, ...] = CORRECTION_EXCLUSIONS,
    attribute: str = DESIGNER_ATTRIBUTE,
) -> DataFrame:
    """One alert for each move into correction at which a file still stood when it became overdue.

    A move falls due at midnight, when it is more than ``grace_days`` days old. It raises an alert if that
    is no later than the run time and the file has made no higher-numbered move until then.
    """
    files = exclude_names(live(vault.documents), "filename", exclude).select("document_id", "filename")
    moves = entered_statuses(vault, status_like).join(workflow_steps(vault), ["document_id", "transition_nr"]).join(files.select("document_id"), "document_id")
    moves = materialize(moves)  # read several times below
    due = F.date_add(F.to_date("ts"), grace_days + 1).cast("timestamp_ntz")
    waiting = moves.where("correcting").select("document_id", "transition_nr", F.col("ts").alias("moved_ts"), due.alias("due_ts"))
    waiting = waiting.where(F.col("due_ts") <= as_of_column(as_of))
    events = moves.select("document_id", "ts", "transition_nr").union(waiting.select("document_id", "due_ts", F.lit(None).cast("int")))
    events = events.groupBy("document_id", "ts").agg(F.max("transition_nr").alias("number"))
    standing = running_max(events, ["document_id"], "ts", "number").select("document_id", F.col("ts").alias("due_ts"), F.col("number_now").alias("transition_nr"))
    alerts = waiting.join(standing, ["document_id", "due_ts", "transition_nr"]).join(files, "document_id")
    alerts = with_attribute(alerts, vault.variable_values, vault.variables, attribute, "designer")
    return alerts.select("document_id", "transition_nr", "filename", "designer", "moved_ts", "due_ts")


_DATED_MOVES_CTE = """dated AS (
    SELECT m.document_id, m.transition_nr, m.status_id, t.ts
    FROM (SELECT DISTINCT * FROM v_move_statuses WHERE status_id IS NOT NULL) m
    LEFT JOIN (SELECT document_id, transition_nr, min(ts) AS ts FROM v_transitions GROUP BY ALL) t
      ON t.document_id = m.document_id AND t.transition_nr = m.transition_nr
)"""

STATUS_AT_REVISION_SQL = with_ctes(_DATED_MOVES_CTE) + """SELECT r.*, s.name AS status_name
FROM (
    SELECT v.document_id, v.ts, max(m.transition_nr) AS transition_nr, arg_max(m.status_id, m.transition_nr) AS status_id
    FROM (SELECT DISTINCT document_id, ts FROM v_user_revs WHERE ts IS NOT NULL) v
    LEFT JOIN dated m ON m.document_id = v.document_id AND m.ts <= v.ts
    GROUP BY v.document_id, v.ts
) r
LEFT JOIN v_statuses s ON s.status_id = r.status_id
"""

WORKFLOW_MAP_SQL = with_ctes(_DATED_MOVES_CTE) + """SELECT a.status_id AS from_id, b.status_id AS to_id, f.name AS from_name, t.name AS to_name,
       count(*) AS steps, count(DISTINCT a.document_id) AS documents,
       median(date_diff('day', CAST(a.ts AS DATE), CAST(b.ts AS DATE))) AS median_days
FROM (SELECT *, row_number() OVER (PARTITION BY document_id ORDER BY transition_nr) AS place FROM dated) a
JOIN (SELECT *, row_number() OVER (PARTITION BY document_id ORDER BY transition_nr) AS place FROM dated) b
  ON b.document_id = a.document_id AND b.place = a.place + 1
LEFT JOIN v_statuses f ON f.status_id = a.status_id
LEFT JOIN v_statuses t ON t.status_id = b.status_id
GROUP BY ALL
"""

PEAK_CORRECTION_LOAD_SQL = with_ctes(PROJECT_LEVEL_CTE, PROJECT_LINKS_CTE, ENTERED_STATUSES_CTES) + f"""SELECT project_id, project_name, max(load) AS peak, arg_min(ts, (-load, ts)) AS peak_ts
FROM (
    SELECT m.ts, p.project_id, p.project_name, count(DISTINCT e.document_id) FILTER (WHERE e.correcting) AS load
    FROM (SELECT DISTINCT p.project_id, p.project_name, t.ts FROM times t JOIN project_links p ON p.document_id = t.document_id WHERE t.ts <= {AS_OF}) m
    JOIN (SELECT DISTINCT document_id, project_id, project_name FROM project_links) p ON p.project_id = m.project_id
    JOIN v_documents d ON d.document_id = p.document_id
    JOIN (
        SELECT e.document_id, e.correcting, t.ts, min(n.ts) AS until
        FROM entered e
        JOIN times t ON t.document_id = e.document_id AND t.transition_nr = e.transition_nr AND t.ts IS NOT NULL
        LEFT JOIN (SELECT e.document_id, e.transition_nr, t.ts FROM entered e JOIN times t ON t.document_id = e.document_id AND t.transition_nr = e.transition_nr) n
          ON n.document_id = e.document_id AND n.transition_nr > e.transition_nr
        GROUP BY e.document_id, e.transition_nr, e.correcting, t.ts
    ) e ON e.document_id = p.document_id AND e.ts <= m.ts AND (e.until IS NULL OR e.until > m.ts)
    WHERE d.deleted = 0
      AND lower(d.filename) NOT LIKE '%^игт.%' AND lower(d.filename) NOT LIKE 'элемент%'
      AND lower(d.filename) NOT LIKE 'sheet%' AND lower(d.filename) NOT LIKE '%^копия%'
    GROUP BY ALL
)
GROUP BY ALL
HAVING max(load) > 0
"""

_CURVES_CTES = f"""corrections AS (
    SELECT document_id, days, end_nr IS NOT NULL AS closed FROM ({CORRECTION_EPISODES_SQL}) WHERE days >= 0
),
members AS (
    SELECT NULL AS project_id, days, closed FROM corrections
    UNION ALL
    SELECT p.project_id, c.days, c.closed
    FROM corrections c JOIN (SELECT DISTINCT document_id, project_id FROM project_links) p ON p.document_id = c.document_id
),
curves AS (
    SELECT d.project_id, d.days, count(*) FILTER (WHERE m.days >= d.days) AS at_risk,
           count(*) FILTER (WHERE m.closed AND m.days = d.days) AS closed
    FROM (SELECT DISTINCT project_id, days FROM members WHERE closed) d
    JOIN members m ON m.project_id IS NOT DISTINCT FROM d.project_id
    GROUP BY d.project_id, d.days
)"""

CORRECTION_SURVIVAL_SQL = with_ctes(PROJECT_LEVEL_CTE, PROJECT_LINKS_CTE, _CURVES_CTES) + """SELECT c.*, (
    SELECT product(1 - o.closed / o.at_risk) FROM curves o
    WHERE o.project_id IS NOT DISTINCT FROM c.project_id AND o.days <= c.days) AS still_open
FROM curves c
"""

OVERDUE_ALERTS_SQL = with_ctes(DESIGNER_CTE, ENTERED_STATUSES_CTES) + f"""SELECT m.document_id, m.transition_nr, d.filename, a.value AS designer, m.ts AS moved_ts, m.due_ts
FROM (
    SELECT e.*, t.ts, CAST(CAST(t.ts AS DATE) + 2 AS TIMESTAMP) AS due_ts
    FROM entered e JOIN times t ON t.document_id = e.document_id AND t.transition_nr = e.transition_nr
) m
JOIN v_documents d ON d.document_id = m.document_id
LEFT JOIN designer a ON a.document_id = m.document_id
WHERE m.correcting AND m.due_ts <= {AS_OF} AND d.deleted = 0
  AND lower(d.filename) NOT LIKE '%^игт.%' AND lower(d.filename) NOT LIKE 'элемент%'
  AND lower(d.filename) NOT LIKE 'sheet%' AND lower(d.filename) NOT LIKE '%^копия%'
  AND NOT EXISTS (
      SELECT 1 FROM entered h JOIN times t ON t.document_id = h.document_id AND t.transition_nr = h.transition_nr
      WHERE h.document_id = m.document_id AND h.transition_nr > m.transition_nr AND t.ts <= m.due_ts)
"""
