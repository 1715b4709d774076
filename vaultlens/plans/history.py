"""Workflow and revision history: latest moves, ages, ties, ordering faults and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultlens.functions.dates import as_of_column, date_label, days_between, delay, month_label
from vaultlens.operators.history import (
    first_revision_authors,
    last_revision,
    latest_transitions,
)
from vaultlens.plans.vault_sql import AS_OF, DOCUMENT_TS_CTE, LATEST_MOVES_CTE, age_days, with_ctes
from vaultlens.settings import GRACE_DAYS
from vaultlens.sources.vault import Vault

TRANSITION_COLUMNS = ("document_id", "transition_nr", "ts", "user_id")


def last_revision_date(vault: Vault) -> DataFrame:
    """Per document with dated revisions: latest time and number of revision rows."""
    return last_revision(vault.user_revs).select("document_id", "last_ts", "revisions")


def documents_last_revised(vault: Vault) -> DataFrame:
    """Every document with its latest revision date (NULL when it has none)."""
    dates = last_revision(vault.user_revs).select("document_id", "last_ts")
    return vault.documents.select("document_id", "filename").join(dates, "document_id", "left")


def day_difference(vault: Vault, as_of=None) -> DataFrame:
    """Every workflow move with its signed calendar-day distance to the run date."""
    return vault.transitions.select(
        "document_id", "transition_nr", "ts", days_between("ts", as_of_column(as_of)).alias("days")
    )


def date_labels(vault: Vault) -> DataFrame:
    """Every workflow move with the report's day label."""
    return vault.transitions.select("document_id", "ts", date_label("ts").alias("label"))


def delay_case(vault: Vault, as_of=None, grace_days: int = GRACE_DAYS) -> DataFrame:
    """The overdue report's delay formula over every dated latest move, without the age
    filter, so that both of its branches are visible."""
    latest = latest_transitions(vault.transitions.select(*TRANSITION_COLUMNS)).where(F.col("ts").isNotNull())
    aged = latest.withColumn("age", days_between("ts", as_of_column(as_of)))
    return aged.select("document_id", "transition_nr", "ts", "age", delay("age", grace_days).alias("delay"))


def transitions_distinct(vault: Vault) -> DataFrame:
    """Workflow history without repeated rows."""
    return vault.transitions.select(*TRANSITION_COLUMNS).distinct()


def age_threshold(vault: Vault, as_of=None, days: int = GRACE_DAYS) -> DataFrame:
    """Workflow moves more than ``days`` calendar days before the run date, with their age."""
    aged = vault.transitions.select(*TRANSITION_COLUMNS, days_between("ts", as_of_column(as_of)).alias("age"))
    return aged.where(F.col("age") > days)


def future_dated_history(vault: Vault, as_of=None) -> DataFrame:
    """History rows stamped after the run time, from workflow moves and dated revisions."""
    now = as_of_column(as_of)
    moves = vault.transitions.where(F.col("ts") > now).select(
        F.lit("v_transitions").alias("source"), "document_id", "ts"
    )
    revs = vault.user_revs.where(F.col("ts") > now).select(
        F.lit("v_user_revs").alias("source"), "document_id", "ts"
    )
    return moves.unionByName(revs)


def latest_transition(vault: Vault) -> DataFrame:
    """Each document's moves carrying its highest transition number, ties and repeats kept."""
    return latest_transitions(vault.transitions.select(*TRANSITION_COLUMNS))


def transition_ties(vault: Vault) -> DataFrame:
    """Documents whose highest transition number occurs in two or more rows, with the
    number of such rows and of distinct days among them."""
    latest = latest_transitions(vault.transitions.select("document_id", "transition_nr", "ts"))
    return (
        latest.groupBy("document_id")
        .agg(
            F.max("transition_nr").alias("last_nr"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.col("ts").cast("date")).alias("days"),
        )
        .where(F.col("rows") >= 2)
    )


def out_of_order_transitions(vault: Vault, block_size: int = 4096) -> DataFrame:
    """Moves stamped earlier than some lower-numbered move of the same document, with the
    latest such earlier time. Repeated rows count once.

    The running maximum over transition numbers is computed in blocks of ``block_size``
    numbers: one window runs within each block, another over the blocks' maxima. No task
    holds more than one block of a document, so a document with millions of moves is
    spread over many tasks.
    """
    moves = (
        vault.transitions.where(F.col("transition_nr").isNotNull() & F.col("ts").isNotNull())
        .select("document_id", "transition_nr", "ts", F.floor(F.col("transition_nr") / block_size).alias("block"))
        .distinct()
    )
    lower_numbers = Window.partitionBy("document_id", "block").orderBy("transition_nr").rangeBetween(Window.unboundedPreceding, -1)
    earlier_blocks = Window.partitionBy("document_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    per_block = moves.groupBy("document_id", "block").agg(F.max("ts").alias("block_max"))
    before = per_block.select("document_id", "block", F.max("block_max").over(earlier_blocks).alias("blocks_prev"))
    return (
        moves.withColumn("within_prev", F.max("ts").over(lower_numbers))
        .join(before, ["document_id", "block"])
        .withColumn("latest_earlier_ts", F.greatest("within_prev", "blocks_prev"))
        .where(F.col("latest_earlier_ts") > F.col("ts"))
        .select("document_id", "transition_nr", "ts", "latest_earlier_ts")
    )


def current_document_state(vault: Vault, as_of=None) -> DataFrame:
    """Every document with its latest move (number and time), status and age in days."""
    last = (
        vault.transitions.where(F.col("transition_nr").isNotNull())
        .groupBy("document_id")
        .agg(F.max(F.struct("transition_nr", "ts")).alias("m"))
        .select("document_id", F.col("m.transition_nr").alias("last_nr"), F.col("m.ts").alias("last_ts"))
    )
    statuses = vault.statuses.select("status_id", F.col("name").alias("status_name"), "enabled")
    return (
        vault.documents.select("document_id", "status_id", "deleted")
        .join(last, "document_id", "left")
        .join(statuses, "status_id", "left")
        .select(
            "document_id",
            "last_nr",
            "last_ts",
            "status_name",
            "enabled",
            "deleted",
            days_between("last_ts", as_of_column(as_of)).alias("age_days"),
        )
    )


def first_revision_by_known_user(vault: Vault) -> DataFrame:
    """Documents whose revision 1 was made by a user in the directory."""
    return first_revision_authors(vault.revisions, vault.users)


def unknown_author_revisions(vault: Vault) -> DataFrame:
    """Revisions by users missing from the directory, with how often each occurs."""
    return (
        vault.revisions.join(vault.users.select("user_id"), "user_id", "left_anti")
        .groupBy("document_id", "rev_nr", "user_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def missing_first_revision(vault: Vault) -> DataFrame:
    """Documents without a revision 1, with the smallest revision number they have."""
    per_doc = vault.revisions.groupBy("document_id").agg(
        F.min("rev_nr").alias("first_rev"),
        F.max(F.when(F.col("rev_nr") == 1, F.lit(1))).alias("has_first"),
    )
    return (
        vault.documents.select("document_id")
        .join(per_doc, "document_id", "left")
        .where(F.col("has_first").isNull())
        .select("document_id", "first_rev")
    )


def revision_activity_monthly(vault: Vault) -> DataFrame:
    """Dated revisions per calendar month: rows and distinct documents."""
    return (
        vault.user_revs.where(F.col("ts").isNotNull())
        .groupBy(month_label("ts").alias("month"))
        .agg(F.count(F.lit(1)).alias("revisions"), F.count_distinct("document_id").alias("documents"))
    )


def user_activity(vault: Vault) -> DataFrame:
    """Per user seen in revisions or workflow moves: login (NULL for users no longer in
    the directory), revisions, moves and distinct documents touched."""
    events = vault.revisions.select(
        "user_id", "document_id", F.lit(1).alias("is_rev"), F.lit(0).alias("is_move")
    ).unionByName(
        vault.transitions.select("user_id", "document_id", F.lit(0).alias("is_rev"), F.lit(1).alias("is_move"))
    ).where(F.col("user_id").isNotNull())
    per_user = events.groupBy("user_id").agg(
        F.sum("is_rev").cast("long").alias("revisions"),
        F.sum("is_move").cast("long").alias("transitions"),
        F.count_distinct("document_id").alias("documents"),
    )
    return per_user.join(vault.users.select("user_id", "login"), "user_id", "left").select(
        "user_id", "login", "revisions", "transitions", "documents"
    )


# The same results as plain SQL over the vault tables, for the tests' independent check.

LAST_REVISION_DATE_SQL = """SELECT document_id, max(ts) AS last_ts, count(*) AS revisions
FROM v_user_revs GROUP BY document_id
"""

DOCUMENTS_LAST_REVISED_SQL = with_ctes(DOCUMENT_TS_CTE) + """SELECT d.document_id, d.filename, r.ts AS last_ts
FROM v_documents d LEFT JOIN document_ts r ON r.document_id = d.document_id
"""

DAY_DIFFERENCE_SQL = f"SELECT document_id, transition_nr, ts, {age_days('ts')} AS days FROM v_transitions\n"

DATE_LABEL_SQL = "SELECT document_id, ts, strftime(ts, '%d.%m.%Y') || '  ' AS label FROM v_transitions\n"

DELAY_CASE_SQL = with_ctes(LATEST_MOVES_CTE) + f"""SELECT document_id, transition_nr, ts, {age_days('ts')} AS age,
       CASE WHEN {age_days('ts')} - {GRACE_DAYS} IN (0, -1) THEN 1 ELSE {age_days('ts')} END AS delay
FROM latest_moves
WHERE ts IS NOT NULL
"""

TRANSITIONS_DISTINCT_SQL = "SELECT DISTINCT document_id, transition_nr, ts, user_id FROM v_transitions\n"

AGE_THRESHOLD_SQL = f"""SELECT document_id, transition_nr, ts, user_id, {age_days('ts')} AS age
FROM v_transitions
WHERE {age_days('ts')} > {GRACE_DAYS}
"""

FUTURE_DATED_HISTORY_SQL = f"""SELECT 'v_transitions' AS source, document_id, ts FROM v_transitions WHERE ts > {AS_OF}
UNION ALL
SELECT 'v_user_revs' AS source, document_id, ts FROM v_user_revs WHERE ts > {AS_OF}
"""

LATEST_TRANSITION_SQL = with_ctes(LATEST_MOVES_CTE) + "SELECT document_id, transition_nr, ts, user_id FROM latest_moves\n"

TRANSITION_TIES_SQL = with_ctes(LATEST_MOVES_CTE) + """SELECT document_id, max(transition_nr) AS last_nr, count(*) AS rows,
       count(DISTINCT CAST(ts AS DATE)) AS days
FROM latest_moves
GROUP BY document_id
HAVING count(*) >= 2
"""

OUT_OF_ORDER_TRANSITIONS_SQL = """SELECT DISTINCT t.document_id, t.transition_nr, t.ts,
       (SELECT max(e.ts) FROM v_transitions e
        WHERE e.document_id = t.document_id AND e.transition_nr < t.transition_nr) AS latest_earlier_ts
FROM v_transitions t
WHERE t.transition_nr IS NOT NULL AND t.ts IS NOT NULL
  AND EXISTS (
    SELECT 1 FROM v_transitions e
    WHERE e.document_id = t.document_id AND e.transition_nr < t.transition_nr AND e.ts > t.ts)
"""

CURRENT_DOCUMENT_STATE_SQL = with_ctes(LATEST_MOVES_CTE) + f""", last_move AS (
    SELECT document_id, max(transition_nr) AS last_nr, max(ts) AS last_ts
    FROM latest_moves GROUP BY document_id
)
SELECT d.document_id, m.last_nr, m.last_ts, s.name AS status_name, s.enabled, d.deleted,
       {age_days('m.last_ts')} AS age_days
FROM v_documents d
LEFT JOIN last_move m ON m.document_id = d.document_id
LEFT JOIN v_statuses s ON s.status_id = d.status_id
"""

FIRST_REVISION_BY_KNOWN_USER_SQL = """SELECT DISTINCT r.document_id
FROM v_revisions r JOIN v_users u ON u.user_id = r.user_id
WHERE r.rev_nr = 1
"""

UNKNOWN_AUTHOR_REVISIONS_SQL = """SELECT document_id, rev_nr, user_id, count(*) AS rows
FROM v_revisions
WHERE user_id NOT IN (SELECT user_id FROM v_users)
GROUP BY document_id, rev_nr, user_id
"""

MISSING_FIRST_REVISION_SQL = """SELECT d.document_id, (SELECT min(r.rev_nr) FROM v_revisions r WHERE r.document_id = d.document_id) AS first_rev
FROM v_documents d
WHERE NOT EXISTS (SELECT 1 FROM v_revisions r WHERE r.document_id = d.document_id AND r.rev_nr = 1)
"""

REVISION_ACTIVITY_MONTHLY_SQL = """SELECT strftime(ts, '%Y-%m') AS month, count(*) AS revisions, count(DISTINCT document_id) AS documents
FROM v_user_revs
WHERE ts IS NOT NULL
GROUP BY strftime(ts, '%Y-%m')
"""

USER_ACTIVITY_SQL = """WITH acts AS (
    SELECT user_id, document_id, 1 AS is_revision, 0 AS is_transition FROM v_revisions WHERE user_id IS NOT NULL
    UNION ALL
    SELECT user_id, document_id, 0, 1 FROM v_transitions WHERE user_id IS NOT NULL
)
SELECT a.user_id, u.login, sum(a.is_revision) AS revisions, sum(a.is_transition) AS transitions,
       count(DISTINCT a.document_id) AS documents
FROM acts a LEFT JOIN v_users u ON u.user_id = a.user_id
GROUP BY a.user_id, u.login
"""
