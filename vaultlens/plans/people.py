"""Who works on the files: sessions of revisions, and the people through whose hands files pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultlens.operators.running import running_max
from vaultlens.plans.stays import with_neighbours
from vaultlens.sources.vault import Vault
from vaultlens.sources.workspace import materialize

SESSION_PAUSE_HOURS = 8

# How much of a person's weight comes from those who hand files to them.
DAMPING = 0.85


def revision_sessions(vault: Vault, pause_hours: int = SESSION_PAUSE_HOURS) -> DataFrame:
    """Each user's runs of revisions without a pause of ``pause_hours`` or more, with the files touched.

    A user's revisions are put in order a day at a time, so a service account that makes a large share of
    all revisions is spread over many tasks.
    """
    revisions = vault.rev_users.where("user_id IS NOT NULL AND ts IS NOT NULL").distinct()
    times = revisions.groupBy("user_id", "ts").agg(F.first("ts").alias("seen"))
    paused = F.col("seen_before").isNull() | (F.col("ts") >= F.col("seen_before") + F.expr(f"INTERVAL {pause_hours} HOURS"))
    begun = running_max(times, ["user_id"], "ts", "seen").select("user_id", "ts", F.when(paused, F.col("ts")).alias("start"))
    sessions = running_max(begun, ["user_id"], "ts", "start").select("user_id", "ts", F.col("start_now").alias("start_ts"))
    files = revisions.join(sessions, ["user_id", "ts"]).groupBy("user_id", "start_ts", "document_id").agg(
        F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("revisions")
    )
    found = files.groupBy("user_id", "start_ts").agg(
        F.max("end_ts").alias("end_ts"), F.sum("revisions").alias("revisions"), F.count(F.lit(1)).alias("documents")
    )
    return found.join(vault.users.select("user_id", "login"), "user_id", "left").select(
        "user_id", "login", "start_ts", "end_ts", "revisions", "documents"
    )


def handovers(vault: Vault) -> DataFrame:
    """How often each user passed a file on to each other one: giver, receiver and times.

    A file is handed over where two neighbouring moves, in order of their numbers, have different users. Of
    several moves with one number, the earliest counts.
    """
    moves = vault.transitions.dropna().groupBy("document_id", "transition_nr").agg(F.min(F.struct("ts", "user_id")).alias("move"))
    steps = with_neighbours(moves.select("document_id", "transition_nr", "move.user_id"), "user_id")
    passed = steps.where("next_user_id != user_id")
    return passed.groupBy(F.col("user_id").alias("giver"), F.col("next_user_id").alias("receiver")).agg(F.count(F.lit(1)).alias("times"))


def key_reviewers(vault: Vault, damping: float = DAMPING, accuracy: float = 1e-5, rounds_at_once: int = 4) -> DataFrame:
    """Rank people by how many files reach them, files from important people counting more.

    A person's weight is 1 plus ``damping`` times what others pass on: each giver's weight, split by how often
    they handed files to whom. Weights are refined until none changes by more than ``accuracy`` of itself,
    then scaled to sum to 1. That equals letting people who pass nothing on share their weight among all.
    """
    edges = materialize(handovers(vault))
    given = edges.groupBy(F.col("giver").alias("user_id")).agg(F.sum("times").alias("given"))
    received = edges.groupBy(F.col("receiver").alias("user_id")).agg(F.sum("times").alias("received"))
    people = materialize(given.join(received, "user_id", "full").na.fill(0, ["given", "received"]))
    shares = materialize(edges.join(given.withColumnRenamed("user_id", "giver"), "giver").select("giver", "receiver", (F.col("times") / F.col("given")).alias("share")))
    # Begin with weights in proportion to what people receive, which have the right sum and are near the result.
    usual = people.agg(F.avg("received")).scalar()
    weights = people.select("user_id", (1 + damping / (1 - damping) * F.col("received") / usual).alias("weight"))
    while True:
        for _ in range(rounds_at_once):
            before = weights
            passed = shares.join(before.withColumnRenamed("user_id", "giver"), "giver").groupBy(F.col("receiver").alias("user_id")).agg(
                F.sum(F.col("weight") * F.col("share")).alias("passed")
            )
            weights = people.select("user_id").join(passed, "user_id", "left").select(
                "user_id", (1 + damping * F.coalesce("passed", F.lit(0.0))).alias("weight")
            )
        weights = materialize(weights.join(before.withColumnRenamed("weight", "before"), "user_id"))
        change = weights.agg(F.max(F.abs(F.col("weight") / F.col("before") - 1))).first()[0]
        if change is None or change <= accuracy:
            break
        weights = weights.drop("before")
    total = weights.agg(F.sum("weight")).scalar()
    return (
        people.join(weights, "user_id")
        .join(vault.users.select("user_id", "login"), "user_id", "left")
        .select("user_id", "login", "received", "given", (F.col("weight") / total).alias("score"))
    )


REVISION_SESSIONS_SQL = """WITH revisions AS (
    SELECT DISTINCT * FROM v_rev_users WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
gaps AS (
    SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS before FROM revisions
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE before IS NULL OR ts >= before + INTERVAL 8 HOURS) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM gaps
)
SELECT n.user_id, u.login, min(n.ts) AS start_ts, max(n.ts) AS end_ts, count(*) AS revisions, count(DISTINCT n.document_id) AS documents
FROM numbered n LEFT JOIN v_users u ON u.user_id = n.user_id
GROUP BY n.user_id, u.login, n.session
"""
