"""Workflow stays: how long files wait at each workflow move.

A stay begins when a file reaches a transition number and ends when it reaches the next
higher number that has a date, whatever lies between. Neighbouring moves are found in
blocks of numbers, never with a window over all moves of a document, so a document holding
a large share of the history is spread over many tasks; per-group quantiles are mergeable sketches for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultlens.functions.dates import as_of_column, days_between
from vaultlens.operators.filters import live
from vaultlens.operators.folders import project_level, project_links
from vaultlens.operators.lookups import attribute_values
from vaultlens.plans.vault_sql import AS_OF, age_days
from vaultlens.settings import DESIGNER_ATTRIBUTE, PROJECTS_ANCHOR
from vaultlens.sources.vault import Vault
from vaultlens.sources.workspace import materialize


def workflow_steps(vault: Vault) -> DataFrame:
    """One row per document and transition number: the first time the document reached
    that number."""
    moves = vault.transitions.where(F.col("transition_nr").isNotNull() & F.col("ts").isNotNull())
    return moves.groupBy("document_id", "transition_nr").agg(F.min("ts").alias("ts"))


def with_neighbours(steps: DataFrame, value: str = "ts", block_size: int = 4096) -> DataFrame:
    """Add ``prev_<value>`` and ``next_<value>``: the never-NULL ``value`` at the document's next
    lower and next higher move number. Each block of numbers is sorted on its own."""
    steps = steps.withColumn("block", F.floor(F.col("transition_nr") / block_size))
    in_block = Window.partitionBy("document_id", "block").orderBy("transition_nr")
    ends = steps.groupBy("document_id", "block").agg(
        F.min_by(value, "transition_nr").alias("first"), F.max_by(value, "transition_nr").alias("last")
    )
    blocks = Window.partitionBy("document_id").orderBy("block")
    around = ends.select(
        "document_id", "block", F.lag("last").over(blocks).alias("before"), F.lead("first").over(blocks).alias("after")
    )
    found = steps.withColumns({"previous": F.lag(value).over(in_block), "next": F.lead(value).over(in_block)})
    return found.join(around, ["document_id", "block"]).select(
        "document_id",
        "transition_nr",
        value,
        F.coalesce("previous", "before").alias(f"prev_{value}"),
        F.coalesce("next", "after").alias(f"next_{value}"),
    )


def workflow_stay_lengths(vault: Vault, as_of=None) -> DataFrame:
    """How long each file stayed at each workflow move: one row per document and
    transition number, with the first time it reached that number, the first time it
    reached the next higher one (NULL while the stay is open at the run time) and the stay
    in calendar days (open stays are aged to the run time). Where the next move is stamped
    earlier, it counts as made at once: the stay is 0 days."""
    now = as_of_column(as_of)
    stays = with_neighbours(workflow_steps(vault)).withColumn("next_ts", F.when(F.col("next_ts") <= now, F.col("next_ts")))
    finished = F.greatest(days_between("ts", "next_ts"), F.when(F.col("next_ts").isNotNull(), 0))
    return stays.select(
        "document_id", "transition_nr", "ts", "next_ts", F.coalesce(finished, days_between("ts", now)).cast("int").alias("stay_days")
    )


def workflow_dwell_by_project(vault: Vault, as_of=None, accuracy: int = 10000, anchor: str = PROJECTS_ANCHOR) -> DataFrame:
    """Per project: finished workflow stays of the files linked to it, with the
    approximate median and 90th percentile of their length in days.

    A file linked to a project through several folders counts once. The quantiles are
    mergeable sketches (rank error at most ``1/accuracy`` of the project's stays), so a
    project holding most of the vault's files is summarised without gathering its stays
    in one task.
    """
    stays = workflow_stay_lengths(vault, as_of).where(F.col("next_ts").isNotNull())
    level = project_level(vault.folders, vault.folder_tree, anchor)
    projects = project_links(vault.doc_folders, vault.folder_tree, vault.folders, level).select(
        "document_id", "project_id", "project_name"
    ).distinct()
    q = F.percentile_approx("stay_days", [0.5, 0.9], accuracy)
    return (
        stays.join(projects, "document_id")
        .groupBy("project_id", "project_name")
        .agg(F.count(F.lit(1)).alias("stays"), q.alias("q"))
        .select(
            "project_id",
            "project_name",
            "stays",
            F.col("q")[0].cast("int").alias("median_days"),
            F.col("q")[1].cast("int").alias("p90_days"),
        )
    )


def designer_turnaround(vault: Vault, as_of=None, accuracy: int = 10000, attribute: str = DESIGNER_ATTRIBUTE) -> DataFrame:
    """Per designer (as stored): finished workflow stays of their live files, with the
    approximate median and 90th percentile of the stay in days. Files without a designer
    are left out. The quantiles are mergeable sketches, so a designer owning a large
    share of the files is summarised without gathering their stays in one task. The
    designers are stored first, so that Spark can split the join for a file with very many stays."""
    stays = workflow_stay_lengths(vault, as_of).where(F.col("next_ts").isNotNull())
    owners = materialize(
        live(vault.documents).select("document_id").join(
            attribute_values(vault.variable_values, vault.variables, attribute, "designer"), "document_id"
        )
    )
    q = F.percentile_approx("stay_days", [0.5, 0.9], accuracy)
    return (
        stays.join(owners, "document_id")
        .groupBy("designer")
        .agg(F.count(F.lit(1)).alias("stays"), q.alias("q"))
        .select(
            "designer",
            "stays",
            F.col("q")[0].cast("int").alias("median_days"),
            F.col("q")[1].cast("int").alias("p90_days"),
        )
    )


WORKFLOW_STAY_LENGTHS_SQL = f"""WITH steps AS (
    SELECT document_id, transition_nr, min(ts) AS ts
    FROM v_transitions
    WHERE transition_nr IS NOT NULL AND ts IS NOT NULL
    GROUP BY document_id, transition_nr
)
SELECT document_id, transition_nr, ts,
       CASE WHEN next_ts <= {AS_OF} THEN next_ts END AS next_ts,
       CASE WHEN next_ts <= {AS_OF} THEN greatest({age_days('ts', 'CAST(next_ts AS DATE)')}, 0) ELSE {age_days('ts')} END AS stay_days
FROM (SELECT *, lead(ts) OVER (PARTITION BY document_id ORDER BY transition_nr) AS next_ts FROM steps)
"""
