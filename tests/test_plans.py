"""Physical plans of the reports: no pair-producing joins, no Python, pruned scans."""

from __future__ import annotations

import os

import pytest

from vaultlens import jobs

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")

REPORTS = (
    "overdue_corrections",
    "outdated_drawings",
    "staged_candidates",
    "newest_matching_drawing",
    "stale_dependency",
    "designer_workload",
    "overdue_grace_curve",
    "status_counts_by_project",
    "out_of_order_transitions",
    "user_activity",
    "workflow_stay_lengths",
    "workflow_dwell_by_project",
    "designer_turnaround",
    "outdated_drawings_by_designer",
    "overdue_changes",
    "status_at_revision",
    "workflow_map",
    "peak_correction_load",
    "correction_survival",
    "folder_rollup",
    "misspelt_designations",
    "correction_reason_words",
    "revision_sessions",
)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_pairwise_join_or_python(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    for node in FORBIDDEN:
        assert node not in text, f"{name} plans {node}"


def test_overdue_scans_only_needed_columns(spark, data_dir):
    report = jobs.overdue_corrections(spark, os.path.join(data_dir, "sf0.001"))
    text = report._jdf.queryExecution().sparkPlan().toString()
    # the revision comments and user ids are never read
    assert "comment" not in text
    assert "ReadSchema: struct<document_id:bigint,transition_nr:int,ts:timestamp_ntz>" in text
