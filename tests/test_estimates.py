"""The approximate summaries stay within their stated error of the exact report."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

from vaultlens import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def location(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def exact(spark, location):
    by_project = defaultdict(list)
    for r in jobs.overdue_corrections(spark, location).collect():
        by_project[r.ProjID].append(r)
    return by_project


def test_distinct_document_estimates(spark, location, exact):
    estimates = {r.ProjID: r for r in jobs.approx_overdue_per_project(spark, location).collect()}
    assert set(estimates) == set(exact)
    for project, report_rows in exact.items():
        true = len({r.DocID for r in report_rows})
        est = estimates[project]
        assert est.report_rows == len(report_rows)
        assert abs(est.documents_estimate - true) <= max(2, 0.1 * true)


def test_delay_quantiles_are_near_the_right_rank(spark, location, exact):
    got = {r.ProjID: r for r in jobs.approx_delay_quantiles(spark, location).collect()}
    assert set(got) == set(exact)
    for project, report_rows in exact.items():
        delays = sorted(r.Delay for r in report_rows)
        n = len(delays)
        assert got[project].report_rows == n
        for q, value in ((0.5, got[project].median_delay), (0.9, got[project].p90_delay)):
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            ranks = [i + 1 for i, d in enumerate(delays) if d == value]
            assert ranks and any(abs(r - target) <= slack for r in ranks), (project, q, value)


def test_dwell_quantiles_are_near_the_right_rank(spark, location):
    from vaultlens.operators.folders import project_level, project_links
    from vaultlens.plans.stays import workflow_stay_lengths
    from vaultlens.sources.vault import load_vault

    vault = load_vault(spark, location)
    level = project_level(vault.folders, vault.folder_tree)
    pairs = project_links(vault.doc_folders, vault.folder_tree, vault.folders, level).select(
        "document_id", "project_id"
    ).distinct()
    stays = workflow_stay_lengths(vault, "2026-10-01 09:00:00").where("next_ts IS NOT NULL")
    exact = defaultdict(list)
    for r in stays.join(pairs, "document_id").select("project_id", "stay_days").collect():
        exact[r.project_id].append(r.stay_days)
    got = {r.project_id: r for r in jobs.workflow_dwell_by_project(spark, location).collect()}
    assert set(got) == set(exact)
    for project, days in exact.items():
        days.sort()
        n = len(days)
        assert got[project].stays == n
        for q, value in ((0.5, got[project].median_days), (0.9, got[project].p90_days)):
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            ranks = [i + 1 for i, d in enumerate(days) if d == value]
            assert ranks and any(abs(r - target) <= slack for r in ranks), (project, q, value)


def test_designer_turnaround_quantiles(spark, location):
    from vaultlens.plans.documents import document_attribute
    from vaultlens.plans.stays import workflow_stay_lengths
    from vaultlens.sources.vault import load_vault

    vault = load_vault(spark, location)
    owners = document_attribute(vault).join(vault.documents.where("deleted = 0").select("document_id"), "document_id")
    stays = workflow_stay_lengths(vault, "2026-10-01 09:00:00").where("next_ts IS NOT NULL")
    exact = defaultdict(list)
    for r in stays.join(owners.where("designer IS NOT NULL"), "document_id").select("designer", "stay_days").collect():
        exact[r.designer].append(r.stay_days)
    got = {r.designer: r for r in jobs.designer_turnaround(spark, location).collect()}
    assert set(got) == set(exact)
    for designer, days in exact.items():
        days.sort()
        n = len(days)
        assert got[designer].stays == n
        for q, value in ((0.5, got[designer].median_days), (0.9, got[designer].p90_days)):
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            ranks = [i + 1 for i, d in enumerate(days) if d == value]
            assert ranks and any(abs(r - target) <= slack for r in ranks), (designer, q, value)
