"""Corrections through time, task lists and name checks on small made-up tables."""

from __future__ import annotations

import datetime as dt

import golden_vault as gv
import pytest

from vaultlens.plans import backlog, episodes
from vaultlens.sources.vault import SCHEMAS, Vault

DAY = [dt.datetime(2026, 9, d) for d in range(1, 20)]
STATUSES = [(1, "Корректировка", 1), (2, "Утверждено", 1), (3, "Корректировка", 0)]


@pytest.fixture(scope="module")
def workflow(spark):
    """File 1 is corrected twice, the second time open; file 2 once, with undated moves."""
    entered = [(1, 1, 2), (1, 2, 1), (1, 2, 1), (1, 4, 1), (1, 9000, 3), (1, 9001, None), (1, 9002, 1), (2, 1, 1), (2, 2, 99)]
    moves = [(1, 2, DAY[3], 7), (1, 2, DAY[1], 7), (1, 9000, DAY[5], 7), (1, 9002, DAY[8], 7), (2, 1, None, 7), (2, 2, DAY[2], 7)]
    files = [(1, "a.sldprt", 1, 0), (2, "b.sldprt", 2, 0)]
    rows = {"v_move_statuses": entered, "v_transitions": moves, "v_statuses": STATUSES, "v_documents": files}
    return Vault.from_frames({name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()})


def test_episodes(workflow):
    found = episodes.correction_episodes(workflow, "2026-09-12 09:00:00").orderBy("document_id", "start_nr").collect()
    assert [tuple(r) for r in found] == [
        (1, 2, 9000, DAY[1], DAY[5], 4),
        (1, 9002, None, DAY[8], None, 3),
        (2, 1, 2, None, DAY[2], None),
    ]


def test_reentries(workflow):
    assert [tuple(r) for r in episodes.correction_reentries(workflow).collect()] == [(1, "a.sldprt", 1, 9002, DAY[8])]


def test_monthly_backlog(spark):
    """Moves at 09:00 on the first count for that month, later ones for the next."""
    frames = gv.frames(spark)
    moves = [(1, 1, dt.datetime(2026, 6, 1, 9), 7), (1, 2, dt.datetime(2026, 8, 1, 9, 1), 7)]
    made = {"v_documents": [(1, "a.sldprt", 1, 0)], "v_doc_folders": [(1, 10), (1, 20)], "v_statuses": STATUSES,
            "v_transitions": moves, "v_move_statuses": [(1, 1, 1), (1, 2, 2)]}
    vault = Vault.from_frames({**frames, **{name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in made.items()}})
    found = episodes.correction_backlog_history(vault).orderBy("month").collect()
    assert [(r.month.month, r.project_id, r.in_correction, r.overdue) for r in found] == [(6, 10, 1, 0), (7, 10, 1, 1), (8, 10, 1, 1)]


def test_changes_fail_on_an_ambiguous_designer_attribute(spark):
    frames = gv.frames(spark)
    twice = frames["v_variables"].union(frames["v_variables"].selectExpr("variable_id + 1000", "name"))
    changes = backlog.overdue_changes(Vault.from_frames({**frames, "v_variables": twice}), "2026-09-24 09:00:00", "2026-10-01 09:00:00")
    with pytest.raises(Exception, match="SCALAR_SUBQUERY_TOO_MANY_ROWS"):
        changes.collect()
