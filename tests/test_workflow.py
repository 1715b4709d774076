"""States, steps, load and length of corrections, folders, names and people on small made-up tables."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import numpy as np
import pytest

import golden_vault as gv
from vaultlens.operators.running import running_max, running_sum
from vaultlens.plans import people, words, workflow
from vaultlens.sources.vault import SCHEMAS, Vault

AS_OF = "2026-10-01 09:00:00"
DAY = [dt.datetime(2026, 9, d) for d in range(1, 29)]
STATUSES = [(1, "Корректировка", 1), (2, "Утверждено", 1)]


def made(spark, **rows):
    """The hand-made vault with some tables replaced."""
    named = {f"v_{name}": spark.createDataFrame(table, SCHEMAS[f"v_{name}"]) for name, table in rows.items()}
    return Vault.from_frames({**gv.frames(spark), **named})


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def rows_of(*expected):
    return sorted(expected, key=repr)


def test_running_totals(spark):
    """Against totals over plain lists, with gaps of several days and NULL values."""
    pick = np.random.default_rng(2)
    events = {(int(k), dt.datetime(2026, 1, 1) + dt.timedelta(hours=int(h))): int(v) if v % 3 else None for k, h, v in pick.integers(0, (3, 300, 50), (200, 3))}
    table = spark.createDataFrame([(k, t, v) for (k, t), v in events.items()], "key int, ts timestamp_ntz, v long")
    for run, total, none in ((running_max, max, None), (running_sum, sum, 0)):
        for r in run(table, ["key"], "ts", "v").collect():
            before = [v for (k, t), v in events.items() if k == r.key and t < r.ts and v is not None]
            now = before + [r.v] * (r.v is not None)
            assert (r.v_now, r.v_before) == (total(now) if now else none, total(before) if before else none)


def test_status_at_revision(spark):
    """Number 3 was made before number 2, so 2 never counts; a move at the time of a revision does."""
    vault = made(
        spark, statuses=STATUSES, move_statuses=[(1, 1, 1), (1, 2, 2), (1, 3, 99), (1, 3, 99), (1, 4, None), (1, 5, 1)],
        transitions=[(1, 1, DAY[2], 7), (1, 1, DAY[3], 7), (1, 2, DAY[6], 7), (1, 3, DAY[5], 7), (1, 4, DAY[6], 7), (1, 5, None, 7)],
        user_revs=[(1, DAY[1]), (1, DAY[2]), (1, DAY[2]), (1, DAY[4]), (1, DAY[9]), (1, None), (2, DAY[1])],
    )
    assert rows(workflow.status_at_revision(vault)) == rows_of(
        (1, DAY[1], None, None, None), (1, DAY[2], 1, 1, "Корректировка"), (1, DAY[4], 1, 1, "Корректировка"), (1, DAY[9], 3, 99, None), (2, DAY[1], None, None, None)
    )


def test_workflow_map(spark):
    vault = made(
        spark, statuses=STATUSES, move_statuses=[(1, 1, 1), (1, 2, 2), (1, 2, 2), (1, 7, 1), (1, 5000, 2), (1, 5001, 2), (2, 1, 1), (2, 2, 5)],
        transitions=[(1, 1, DAY[0], 7), (1, 2, DAY[3], 7), (1, 7, DAY[4], 7), (1, 5000, DAY[2], 7), (2, 1, DAY[0], 7)],
    )
    assert rows(workflow.workflow_map(vault)) == rows_of(
        (1, 2, "Корректировка", "Утверждено", 2, 1, 0.5), (2, 1, "Утверждено", "Корректировка", 1, 1, 1.0),
        (2, 2, "Утверждено", "Утверждено", 1, 1, None), (1, 5, "Корректировка", None, 1, 1, None),
    )


def test_peak_load(spark):
    """File 2 enters as file 1 leaves, so they never count together; file 3 makes two from day 6 to 7."""
    vault = made(
        spark, statuses=STATUSES, documents=[(i, f"{i}.sldprt", 1, int(i == 4)) for i in (1, 2, 3, 4)],
        doc_folders=[(1, 20), (1, 10), (2, 20), (3, 20), (3, 30), (4, 20)],
        move_statuses=[(1, 1, 1), (1, 2, 1), (1, 3, 2), (2, 1, 1), (2, 2, 2), (3, 1, 1), (4, 1, 1)],
        transitions=[(1, 1, DAY[1], 7), (1, 2, DAY[2], 7), (1, 3, DAY[4], 7), (2, 1, DAY[4], 7), (2, 2, DAY[7], 7), (3, 1, DAY[6], 7), (4, 1, DAY[6], 7)],
    )
    assert rows(workflow.peak_correction_load(vault, AS_OF)) == rows_of((10, "Проект А", 2, DAY[6]), (30, "Старое", 1, DAY[6]))
    assert rows(workflow.peak_correction_load(vault, "2026-09-06 00:00:00")) == [(10, "Проект А", 1, DAY[1])]


def test_correction_survival(spark):
    """Lengths 2, 2 and 5 days closed, and one open for 4 days, which counts at risk until then."""
    closed = {1: 2, 2: 2, 3: 5}
    vault = made(
        spark, statuses=STATUSES, doc_folders=[(1, 20), (1, 10), (3, 30)],
        move_statuses=[(d, n, n) for d in closed for n in (1, 2)] + [(4, 1, 1)],
        transitions=[m for d, days in closed.items() for m in ((d, 1, DAY[0], 7), (d, 2, DAY[days], 7))] + [(4, 1, dt.datetime(2026, 9, 27), 7)],
    )
    found = workflow.correction_survival(vault, AS_OF).collect()
    assert sorted((tuple(r)[:4] for r in found), key=repr) == rows_of((None, 2, 4, 2), (None, 5, 1, 1), (10, 2, 1, 1), (30, 5, 1, 1))
    assert {(r.project_id, r.days): r.still_open for r in found} == {(None, 2): 0.5, (None, 5): 0, (10, 2): 0, (30, 5): 0}


def test_misspelt_designations(spark):
    good = "игт.123456.789.01.123"
    slips = [good[:5] + "9" + good[6:], good[:9] + good[10:], good[:3] + "." + good[3:], good[:4] + "21" + good[6:], good.replace("т", "t")]
    far = [good[:4] + "99" + good[6:], good[:-2], good[:4] + "321" + good[7:]]
    names = [good + "СБ.slddrw", good + "И1.docx", *(s.upper() + "И1 лист.DOCX" for s in slips + far), slips[0] + "и1^.docx", slips[0] + "и1.doc"]
    vault = SimpleNamespace(documents=spark.createDataFrame([(i, n, 1, 0) for i, n in enumerate(names)], SCHEMAS["v_documents"]))
    assert rows(words.misspelt_designations(vault)) == rows_of(*((i, names[i], s, good) for i, s in enumerate(slips, 2)))


def test_correction_words(spark):
    """File 1 returned to correction, file 2 didn't, file 3 is deleted and file 4 has no words."""
    vault = made(
        spark, statuses=STATUSES, documents=[(i, f"{i}.sldprt", 1, int(i == 3)) for i in (1, 2, 3, 4)],
        move_statuses=[(1, 1, 1), (1, 2, 2), (1, 3, 1)], transitions=[(1, 1, DAY[1], 7)],
        revisions=[(1, 1, 1, "Ошибка, ошибка в размере2"), (1, 2, 1, "РАЗМЕР"), (2, 1, 1, "в норме"), (3, 1, 1, "удалён"), (4, 1, 1, "12 .."), (4, 2, 1, None)],
    )
    assert rows(words.correction_reason_words(vault)) == rows_of(
        ("ошибка", 1, 1, 2.0), ("размере", 1, 1, 2.0), ("размер", 1, 1, 2.0), ("в", 2, 1, 1.0), ("норме", 1, 0, 0.0)
    )
    never = vault.replace(move_statuses=vault.move_statuses.limit(0))
    assert {r.lift for r in words.correction_reason_words(never).collect()} == {None}


def test_revision_sessions(spark):
    """A pause of exactly eight hours ends a session; midnight doesn't."""
    at = lambda hour: DAY[0] + dt.timedelta(hours=hour)
    vault = made(spark, rev_users=[(5, at(20), 1), (5, at(20), 1), (6, at(20), 1), (5, at(27), 1), (5, at(35), 1), (5, at(20), 99), (5, at(21), None)])
    assert rows(people.revision_sessions(vault)) == rows_of(
        (1, "ivanov", at(20), at(27), 3, 2), (1, "ivanov", at(35), at(35), 1, 1), (99, None, at(20), at(20), 1, 1)
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_key_reviewers(spark, seed):
    """Against the solution of the equations; user 777 passes nothing on."""
    pick = np.random.default_rng(seed)
    moves = [(int(d), n, DAY[0], int(u)) for d in range(12) for n, u in enumerate(pick.integers(1, 15, 3) ** 2)]
    moves += [(50, 0, DAY[0], moves[0][3]), (50, 1, DAY[0], 777)]
    passed = {}
    for a, b in zip(moves, moves[1:]):
        if a[0] == b[0] and a[3] != b[3]:
            passed[a[3], b[3]] = passed.get((a[3], b[3]), 0) + 1
    users = sorted({u for pair in passed for u in pair})
    table = np.array([[passed.get((a, b), 0) for a in users] for b in users], float)
    given = table.sum(0)
    flow = table / np.where(given > 0, given, 1) + (given == 0) / len(users)
    score = np.linalg.solve(np.eye(len(users)) - 0.85 * flow, np.full(len(users), 0.15 / len(users)))
    odd = [(1, None, DAY[0], 3), (1, 0, DAY[1], 500), (2, 9, None, 500)]
    found = {r.user_id: r for r in people.key_reviewers(made(spark, transitions=moves + moves[:5] + odd)).collect()}
    assert sorted(found) == users and (given == 0).any()
    for i, u in enumerate(users):
        assert (found[u].received, found[u].given) == (table[i].sum(), given[i])
        assert found[u].score == pytest.approx(score[i], rel=1e-3)
    assert people.key_reviewers(made(spark, transitions=[])).count() == 0
