"""Workflow stays, late moves and the dated history on small made-up tables."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from vaultlens.plans import history, stays

DAY = [dt.datetime(2026, 9, d) for d in range(1, 20)]


def moves(spark, rows):
    return SimpleNamespace(transitions=spark.createDataFrame(rows, "document_id long, transition_nr int, ts timestamp_ntz"))


def test_a_stay_ends_at_the_next_higher_number(spark):
    rows = [(1, 1, DAY[0]), (1, 3, DAY[1]), (1, 9000, DAY[4]), (1, 9001, DAY[3]), (1, 9002, None), (1, 1, DAY[0])]
    found = stays.workflow_stay_lengths(moves(spark, rows), "2026-09-10 00:00:00").orderBy("transition_nr").collect()
    assert [(r["transition_nr"], r["next_ts"], r["stay_days"]) for r in found] == [(1, DAY[1], 1), (3, DAY[4], 3), (9000, DAY[3], 0), (9001, None, 6)]


def test_late_moves_with_ties_and_repeats(spark):
    rows = [(1, 1, DAY[5]), (1, 2, DAY[3]), (1, 2, DAY[3]), (1, 2, DAY[6]), (1, 9000, DAY[4]), (1, 9001, DAY[7]), (2, 1, DAY[2]), (2, 1, DAY[1])]
    found = history.out_of_order_transitions(moves(spark, rows)).orderBy("transition_nr").collect()
    assert [tuple(r) for r in found] == [(1, 2, DAY[3], DAY[5]), (1, 9000, DAY[4], DAY[6])]
