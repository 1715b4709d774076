"""The overdue risk model: held-out quality and the files it scores."""

from __future__ import annotations

import datetime as dt
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from vaultlens.plans import corrections, risk
from vaultlens.sources.vault import load_vault

AS_OF = "2026-10-01 09:00:00"


@pytest.fixture(scope="module")
def vault(spark, data_dir):
    return load_vault(spark, os.path.join(data_dir, "sf0.01"))


def test_stays_are_labelled_by_their_length(vault):
    stays = risk.stay_examples(vault, AS_OF)
    closed = stays.where(~F.col("is_latest") & F.col("overdue").isNotNull())
    assert closed.count() > 1000
    # an open stay is labelled only once it is longer than the grace period
    open_unknown = stays.where(F.col("overdue").isNull())
    ages = open_unknown.select(F.datediff(F.lit(AS_OF[:10]).cast("date"), F.col("ts").cast("date")).alias("a"))
    assert ages.agg(F.max("a")).first()[0] <= 1


def test_only_the_highest_move_is_the_latest(spark):
    """Made-up moves: file 1 ends with an undated move, file 2 with a dated one."""
    day = [dt.datetime(2026, 9, d) for d in range(1, 9)]
    rows = [(1, 1, day[0]), (1, 2, day[1]), (1, 3, None), (2, 1, day[0]), (2, 4, day[5])]
    moves = spark.createDataFrame(rows, "document_id long, transition_nr int, ts timestamp_ntz")
    found = risk.stay_examples(SimpleNamespace(transitions=moves), "2026-09-07 00:00:00")
    shown = found.select("document_id", "transition_nr", "is_latest", "overdue").orderBy("document_id", "transition_nr")
    assert [tuple(r) for r in shown.collect()] == [(1, 1, False, 0), (2, 1, False, 1), (2, 4, True, None)]


def test_examples_are_bounded(vault):
    assert 100 < risk.fit_risk_model(vault, AS_OF, most_examples=1000).training_rows < 1300


def test_model_beats_chance_on_held_out_documents(vault):
    fitted = risk.fit_risk_model(vault, AS_OF)
    assert fitted.training_rows > 1000
    assert fitted.held_out_auc > 0.6


def test_scored_files_are_in_correction_and_not_yet_overdue(vault):
    scored = risk.overdue_risk(vault, AS_OF).collect()
    assert scored
    assert all(0.0 <= r.overdue_probability <= 1.0 for r in scored)
    assert all(r.age_days <= 1 for r in scored)
    overdue_docs = {r.DocID for r in corrections.overdue_unordered(vault, as_of=AS_OF).collect()}
    candidates = {r.document_id for r in corrections.correction_candidates(vault).collect()}
    scored_docs = {r.document_id for r in scored}
    assert scored_docs <= candidates
    assert not scored_docs & overdue_docs


def test_expected_overdue_per_project(spark, vault):
    per_project = risk.overdue_risk_by_project(vault, AS_OF).collect()
    assert per_project
    for r in per_project:
        assert 0 <= r.expected_overdue <= r.files
        assert 0 <= r.at_risk <= r.files
