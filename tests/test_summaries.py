"""Summaries and quality jobs on the hand-made vault, with every expected row worked out by hand."""

from __future__ import annotations

import pytest

import golden_vault as gv
from vaultlens.plans import backlog, documents, drawings, history, quality
from vaultlens.sources.vault import Vault

AS_OF = "2026-10-01 09:00:00"
STATUS = {s[0]: s[1] for s in gv.STATUSES}


@pytest.fixture(scope="module")
def vault(spark):
    return Vault.from_frames(gv.frames(spark))


def changed(spark, **rows):
    """The hand-made vault with more rows in some tables."""
    return Vault.from_frames(gv.frames(spark, {**gv.ROWS, **{f"v_{name}": gv.ROWS[f"v_{name}"] + more for name, more in rows.items()}}))


def rows(df, *columns):
    """All rows of ``df``, each of which must be there once."""
    found = [tuple(r) for r in (df.select(*columns) if columns else df).collect()]
    assert len(found) == len(set(found))
    return set(found)


def by_designation(df, *columns):
    """Rows by the six digits that tell the made-up designations apart."""
    return {r.designation[4:10]: tuple(r[c] for c in columns) for r in df.collect()}


def test_overdue_totals(vault):
    assert rows(backlog.overdue_by_project(vault, as_of=AS_OF)) == {
        (10, "Проект А", 2, 3, 61), (11, "Проект Б", 1, 1, 2), (30, "Старое", 1, 1, 2),
    }
    assert rows(backlog.overdue_by_folder(vault, as_of=AS_OF)) == {
        (10, 10, "Проект А", 1, 2, 61), (20, 10, "Проект А", 1, 1, 6), (11, 11, "Проект Б", 1, 1, 2), (30, 30, "Старое", 1, 1, 2),
    }
    assert rows(backlog.overdue_by_status(vault, as_of=AS_OF)) == {(1, STATUS[1], 2, 3, 61), (6, STATUS[6], 1, 2, 2)}
    assert rows(backlog.overdue_by_designer(vault, as_of=AS_OF)) == {("Иванов", 1, 6), ("Сидоров", 1, 2), (None, 1, 61)}


def test_overdue_ages(vault):
    """With no grace period, file 102 joins the report: its move is one calendar day old."""
    ages = backlog.correction_backlog_ageing(vault, as_of=AS_OF).collect()
    assert [tuple(r) for r in ages] == [("2-7", 2), ("8-30", 0), ("31-90", 1), ("91-365", 0), (">365", 0)]
    curve = [tuple(r) for r in backlog.overdue_grace_curve(vault, as_of=AS_OF).collect()]
    assert curve == [(0, 6, 4), (1, 5, 3), *((g, 3, 2) for g in range(2, 6)), *((g, 2, 1) for g in range(6, 31))]


def test_changes_between_runs(vault):
    found = backlog.overdue_changes(vault, before="2026-09-28 09:00:00", after=AS_OF)
    assert rows(found) == {(101, folder, folder, "29.09.2026  ", "new", 2) for folder in (11, 30)}


def test_designers(vault):
    assert rows(backlog.designer_workload(vault, as_of=AS_OF)) == {("Иванов", 1, 1, 1), ("Сидоров", 1, 1, 1), ("Кузнецов   ", 1, 0, 0)}


def test_backlog_of_stored_reports(spark):
    report = [("2026-10-01", 10, "А", 1, 5), ("2026-10-01", 10, "А", 1, 7), ("2026-10-01", 10, "А", 2, 3), ("2026-10-02", 10, "А", 1, 8)]
    stored = spark.createDataFrame(report, "run_date string, ProjID long, ProjName string, DocID long, Delay int")
    assert rows(backlog.backlog_trend(stored)) == {("2026-10-01", 10, "А", 2, 3, 7), ("2026-10-02", 10, "А", 1, 1, 8)}


def test_outdated_totals(vault):
    assert rows(drawings.outdated_by_project(vault, as_of=AS_OF)) == {("Проект А", 2, 2, -4, 22), ("Старое", 1, 1, -4, -4)}
    assert rows(drawings.outdated_by_designer(vault, as_of=AS_OF)) == {(None, 1, 2, -4), ("Кузнецов   ", 1, 1, 22)}
    assert rows(drawings.outdated_by_project_age(vault, as_of=AS_OF)) == {("Проект А", "<=30", 2, 2), ("Старое", "<=30", 1, 1)}
    later = drawings.outdated_by_project_age(vault, as_of="2026-10-10 09:00:00")
    assert rows(later) == {("Проект А", "<=30", 1, 1), ("Проект А", "31-90", 1, 1), ("Старое", "<=30", 1, 1)}
    placed = drawings.outdated_with_position(vault, as_of=AS_OF)
    assert rows(placed, "Position", "DocumentID", "ProjectID") == {(1, 210, 10), (2, 210, 30), (3, 200, 20)}


def test_companions_beside_their_drawings(spark, vault):
    """The drawing of 220 is as old as its companion, until it is revised two days later."""
    lags = drawings.drawing_lag_days(vault)
    assert rows(lags, "document_id", "folder_id", "lag_days", "stale") == {
        (200, 20, 3, True), (210, 10, None, True), (210, 30, None, True), (220, 20, 0, False),
    }
    assert drawings.drawings_ahead_of_companions(vault).isEmpty()
    revised = changed(spark, user_revs=[(221, gv.ts("2026-09-07 00:00:00"))])
    assert rows(drawings.drawings_ahead_of_companions(revised), "document_id", "folder_id", "lead_days") == {(220, 20, 2)}


def test_designations(vault):
    """Deleted files, names ending in a line break or with Latin letters, and copies (^) of companions don't count."""
    early = gv.ts("2026-09-01 00:00:00")
    assert by_designation(drawings.newest_matching_drawing(vault), "drawings", "drawing_ts") == {
        "100000": (3, gv.ts("2026-09-09 00:00:00")), "200000": (1, gv.ts("2026-10-05 00:00:00")), "300000": (1, gv.ts("2026-09-05 08:00:00")),
        "500000": (1, None), "600000": (1, early), "700000": (1, early), "800000": (1, early),
    }
    assert by_designation(drawings.drawings_without_companion(vault), "drawings", "drawing_ts") == {"800000": (1, early)}
    assert by_designation(drawings.designation_summary(vault), "companions", "drawings") == {
        "100000": (1, 3), "200000": (1, 1), "300000": (1, 1), "400000": (1, 0), "500000": (1, 1),
        "600000": (1, 1), "700000": (1, 1), "800000": (0, 1), "930000": (1, 0),
    }


def test_projects(vault):
    assert rows(documents.documents_outside_projects(vault), "document_id", "links") == {(113, 2), (202, 1), (296, 1)}
    assert rows(documents.project_file_counts(vault)) == {(10, "Проект А", 23, 1, 24), (11, "Проект Б", 1, 0, 1), (30, "Старое", 3, 0, 3)}
    assert rows(documents.status_counts_by_project(vault), "project_id", "status_name", "documents") == {
        (10, STATUS[1], 9), (10, STATUS[2], 1), (10, STATUS[4], 1), (10, None, 12), (11, STATUS[6], 1), (30, STATUS[6], 1), (30, None, 2),
    }


def test_names_and_attributes(spark, vault):
    assert documents.duplicate_filenames(vault).isEmpty() and documents.staging_violations(vault).isEmpty()
    more = changed(
        spark,
        documents=[(301, "деталь1.SLDPRT  ", None, 0), (302, "я" * 256, None, 0), (303, "ю" * 255, None, 0)],
        variable_values=[(47, 100, 9, "б" * 101), (47, 102, 1, "б" * 100)],
    )
    assert rows(documents.duplicate_filenames(more)) == {("деталь1.sldprt", 2, 100)}
    assert rows(documents.staging_violations(more), "document_id") == {(100,), (302,)}
    wide = {r.document_id: tuple(r)[1:] for r in documents.document_attributes_wide(vault).collect()}
    assert len(wide) == len(gv.DOCUMENTS)
    assert {d: values for d, values in wide.items() if any(values)} == {
        100: ("Иванов", None, None), 101: ("Сидоров", None, None), 200: ("Кузнецов   ", "Смирнов", "Пояснительная записка"),
    }


def test_states_of_documents(vault):
    found = {r.document_id: (r.last_nr, r.status_name, r.age_days) for r in history.current_document_state(vault, AS_OF).collect()}
    assert len(found) == len(gv.DOCUMENTS)
    assert found[101] == (5, STATUS[6], 2) and found[108] == (2, STATUS[1], 60) and found[102] == (1, STATUS[1], 1)
    assert found[111] == (None, STATUS[1], None) and found[112] == (4, STATUS[1], None) and found[200] == (None, None, None)


def test_revisions(vault):
    begun = {200, 210, 220, 230, 240, 250, 270, 280, 290, 295, 296}
    assert rows(history.missing_first_revision(vault)) == {(d[0], 2 if d[0] == 260 else None) for d in gv.DOCUMENTS if d[0] not in begun}
    dates = {r.document_id: (r.last_ts, r.revisions) for r in history.last_revision_date(vault).collect()}
    assert len(dates) == 17 and dates[200] == (gv.ts("2026-09-12 10:00:00"), 2)
    assert dates[205] == (gv.ts("2026-09-09 00:00:00"), 2) and dates[241] == (None, 1)
    assert rows(history.revision_activity_monthly(vault)) == {("2026-09", 16, 15), ("2026-10", 1, 1)}


def test_people(vault):
    found = {r.user_id: (r.login, r.revisions, r.transitions, r.documents) for r in history.user_activity(vault).collect() if r.user_id}
    assert found == {1: ("ivanov", 10, 17, 25), 2: ("robot", 1, 2, 2), 7: (None, 0, 1, 1), 99: (None, 1, 0, 1)}


def test_dangling_references(vault, tmp_path):
    """One move of an unknown file, one link to an unknown folder, and two unknown people."""
    bad = {r.check: r.bad_rows for r in quality.vault_integrity_check(vault).collect()}
    assert len(bad) == 11
    assert {check for check, count in bad.items() if count} == {
        "transitions_unknown_document", "doc_folders_unknown_folder", "revisions_unknown_user", "transitions_unknown_user",
    }
    assert sum(bad.values()) == 4
    loaded = {r.table_name: (r.kept, r.quarantined, r.dropped_repeats) for r in quality.clean_load(vault, str(tmp_path)).collect()}
    assert loaded.pop("v_transitions") == (19, 1, 1)
    assert loaded.pop("v_doc_folders") == (len(gv.DOC_FOLDERS) - 1, 1, 0)
    assert loaded == {table: (len(gv.ROWS[table]), 0, 0) for table in loaded} and len(loaded) == 9
