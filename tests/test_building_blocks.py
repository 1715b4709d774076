"""The parts of the two reports on the hand-made vault, with rows worked out by hand."""

from __future__ import annotations

from collections import Counter

import pytest

import golden_vault as gv
from vaultlens.plans import corrections, documents, drawings, history
from vaultlens.sources.vault import SCHEMAS, Vault

AS_OF = "2026-10-01 09:00:00"


@pytest.fixture(scope="module")
def vault(spark):
    return Vault.from_frames(gv.frames(spark))


def changed(spark, **rows):
    """The hand-made vault with more rows in some tables."""
    return Vault.from_frames(gv.frames(spark, {**gv.ROWS, **{f"v_{name}": gv.ROWS[f"v_{name}"] + more for name, more in rows.items()}}))


def ids(df):
    found = [r["document_id"] for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_attribute_id(spark, vault):
    assert documents.attribute_id_lookup(vault).collect() == [(47,)]
    assert documents.attribute_id_lookup(vault, "нет такого").collect() == [(None,)]
    with pytest.raises(Exception, match="matches more than one attribute"):
        documents.attribute_id_lookup(changed(spark, variables=[(99, "П_РАЗРАБ")])).collect()


def test_project_level(spark, vault):
    assert documents.project_level_lookup(vault).collect() == [(2,)]
    assert documents.project_level_lookup(vault, "нет такой").collect() == [(None,)]
    with pytest.raises(Exception, match="SCALAR_SUBQUERY_TOO_MANY_ROWS"):
        documents.project_level_lookup(changed(spark, folders=[(77, "ПРОЕКТЫ", 0, 3)])).collect()


def test_first_revision_by_known_user(spark, vault):
    """Not 250, whose author is gone, nor 260, which begins at revision 2."""
    known = {200, 210, 220, 230, 240, 270, 280, 290, 295, 296}
    assert ids(history.first_revision_by_known_user(vault)) == known
    again = changed(spark, revisions=[(200, 1, 2, None), (250, 1, 2, None), (260, 3, 1, None)])
    assert ids(history.first_revision_by_known_user(again)) == known | {250}


def test_documents_in_correction(vault):
    """Deleted files count here; disabled statuses, other word endings and Latin letters don't."""
    found = documents.status_semi_join(vault)
    assert ids(found) == {100, 101, 102, 103, 104, 105, 106, 107, 108, 111, 112, 113}
    assert {(r.status_id, r.status_name) for r in found.collect()} == {(1, "Корректировка"), (6, "корректировка ")}


def test_stale_companions(vault):
    """Undated ones and those revised on a later day than their newest drawing, also without a known author."""
    found = {tuple(r) for r in drawings.stale_dependency(vault).collect()}
    late, drawn = gv.ts("2026-09-20 00:00:00"), gv.ts("2026-09-01 00:00:00")
    assert found == {
        (200, gv.ts("2026-09-12 10:00:00"), gv.ts("2026-09-09 00:00:00"), 3),
        (210, None, gv.ts("2026-10-05 00:00:00"), None),
        (250, late, drawn, 19),
        (260, late, drawn, 19),
    }


def test_report_rows_before_repeats_are_removed(vault):
    """The latest move of 101 is stored twice, so each of its two rows comes twice."""
    found = Counter(tuple(r) for r in corrections.overdue_rows(vault, as_of=AS_OF).collect())
    assert found == Counter(gv.OVERDUE) + Counter(gv.OVERDUE[:2])


def test_documents_last_revised(vault):
    dates = {r.document_id: r.last_ts for r in history.documents_last_revised(vault).collect()}
    assert dates.keys() == {d[0] for d in gv.DOCUMENTS}
    assert dates[200] == gv.ts("2026-09-12 10:00:00") and dates[205] == gv.ts("2026-09-09 00:00:00")
    assert dates[203] == gv.ts("2026-09-30 00:00:00") and dates[241] is None and dates[100] is None
    assert sum(d is not None for d in dates.values()) == 16


def test_moves_older_than_a_day(vault):
    """Calendar days count: 33 hours and one minute before the run are two days, 33 hours less one minute one day."""
    found = Counter((r.document_id, r.transition_nr, r.age) for r in history.age_threshold(vault, AS_OF).collect())
    assert found[101, 5, 2] == 2 and found[100, 2, 6] == 1 and found[111, None, 273] == 1 and found[999, 1, 273] == 1
    assert found.total() == len(gv.TRANSITIONS) - 3
    assert not {(101, 3), (102, 1), (112, 4)} & {key[:2] for key in found}


def test_names_folders_and_attributes(vault):
    everything = {d[0] for d in gv.DOCUMENTS}
    assert ids(documents.live_documents(vault)) == everything - {103, 203, 295}
    assert ids(documents.filename_exclusions(vault)) == everything - {104, 105, 106, 107, 205, 270}
    assert ids(documents.documents_without_folder(vault)) == {204, 211, 221, 241, 251, 261, 271}
    designers = {r.document_id: r.designer for r in documents.document_attribute(vault).collect()}
    assert {d: name for d, name in designers.items() if name} == {100: "Иванов", 101: "Сидоров", 200: "Кузнецов   "}
    links = {(r.document_id, r.folder_id, r.project_id) for r in documents.ancestor_at_level(vault).collect()}
    assert {x for x in links if x[0] in (100, 101, 113, 202, 210)} == {(100, 20, 10), (101, 11, 11), (101, 30, 30), (210, 10, 10), (210, 30, 30)}


def test_ties_and_unknown_people(vault):
    assert ids(history.transition_ties(vault)) == {101, 108}
    assert history.transitions_distinct(vault).count() == len(gv.TRANSITIONS) - 1
    assert [r.document_id for r in history.unknown_author_revisions(vault).collect()] == [250]
    assert [r.document_id for r in history.future_dated_history(vault, AS_OF).collect()] == [211]


def test_companions_without_a_drawing_of_some_kind(vault):
    reasons = lambda **kind: {(r.document_id, r.reason) for r in drawings.companions_without_drawing(vault, **kind).collect()}
    assert reasons() == {(230, "no drawing"), (240, "undated drawing")}
    assert reasons(drawing_suffix="ГЧ%.slddrw") == {(d, "no drawing") for d in (200, 210, 220, 230, 240)}
