"""A second hand-made vault (made-up names and dates), with its results worked out by hand.

Folders: Vault(1) holds Проекты(2) and Archive(6); Проекты holds Alpha(3), which holds
CAD(5), and the deleted Beta(4); Archive holds Old(7) and a deleted second Проекты(8).
The run time is 2024-03-15 09:00:00 and the grace period one day.
"""

from __future__ import annotations

import datetime as dt

import pytest

from vaultlens.plans import corrections, drawings
from vaultlens.sources.vault import SCHEMAS, TABLES, Vault

AS_OF = "2024-03-15 09:00:00"


def t(text):
    return dt.datetime.fromisoformat(text)


FOLDERS = [
    (1, "Vault", 0, None), (2, "Проекты", 0, 1), (3, "Alpha", 0, 2), (4, "Beta", 1, 2),
    (5, "CAD", 0, 3), (6, "Archive", 0, 1), (7, "Old", 0, 6), (8, "Проекты", 1, 6),
]
TREE = [
    (1, 1, 0), (1, 2, 0), (1, 3, 0), (1, 4, 0), (1, 5, 0), (1, 6, 0), (1, 7, 0), (1, 8, 0),
    (2, 2, 1), (2, 3, 1), (2, 4, 1), (2, 5, 1), (6, 6, 1), (6, 7, 1), (6, 8, 1),
    (3, 3, 2), (3, 5, 2), (4, 4, 2), (7, 7, 2), (8, 8, 2), (5, 5, 3),
]
STATUSES = [(1, "Корректировка", 1), (2, "Срочная корректировка", 1), (3, "Корректировка архив", 0), (4, "Утверждено", 1)]
VARIABLES = [(47, "п_Разраб"), (48, "п_Пров")]
USERS = [(1, "u1", None), (2, "u2", None)]
DOCUMENTS = [
    (1, "Вал.sldprt", 1, 0), (2, "Ось.sldprt", 2, 0), (3, "Втулка.sldprt", 1, 0), (4, "sheet1.slddrw", 1, 0),
    (5, "Элемент1.sldprt", 1, 0), (6, "Деталь^ИГТ.001.sldprt", 1, 0), (7, "Деталь^Копия.sldprt", 1, 0),
    (8, "Деталь^Узел.sldprt", 1, 0), (9, "Шайба.sldprt", 3, 0), (10, "Гайка.sldprt", 1, 1),
    (11, "Корень.sldprt", 1, 0), (12, "Болт.sldprt", 1, 0),
    (20, "ИГТ.100000.001.01.001И1.docx", 4, 0), (21, "ИГТ.100000.001.01.001СБ.slddrw", 4, 0),
    (22, "ИГТ.100000.001.01.001СБ лист2.SLDDRW", 4, 0), (23, "ИГТ.100000.001.01.001СБ old.slddrw", 4, 1),
    (24, "ИГТ.100000.001.01.002И1.docx", 4, 0), (25, "ИГТ.100000.001.01.002СБ.slddrw", 4, 0),
    (26, "игт.100000.001.01.003И12 ред.docx", 4, 0), (27, "ИГТ.100000.001.01.003СБ^x.slddrw", 4, 0),
    (28, "ИГТ.100000.001.01.004И1.docx", 4, 0), (29, "ИГТ.100000.001.01.001И1^x.docx", 4, 0),
    (30, "ИГТ.100000.001.01.001И1 b.docx", 4, 0), (31, "ИГТ.10000A.001.01.001И1.docx", 4, 0),
    (32, "ИГТ.10000A.001.01.001СБ.slddrw", 4, 0), (33, "ИГТ.100000.001.01.001И1 c.docx", 4, 0),
    (34, "ИГТ.100000.001.01.005И1.docx", 4, 0), (35, "ИГТ.100000.001.01.005СБ.slddrw", 4, 0),
    (36, "ИГТ.100000.001.01.006И1.docx", 4, 0), (37, "ИГТ.100000.001.01.006СБ.slddrw", 4, 0),
    (38, "ИГТ.100000.001.01.001И1 d.docx", 4, 1),
]
DOC_FOLDERS = [
    (1, 5), (2, 3), (2, 4), (3, 3), (4, 3), (5, 3), (6, 3), (7, 3), (8, 7), (9, 3), (10, 3), (11, 2), (12, 3),
    (20, 5), (24, 3), (26, 4), (28, 3), (29, 3), (30, 3), (31, 3), (33, 3), (34, 3), (36, 3), (38, 3),
]
TRANSITIONS = [
    (1, 1, t("2024-03-12 08:00"), None), (1, 2, t("2024-03-05 10:00"), None), (1, 2, t("2024-03-05 18:00"), None),
    (2, 1, t("2024-03-13 23:59"), None), (3, 1, t("2024-03-14 00:00"), None), (4, 1, t("2024-03-01 08:00"), None),
    (5, 1, t("2024-03-01 08:00"), None), (6, 1, t("2024-03-01 08:00"), None), (7, 1, t("2024-03-01 08:00"), None),
    (8, 3, t("2024-03-13 08:00"), None), (8, 3, t("2024-03-10 08:00"), None), (9, 1, t("2024-03-01 08:00"), None),
    (10, 1, t("2024-03-01 08:00"), None), (11, 1, t("2024-03-01 08:00"), None), (20, 1, t("2024-03-01 08:00"), None),
]
REVISIONS = [
    (20, 1, 1, None), (20, 1, 2, None), (20, 2, 2, None), (24, 1, 1, None), (26, 1, 2, None), (28, 1, 1, None),
    (29, 1, 1, None), (30, 1, 99, None), (31, 1, 1, None), (33, 2, 1, None), (34, 1, 1, None), (36, 1, 1, None),
    (38, 1, 1, None),
]
USER_REVS = [
    (20, t("2024-02-01 08:00")), (20, t("2024-03-10 08:00")), (21, t("2024-02-10 08:00")), (22, t("2024-03-01 23:00")),
    (23, t("2024-03-14 08:00")), (24, t("2024-03-05 23:00")), (25, t("2024-03-05 01:00")), (27, t("2024-03-12 08:00")),
    (28, t("2024-03-10 08:00")), (29, t("2024-03-10 08:00")), (30, t("2024-03-10 08:00")), (31, t("2024-03-10 08:00")),
    (32, t("2024-03-01 08:00")), (33, t("2024-03-10 08:00")), (34, t("2024-03-01 08:00")), (35, t("2024-03-08 08:00")),
    (38, t("2024-03-10 08:00")),
]
VALUES = [
    (47, 1, 1, "Petrov"), (47, 1, 2, "Ivanov"), (47, 1, 3, ""), (48, 2, 1, "Orlov"), (47, 8, 1, "Sidorov"),
    (47, 20, 1, "Ivanov"),
]

ROWS = {
    "v_documents": DOCUMENTS, "v_transitions": TRANSITIONS, "v_statuses": STATUSES,
    "v_doc_folders": DOC_FOLDERS, "v_folders": FOLDERS, "v_folder_tree": TREE, "v_variables": VARIABLES,
    "v_user_revs": USER_REVS, "v_revisions": REVISIONS, "v_users": USERS, "v_variable_values": VALUES,
}

OVERDUE = [
    ("Ось.sldprt", "13.03.2024  ", 2, 2, None, 3, 3, "Alpha"),
    ("Ось.sldprt", "13.03.2024  ", 2, 2, None, 4, 4, "Beta"),
    ("Деталь^Узел.sldprt", "13.03.2024  ", 2, 8, "Sidorov", 7, 7, "Old"),
    ("Деталь^Узел.sldprt", "10.03.2024  ", 5, 8, "Sidorov", 7, 7, "Old"),
    ("Вал.sldprt", "05.03.2024  ", 10, 1, "Ivanov", 5, 3, "Alpha"),
]
OUTDATED = [
    (26, 4, "игт.100000.001.01.003И12 ред.docx", "Beta", None, 3),
    (20, 5, "ИГТ.100000.001.01.001И1.docx", "Alpha", "Ivanov", 14),
]


def make_vault(spark, **changes):
    rows = {**ROWS, **changes}
    return Vault.from_frames({name: spark.createDataFrame(rows[name], SCHEMAS[name]) for name in TABLES})


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_both_reports(spark):
    vault = make_vault(spark)
    assert rows(corrections.overdue_corrections(vault, as_of=AS_OF)) == OVERDUE
    assert rows(drawings.outdated_drawings(vault, as_of=AS_OF)) == OUTDATED


def test_without_designer_attribute(spark):
    vault = make_vault(spark, v_variables=[(48, "п_Пров")])
    assert rows(corrections.overdue_corrections(vault, as_of=AS_OF)) == [r[:4] + (None,) + r[5:] for r in sorted(
        OVERDUE, key=lambda r: (r[2], r[3], r[5], r[6]))]
    assert [r[4] for r in rows(drawings.outdated_drawings(vault, as_of=AS_OF))] == [None, None]


def test_deleted_anchor_empties_both(spark):
    folders = [f if f[0] != 2 else (2, "Проекты", 1, 1) for f in FOLDERS]
    vault = make_vault(spark, v_folders=folders)
    assert corrections.overdue_corrections(vault, as_of=AS_OF).count() == 0
    assert drawings.outdated_drawings(vault, as_of=AS_OF).count() == 0


@pytest.mark.parametrize(
    "change",
    [
        {"v_folders": [f if f[0] != 8 else (8, "Проекты", 0, 6) for f in FOLDERS]},
        {"v_variables": VARIABLES + [(49, "п_Разраб")]},
    ],
)
def test_ambiguous_lookups_fail(spark, change):
    with pytest.raises(Exception):
        corrections.overdue_corrections(make_vault(spark, **change), as_of=AS_OF).collect()


def test_long_designer_fails_staging_only(spark):
    vault = make_vault(spark, v_variable_values=VALUES + [(47, 20, 9, "x" * 101)])
    with pytest.raises(Exception):
        drawings.outdated_drawings(vault, as_of=AS_OF).collect()
    assert len(rows(corrections.overdue_corrections(vault, as_of=AS_OF))) == len(OVERDUE)


def test_earlier_run_gives_negative_delay(spark):
    report = rows(drawings.outdated_drawings(make_vault(spark), as_of="2024-03-11 09:00:00"))
    assert (26, 4, "игт.100000.001.01.003И12 ред.docx", "Beta", None, -1) in report


def test_drawing_suffix_decides_which_drawings_count(spark):
    vault = make_vault(spark)
    assert rows(drawings.outdated_drawings(vault, as_of=AS_OF, drawing_suffix="ЯЯ%.slddrw")) == []
    assert rows(drawings.outdated_drawings(vault, as_of=AS_OF, drawing_suffix="сб%.slddrw")) == rows(drawings.outdated_drawings(vault, as_of=AS_OF))
