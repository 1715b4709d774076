"""A small hand-made vault whose report results are worked out by hand.

All names, people and dates are made up for the tests. The folder tree is:

    1 Vault
    ├── 2 Проекты            (the anchor; projects sit one level below it, at level 2)
    │   ├── 10 Проект А
    │   │   └── 20 Чертежи
    │   └── 11 Проект Б       (deleted, still reported)
    └── 3 Архив
        ├── 4 проекты        (deleted, so not an anchor)
        └── 30 Старое         (at level 2, so it counts as a project too)
"""

from __future__ import annotations

import datetime as dt

from vaultlens.sources.vault import SCHEMAS, TABLES


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


FOLDERS = [
    (1, "Vault", 0, None),
    (2, "Проекты", 0, 1),
    (3, "Архив", 0, 1),
    (4, "проекты", 1, 3),
    (10, "Проект А", 0, 2),
    (11, "Проект Б", 1, 2),
    (20, "Чертежи", 0, 10),
    (30, "Старое", 0, 3),
]


def _tree(folders):
    parent = {f[0]: f[3] for f in folders}
    rows = []
    for fid in parent:
        chain = [fid]
        while parent[chain[-1]] is not None:
            chain.append(parent[chain[-1]])
        depth = len(chain) - 1
        rows += [(anc, fid, depth - i) for i, anc in enumerate(chain)]
    return rows


STATUSES = [
    (1, "Корректировка", 1),
    (2, "На корректировке", 1),
    (3, "КОРРЕКТИРОВКА КД", 0),
    (4, "Кoрректировка", 1),  # Latin o
    (5, "Утверждено", 1),
    (6, "корректировка ", 1),
]

VARIABLES = [(47, "п_Разраб"), (48, "п_Разраб_старый"), (50, "п_Пров"), (51, "п_Наименование")]

USERS = [(1, "ivanov", "Иванов И."), (2, "robot", None)]

DOCUMENTS = [
    # overdue-corrections cases
    (100, "Деталь1.sldprt", 1, 0),
    (101, "Узел.sldasm", 6, 0),
    (102, "ДЕТАЛЬ2.sldprt", 1, 0),
    (103, "Деталь3.sldprt", 1, 1),
    (104, "Сборка^ИГТ.123456.001.01.001.sldasm", 1, 0),
    (105, "Элемент_1.sldprt", 1, 0),
    (106, "SHEET1.slddrw", 1, 0),
    (107, "Деталь^копия.sldprt", 1, 0),
    (108, "Деталь^узел.sldprt", 1, 0),
    (109, "Деталь4.sldprt", 2, 0),
    (110, "Деталь5.sldprt", 4, 0),
    (111, "Деталь6.sldprt", 1, 0),
    (112, "Деталь7.sldprt", 1, 0),
    (113, "Деталь8.sldprt", 1, 0),
    (114, "Деталь9.sldprt", None, 0),
    # outdated-drawings cases
    (200, "ИГТ.100000.001.01.001И1.docx", None, 0),
    (201, "ИГТ.100000.001.01.001СБ.SLDDRW", None, 0),
    (202, "игт.100000.001.01.001СБ лист2.slddrw", None, 0),
    (203, "ИГТ.100000.001.01.001СБ.slddrw", None, 1),
    (204, "ИГТ.100000.001.01.001СБ.slddrw\n", None, 0),
    (205, "ИГТ.100000.001.01.001СБ^копия.slddrw", None, 0),
    (210, "игт.200000.002.02.002и12.DOCX", None, 0),
    (211, "ИГТ.200000.002.02.002СБ.slddrw", None, 0),
    (220, "ИГТ.300000.003.03.003И1.docx", None, 0),
    (221, "ИГТ.300000.003.03.003СБ.slddrw", None, 0),
    (230, "ИГТ.400000.004.04.004И1.docx", None, 0),
    (240, "ИГТ.500000.005.05.005И1.docx", None, 0),
    (241, "ИГТ.500000.005.05.005СБ.slddrw", None, 0),
    (250, "ИГТ.600000.006.06.006И1.docx", None, 0),
    (251, "ИГТ.600000.006.06.006СБ.slddrw", None, 0),
    (260, "ИГТ.700000.007.07.007И1.docx", None, 0),
    (261, "ИГТ.700000.007.07.007СБ.slddrw", None, 0),
    (270, "ИГТ.800000.008.08.008И1^копия.docx", None, 0),
    (271, "ИГТ.800000.008.08.008СБ.slddrw", None, 0),
    (280, "ИГT.900000.009.09.009И1.docx", None, 0),  # Latin T
    (290, "ИГТ.910000.010.10.010И1.docx ", None, 0),
    (295, "ИГТ.920000.011.11.011И1.docx", None, 1),
    (296, "ИГТ.930000.012.12.012И1.docx", None, 0),
]

TRANSITIONS = [
    (100, 1, ts("2026-09-20 10:00:00"), 1),
    (100, 2, ts("2026-09-25 12:00:00"), 1),
    (101, 5, ts("2026-09-29 23:59:00"), 2),
    (101, 5, ts("2026-09-29 23:59:00"), 2),
    (101, 3, ts("2026-09-30 10:00:00"), 1),
    (102, 1, ts("2026-09-30 00:01:00"), 1),
    (103, 1, ts("2026-01-01 00:00:00"), 1),
    (104, 1, ts("2026-01-01 00:00:00"), 1),
    (105, 1, ts("2026-01-01 00:00:00"), 1),
    (106, 1, ts("2026-01-01 00:00:00"), 1),
    (107, 1, ts("2026-01-01 00:00:00"), 1),
    (108, 2, ts("2026-08-01 08:00:00"), 1),
    (108, 2, ts("2026-08-02 08:00:00"), 1),
    (108, 1, ts("2026-07-01 08:00:00"), None),
    (109, 1, ts("2026-01-01 00:00:00"), 1),
    (110, 1, ts("2026-01-01 00:00:00"), 1),
    (111, None, ts("2026-01-01 00:00:00"), 1),
    (112, 4, None, 1),
    (113, 1, ts("2026-09-01 00:00:00"), 1),
    (114, 1, ts("2026-01-01 00:00:00"), 1),
    (999, 1, ts("2026-01-01 00:00:00"), 7),
]

DOC_FOLDERS = [
    (100, 20),
    (101, 11),
    (101, 30),
    (102, 20),
    (104, 20), (105, 20), (106, 20), (107, 20),
    (108, 10),
    (109, 20), (110, 20), (111, 20), (112, 20),
    (113, 2),
    (113, 999),
    (114, 20),
    (200, 20),
    (201, 20), (202, 2), (205, 30),
    (210, 10),
    (210, 30),
    (220, 20), (230, 20), (240, 20), (250, 20), (260, 20), (270, 20), (280, 20), (290, 20), (295, 20),
    (296, 2),
]

USER_REVS = [
    (200, ts("2026-09-10 10:00:00")),
    (200, ts("2026-09-12 10:00:00")),
    (201, ts("2026-09-05 08:00:00")),
    (202, ts("2026-09-08 00:00:00")),
    (203, ts("2026-09-30 00:00:00")),
    (204, ts("2026-09-11 00:00:00")),
    (205, ts("2026-09-09 00:00:00")),
    (205, None),
    (211, ts("2026-10-05 00:00:00")),
    (220, ts("2026-09-05 10:00:00")),
    (221, ts("2026-09-05 08:00:00")),
    (230, ts("2026-09-20 00:00:00")),
    (240, ts("2026-09-20 00:00:00")),
    (241, None),
    (250, ts("2026-09-20 00:00:00")),
    (251, ts("2026-09-01 00:00:00")),
    (260, ts("2026-09-20 00:00:00")),
    (261, ts("2026-09-01 00:00:00")),
    (271, ts("2026-09-01 00:00:00")),
]

REVISIONS = [
    (200, 1, 1, None),
    (210, 1, 2, "первая"),
    (220, 1, 1, None),
    (230, 1, 1, None),
    (240, 1, 1, None),
    (250, 1, 99, None),
    (260, 2, 1, None),
    (270, 1, 1, None),
    (280, 1, 1, None),
    (290, 1, 1, None),
    (295, 1, 1, None),
    (296, 1, 1, None),
]

VARIABLE_VALUES = [
    (47, 100, 1, "Иванов"),
    (47, 100, 2, ""),
    (47, 101, 3, "Петров"),
    (47, 101, 3, "Сидоров"),
    (47, 101, 2, "Яковлев"),
    (48, 108, 1, "Старый"),
    (47, 200, 1, "Кузнецов   "),
    (47, 200, 2, None),
    (50, 200, 1, "Смирнов"),
    (51, 200, 1, "Пояснительная записка"),
]

ROWS = {
    "v_documents": DOCUMENTS,
    "v_transitions": TRANSITIONS,
    "v_statuses": STATUSES,
    "v_doc_folders": DOC_FOLDERS,
    "v_folders": FOLDERS,
    "v_folder_tree": _tree(FOLDERS),
    "v_variables": VARIABLES,
    "v_user_revs": USER_REVS,
    "v_revisions": REVISIONS,
    "v_users": USERS,
    "v_variable_values": VARIABLE_VALUES,
}

# The overdue-corrections report, in report order.
OVERDUE = [
    ("Узел.sldasm", "29.09.2026  ", 2, 101, "Сидоров", 11, 11, "Проект Б"),
    ("Узел.sldasm", "29.09.2026  ", 2, 101, "Сидоров", 30, 30, "Старое"),
    ("Деталь1.sldprt", "25.09.2026  ", 6, 100, "Иванов", 20, 10, "Проект А"),
    ("Деталь^узел.sldprt", "02.08.2026  ", 60, 108, None, 10, 10, "Проект А"),
    ("Деталь^узел.sldprt", "01.08.2026  ", 61, 108, None, 10, 10, "Проект А"),
]

# The outdated-drawings report, in report order.
OUTDATED = [
    (210, 10, "игт.200000.002.02.002и12.DOCX", "Проект А", None, -4),
    (210, 30, "игт.200000.002.02.002и12.DOCX", "Старое", None, -4),
    (200, 20, "ИГТ.100000.001.01.001И1.docx", "Проект А", "Кузнецов   ", 22),
]


def frames(spark, rows=None):
    """The vault tables as DataFrames with their declared schemas."""
    rows = rows or ROWS
    return {name: spark.createDataFrame(rows[name], SCHEMAS[name]) for name in TABLES}


def write(spark, location: str, rows=None) -> str:
    """Write the vault tables as Parquet under ``location``; return it."""
    for name, df in frames(spark, rows).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{location}/{name}.parquet")
    return location
