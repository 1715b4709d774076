"""Folder paths and ancestry rebuilt from parent links, including broken chains."""

from __future__ import annotations

import golden_vault as gv
from vaultlens.plans import hierarchy
from vaultlens.sources.vault import Vault

# made-up folders: a loop (40 -> 41 -> 40), a chain to an unknown parent (50 -> 999) and a
# folder below the loop (42 -> 41)
BROKEN = gv.FOLDERS + [(40, "Петля1", 0, 41), (41, "Петля2", 0, 40), (42, "Под петлёй", 0, 41), (50, "Сирота", 0, 999)]


def vault(spark, folders, tree=None):
    rows = dict(gv.ROWS)
    rows["v_folders"] = folders
    if tree is not None:
        rows["v_folder_tree"] = tree
    return Vault.from_frames(gv.frames(spark, rows))


def test_paths_and_depths(spark):
    paths = {r.folder_id: (r.depth, r.path) for r in hierarchy.folder_paths(vault(spark, BROKEN)).collect()}
    assert paths[1] == (0, "Vault")
    assert paths[20] == (3, "Vault/Проекты/Проект А/Чертежи")
    assert paths[30] == (2, "Vault/Архив/Старое")
    for broken in (40, 41, 42, 50):
        assert paths[broken] == (None, None)
    assert len(paths) == len(BROKEN)


def test_closure_equals_stored_tree_on_consistent_data(spark):
    v = vault(spark, gv.FOLDERS)
    derived = {tuple(r) for r in hierarchy.folder_tree_closure(v).collect()}
    assert derived == set(gv.ROWS["v_folder_tree"])
    assert hierarchy.folder_tree_consistency(v).count() == 0


def test_consistency_reports_both_sides(spark):
    stored = [r for r in gv.ROWS["v_folder_tree"] if r != (10, 20, 2)] + [(3, 20, 1)]
    v = vault(spark, BROKEN, stored)
    diffs = {tuple(r) for r in hierarchy.folder_tree_consistency(v).collect()}
    assert diffs == {(10, 20, 2, "missing"), (3, 20, 1, "extra")}
