"""Both reports on the hand-made vault, with results worked out by hand, plus the
properties that must hold on any vault."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import golden_vault as gv
from vaultlens.plans import corrections, drawings
from vaultlens.sources.vault import Vault

AS_OF = "2026-10-01 09:00:00"


@pytest.fixture(scope="module")
def vault(spark):
    return Vault.from_frames(gv.frames(spark))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_overdue_corrections_by_hand(vault):
    report = corrections.overdue_corrections(vault, as_of=AS_OF, grace_days=1)
    assert report.columns == list(corrections.OVERDUE_COLUMNS)
    assert rows(report) == gv.OVERDUE


def test_outdated_drawings_by_hand(vault):
    report = drawings.outdated_drawings(vault, as_of=AS_OF)
    assert report.columns == list(drawings.OUTDATED_COLUMNS)
    assert rows(report) == gv.OUTDATED


def test_report_schemas(vault):
    overdue = corrections.overdue_corrections(vault, as_of=AS_OF)
    assert [f.dataType.simpleString() for f in overdue.schema.fields] == [
        "string", "string", "int", "bigint", "string", "bigint", "bigint", "string"
    ]
    outdated = drawings.outdated_drawings(vault, as_of=AS_OF)
    assert [f.dataType.simpleString() for f in outdated.schema.fields] == [
        "bigint", "bigint", "string", "string", "string", "int"
    ]


def test_positions_follow_report_order(vault):
    ranked = corrections.overdue_with_position(vault, as_of=AS_OF)
    by_position = [tuple(r)[:-1] for r in ranked.orderBy("Position").collect()]
    assert by_position == gv.OVERDUE
    assert sorted(r.Position for r in ranked.collect()) == list(range(1, len(gv.OVERDUE) + 1))


@pytest.mark.parametrize("grace", [0, 1, 2, 5, 6, 59, 60, 61])
def test_larger_grace_only_removes_rows(vault, grace):
    smaller = set(rows(corrections.overdue_unordered(vault, as_of=AS_OF, grace_days=grace)))
    larger = set(rows(corrections.overdue_unordered(vault, as_of=AS_OF, grace_days=grace + 1)))
    # the Delay column is the full age in both, so rows compare directly
    assert larger <= smaller


def test_repeated_history_rows_change_nothing(spark):
    doubled = dict(gv.ROWS)
    for name in ("v_transitions", "v_user_revs", "v_revisions", "v_variable_values"):
        doubled[name] = gv.ROWS[name] * 2
    vault = Vault.from_frames(gv.frames(spark, doubled))
    assert rows(corrections.overdue_corrections(vault, as_of=AS_OF)) == gv.OVERDUE
    assert rows(drawings.outdated_drawings(vault, as_of=AS_OF)) == gv.OUTDATED


def test_no_anchor_gives_no_rows(spark):
    without = dict(gv.ROWS)
    without["v_folders"] = [f if f[0] != 2 else (2, "Проекты_старые", 0, 1) for f in gv.FOLDERS]
    vault = Vault.from_frames(gv.frames(spark, without))
    assert corrections.overdue_corrections(vault, as_of=AS_OF).count() == 0
    assert drawings.outdated_drawings(vault, as_of=AS_OF).count() == 0


def test_two_live_anchors_fail(spark):
    doubled = dict(gv.ROWS)
    doubled["v_folders"] = [f if f[0] != 4 else (4, "ПРОЕКТЫ", 0, 3) for f in gv.FOLDERS]
    vault = Vault.from_frames(gv.frames(spark, doubled))
    with pytest.raises(Exception):
        corrections.overdue_corrections(vault, as_of=AS_OF).collect()


def test_ambiguous_designer_attribute_fails(spark):
    doubled = dict(gv.ROWS)
    doubled["v_variables"] = gv.VARIABLES + [(60, "П_РАЗРАБ  ")]
    vault = Vault.from_frames(gv.frames(spark, doubled))
    with pytest.raises(Exception):
        corrections.overdue_corrections(vault, as_of=AS_OF).collect()


def test_missing_designer_attribute_gives_null_designers(spark):
    renamed = dict(gv.ROWS)
    renamed["v_variables"] = [(47, "п_Разраб_новый")]
    vault = Vault.from_frames(gv.frames(spark, renamed))
    report = corrections.overdue_corrections(vault, as_of=AS_OF)
    assert [r.Designer for r in report.collect()] == [None] * len(gv.OVERDUE)


def test_too_long_designer_fails_the_drawings_job(spark):
    wide = dict(gv.ROWS)
    wide["v_variable_values"] = gv.VARIABLE_VALUES + [(47, 200, 5, "Д" * 101)]
    vault = Vault.from_frames(gv.frames(spark, wide))
    with pytest.raises(Exception, match="designer longer than 100"):
        drawings.outdated_drawings(vault, as_of=AS_OF).collect()


def test_too_long_designer_elsewhere_is_not_staged(spark):
    wide = dict(gv.ROWS)
    wide["v_variable_values"] = gv.VARIABLE_VALUES + [(47, 230, 5, "Д" * 101)]
    vault = Vault.from_frames(gv.frames(spark, wide))
    # 230 is staged (it has no drawing), so its designer is checked as well
    with pytest.raises(Exception, match="designer longer than 100"):
        drawings.outdated_drawings(vault, as_of=AS_OF).collect()
    wide["v_variable_values"] = gv.VARIABLE_VALUES + [(47, 280, 5, "Д" * 101)]
    vault = Vault.from_frames(gv.frames(spark, wide))
    # 280 does not fit the template, so it never reaches the staging table
    assert rows(drawings.outdated_drawings(vault, as_of=AS_OF)) == gv.OUTDATED


def test_drawing_dates_merge_keeps_every_staged_row(vault):
    staged = drawings.staged_candidates(vault)
    filled = drawings.filled_candidates(vault)
    assert staged.count() == filled.count()
    assert staged.where(F.col("drawing_ts").isNotNull()).count() == 0
    dates = {(r.document_id, r.folder_id): r.drawing_ts for r in filled.collect()}
    assert dates[(200, 20)] == gv.ts("2026-09-09 00:00:00")
    assert dates[(220, 20)] == gv.ts("2026-09-05 08:00:00")
    assert dates[(230, 20)] is None
    assert dates[(240, 20)] is None


def test_companions_without_drawing_reasons(vault):
    reasons = {(r.document_id, r.reason) for r in drawings.companions_without_drawing(vault).collect()}
    assert reasons == {(230, "no drawing"), (240, "undated drawing")}


def test_repeated_history_rows_change_nothing_on_an_extract(spark, data_dir):
    import os

    from vaultlens.sources.vault import load_vault

    vault = load_vault(spark, os.path.join(data_dir, "sf0.001"))
    doubled = vault.replace(
        transitions=vault.transitions.unionByName(vault.transitions),
        user_revs=vault.user_revs.unionByName(vault.user_revs),
        revisions=vault.revisions.unionByName(vault.revisions),
        variable_values=vault.variable_values.unionByName(vault.variable_values),
    )
    for report in (corrections.overdue_corrections, drawings.outdated_drawings):
        assert rows(report(doubled, as_of=AS_OF)) == rows(report(vault, as_of=AS_OF))


def test_reports_do_not_depend_on_the_session_time_zone(spark, vault):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("Pacific/Kiritimati", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert rows(corrections.overdue_corrections(vault, as_of=AS_OF)) == gv.OVERDUE
            assert rows(drawings.outdated_drawings(vault, as_of=AS_OF)) == gv.OUTDATED
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
