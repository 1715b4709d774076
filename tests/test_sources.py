"""Loading vault tables: case-insensitive column binding, declared types, missing parts."""

from __future__ import annotations

import datetime as dt

import pytest

import golden_vault as gv
from vaultlens import jobs
from vaultlens.sources.vault import SCHEMAS, VaultSchemaError, bind_columns, load_vault, read_table


def test_columns_bind_regardless_of_case_and_are_cast(spark):
    raw = spark.createDataFrame(
        [(7, "Вал.sldprt", 1, 0, "extra")], "DocumentID long, FILENAME string, Status_ID short, Deleted byte, note string"
    )
    raw = raw.withColumnRenamed("DocumentID", "Document_ID")
    bound = bind_columns(raw, "v_documents")
    assert bound.schema == SCHEMAS["v_documents"]
    assert [tuple(r) for r in bound.collect()] == [(7, "Вал.sldprt", 1, 0)]


def test_missing_column_fails(spark):
    raw = spark.createDataFrame([(1, "x")], "document_id long, filename string")
    with pytest.raises(VaultSchemaError, match="status_id"):
        bind_columns(raw, "v_documents")


def test_missing_table_fails(spark, tmp_path):
    with pytest.raises(VaultSchemaError, match="v_documents"):
        read_table(spark, str(tmp_path), "v_documents")


def test_scan_counts_every_row(spark, tmp_path):
    location = gv.write(spark, str(tmp_path / "vault"))
    counts = {r.table_name: r.row_count for r in jobs.vault_scan(spark, location).collect()}
    assert counts == {name: len(rows) for name, rows in gv.ROWS.items()}


def test_timestamps_keep_wall_clock_time(spark, tmp_path):
    location = gv.write(spark, str(tmp_path / "vault"))
    moves = load_vault(spark, location).transitions
    assert moves.schema["ts"].dataType.simpleString() == "timestamp_ntz"
    times = {r.ts for r in moves.collect()}
    assert dt.datetime(2026, 9, 29, 23, 59) in times


def test_cluster_settings_scale_with_the_input():
    from vaultlens.settings import cluster_conf

    small, medium, large = cluster_conf(1 << 30), cluster_conf(10 << 40), cluster_conf(100 << 40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert medium["spark.sql.shuffle.partitions"] == str(10 * 1024 * 4)
    assert large["spark.sql.shuffle.partitions"] == str(100 * 1024 * 4)
    assert large["spark.sql.adaptive.enabled"] == "true"


def test_reports_over_catalog_tables(spark):
    from vaultlens.plans import corrections
    from vaultlens.sources.vault import load_catalog_vault

    for name, df in gv.frames(spark).items():
        df.createOrReplaceTempView(name)
    try:
        report = corrections.overdue_corrections(load_catalog_vault(spark), as_of="2026-10-01 09:00:00")
        assert [tuple(r) for r in report.collect()] == gv.OVERDUE
    finally:
        for name in gv.ROWS:
            spark.catalog.dropTempView(name)
