"""Streams that keep the history state, report exports and the dated report history."""

from __future__ import annotations

import pytest

import golden_vault as gv
from vaultlens import jobs
from vaultlens.plans import corrections, drawings, history, workflow
from vaultlens.sources.vault import SCHEMAS, Vault, load_vault
from vaultlens.streaming import incremental

AS_OF = "2026-10-01 09:00:00"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def write_in_parts(spark, location, table, parts):
    for part in parts:
        spark.createDataFrame(part, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(
            f"{location}/{table}.parquet"
        )


@pytest.fixture
def location(spark, tmp_path):
    """The hand-made vault with v_transitions and v_user_revs left empty."""
    base = dict(gv.ROWS)
    base["v_transitions"] = []
    base["v_user_revs"] = []
    return gv.write(spark, str(tmp_path / "vault"), base)


def static_vault(spark):
    return Vault.from_frames(gv.frames(spark))


def test_latest_moves_stream_in_any_order_and_resumed(spark, location):
    moves = gv.TRANSITIONS
    # highest numbers first, one file per row, then the rest after a stop
    ordered = sorted(moves, key=lambda r: (-(r[1] or 0), r[0]))
    write_in_parts(spark, location, "v_transitions", [[r] for r in ordered[:8]])
    jobs.latest_transition_stream(spark, location, files_per_batch=2).collect()
    write_in_parts(spark, location, "v_transitions", [[r] for r in ordered[8:]] + [moves[:3]])
    # the last file repeats rows that arrived before: repeats are kept as often as they come
    resumed = jobs.latest_transition_stream(spark, location, files_per_batch=3)
    expected = history.latest_transition(
        Vault.from_frames({**gv.frames(spark), "v_transitions": spark.createDataFrame(moves + moves[:3], SCHEMAS["v_transitions"])})
    )
    assert rows(resumed) == rows(expected)


def test_overdue_report_from_stream_equals_static(spark, location):
    write_in_parts(spark, location, "v_transitions", [gv.TRANSITIONS[i::4] for i in range(4)])
    streamed = jobs.overdue_corrections_stream(spark, location, as_of=AS_OF)
    assert [tuple(r) for r in streamed.collect()] == gv.OVERDUE


def test_outdated_report_from_stream_equals_static(spark, location):
    revs = gv.USER_REVS
    write_in_parts(spark, location, "v_user_revs", [revs[i::3] for i in range(3)] + [revs[:5]])
    streamed = jobs.outdated_drawings_stream(spark, location, as_of=AS_OF)
    assert [tuple(r) for r in streamed.collect()] == gv.OUTDATED
    last = jobs.last_revision_stream(spark, location)
    counts = {r.document_id: r.revisions for r in last.collect()}
    assert counts[200] == 4 and counts[205] == 2


def test_export_replaces_earlier_contents(spark, location, tmp_path):
    write_in_parts(spark, location, "v_transitions", [gv.TRANSITIONS])
    out = str(tmp_path / "export")
    first = rows(jobs.report_export(spark, location, output=out, as_of=AS_OF))
    again = rows(jobs.report_export(spark, location, output=out, as_of=AS_OF))
    assert first == again == sorted(gv.OVERDUE, key=repr)
    later = jobs.report_export(spark, location, output=out, as_of="2026-12-31 09:00:00")
    # the later run replaces the folder: by then the move of 30.09 is overdue as well
    expected = corrections.overdue_corrections(static_vault(spark), as_of="2026-12-31 09:00:00")
    assert rows(later) == rows(expected)
    assert {r.Date for r in later.collect()} == {r[1] for r in gv.OVERDUE} | {"30.09.2026  "}


def test_drawings_export(spark, location, tmp_path):
    write_in_parts(spark, location, "v_user_revs", [gv.USER_REVS])
    out = str(tmp_path / "drawings")
    assert rows(jobs.outdated_drawings_export(spark, location, output=out, as_of=AS_OF)) == sorted(gv.OUTDATED, key=repr)


def test_history_keeps_one_copy_per_run_date(spark, location, tmp_path):
    write_in_parts(spark, location, "v_transitions", [gv.TRANSITIONS])
    out = str(tmp_path / "history")
    dates = ("2026-09-24 09:00:00", AS_OF)
    first = rows(jobs.overdue_history_append(spark, location, output=out, run_dates=dates))
    again = rows(jobs.overdue_history_append(spark, location, output=out, run_dates=(AS_OF, AS_OF)))
    assert first == again
    per_day = {}
    for r in first:
        per_day.setdefault(r[-1].isoformat(), []).append(r[:-1])
    assert sorted(per_day["2026-10-01"], key=repr) == sorted(gv.OVERDUE, key=repr)


def test_clean_load_counts_add_up(spark, location, tmp_path):
    write_in_parts(spark, location, "v_transitions", [gv.TRANSITIONS])
    write_in_parts(spark, location, "v_user_revs", [gv.USER_REVS])
    out = str(tmp_path / "clean")
    counts = {r.table_name: r for r in jobs.vault_clean_load(spark, location, output=out).collect()}
    for name, table_rows in gv.ROWS.items():
        c = counts[name]
        assert c.kept + c.quarantined + c.dropped_repeats == len(table_rows)
    assert counts["v_transitions"].quarantined == 1  # the move of unknown document 999
    assert counts["v_transitions"].dropped_repeats == 1
    assert counts["v_doc_folders"].quarantined == 1  # the link to unknown folder 999
    rerun = {r.table_name: tuple(r) for r in jobs.vault_clean_load(spark, location, output=out).collect()}
    assert rerun == {k: tuple(v) for k, v in counts.items()}
    clean = spark.read.parquet(f"{out}/clean/v_transitions")
    assert clean.count() == counts["v_transitions"].kept


def test_a_stream_resumes(spark, tmp_path):
    source, checkpoint = str(tmp_path / "source"), str(tmp_path / "checkpoint")
    schema = SCHEMAS["v_user_revs"]
    (tmp_path / "source").mkdir()

    def arrive(revisions):
        spark.createDataFrame(revisions, schema).coalesce(1).write.mode("append").parquet(source)

    def run():
        found = incremental.maintain_last_revisions(spark.readStream.schema(schema).parquet(source), checkpoint)
        return sorted(tuple(r) for r in found.collect())

    early, late = gv.ts("2026-01-01 10:00:00"), gv.ts("2026-02-01 10:00:00")
    assert run() == []
    arrive([(1, late), (1, early), (2, None)])
    assert run() == [(1, late, 2), (2, None, 1)] == run()
    arrive([(1, early), (2, early)])
    assert run() == [(1, late, 3), (2, early, 2)]


def test_latest_moves_of_a_busy_file(spark, tmp_path):
    """Numbers beyond one block, large user ids beside missing ones, and a lower number that comes late."""
    source, checkpoint = str(tmp_path / "source"), str(tmp_path / "checkpoint")
    schema = SCHEMAS["v_transitions"]
    day, user = gv.ts("2026-01-01 10:00:00.123456"), 2**62 + 1

    def latest(moves):
        spark.createDataFrame(moves, schema).coalesce(1).write.mode("append").parquet(source)
        return rows(incremental.maintain_latest_transitions(spark.readStream.schema(schema).parquet(source), checkpoint))

    assert latest([(1, 9000, day, user), (1, 9000, None, None), (1, 5, day, 1), (2, None, day, 1)]) == rows_of((1, 9000, day, user), (1, 9000, None, None))
    assert latest([(1, 8999, day, 1), (1, 9000, day, user)]) == rows_of((1, 9000, day, user), (1, 9000, day, user), (1, 9000, None, None))
    assert latest([(1, 20000, day, 3)]) == rows_of((1, 20000, day, 3))


def test_latest_moves_of_many_files_share_groups(spark, tmp_path):
    """A group of state for each file would make Python start once for each of them."""
    source, checkpoint = str(tmp_path / "source"), str(tmp_path / "checkpoint")
    schema, files = SCHEMAS["v_transitions"], 20_000

    def latest(number):
        moves = spark.range(files).selectExpr("id AS document_id", f"CAST(id % 3 + {number} AS INT) AS transition_nr", "TIMESTAMP_NTZ '2026-01-01 10:00:00' AS ts", "id AS user_id")
        moves.write.mode("append").parquet(source)
        found = incremental.maintain_latest_transitions(spark.readStream.schema(schema).parquet(source), checkpoint)
        return found.selectExpr("count(*)", "count(DISTINCT document_id)", f"count_if(transition_nr = document_id % 3 + {number} AND user_id = document_id)").first()

    assert tuple(latest(1)) == tuple(latest(2)) == (files, files, files)
    assert incremental.read_state(spark, checkpoint).count() < files / 4


def test_stream_state_is_dealt_out_by_the_size_of_the_files(spark, tmp_path):
    source, before = str(tmp_path / "source"), spark.conf.get("spark.sql.shuffle.partitions")
    schema, day = SCHEMAS["v_transitions"], gv.ts("2026-01-01 10:00:00")
    spark.createDataFrame([(1, 1, day, 7)], schema).write.parquet(source)

    def parts(size, checkpoint):
        found = incremental.maintain_first_moves(spark.readStream.schema(schema).parquet(source), str(tmp_path / checkpoint), size)
        assert rows(found) == [(1, 1, day)]
        return incremental.read_state(spark, str(tmp_path / checkpoint)).rdd.getNumPartitions()

    assert parts(1, "small") == int(before)
    assert parts(160 << 20, "large") == 20
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def rows_of(*expected):
    return sorted(expected, key=repr)


def test_alerts_come_with_time_and_go_with_late_moves(spark, tmp_path):
    """The file enters correction on 1 September and is overdue from 3 September on."""
    entered = gv.ts("2026-09-01 12:00:00")
    made = {"v_documents": [(1, "a.sldprt", 1, 0)], "v_transitions": [(1, 1, entered, 7)], "v_variable_values": [(47, 1, 1, "Петров")]}
    location = gv.write(spark, str(tmp_path / "vault"), {**gv.ROWS, **made})
    write_in_parts(spark, location, "v_move_statuses", [[(1, 1, 1), (1, 2, 5)]])
    alerts = lambda as_of: rows(jobs.overdue_alert_stream(spark, location, as_of=as_of))
    assert alerts("2026-09-02 23:59:59") == []
    alert = (1, 1, "a.sldprt", "Петров", entered, gv.ts("2026-09-03 00:00:00"))
    assert alerts("2026-09-03 00:00:00") == [alert] == alerts("2026-10-01 09:00:00")
    write_in_parts(spark, location, "v_transitions", [[(1, 2, gv.ts("2026-09-03 00:00:01"), 7)]])
    assert alerts("2026-10-01 09:00:00") == [alert]
    write_in_parts(spark, location, "v_transitions", [[(1, 2, gv.ts("2026-09-03 00:00:00"), 7)]])
    assert alerts("2026-10-01 09:00:00") == []


def test_alerts_read_the_history_once(spark, tmp_path):
    """Moves are joined with their states once and stored; the steps after that read the stored rows."""
    location = gv.write(spark, str(tmp_path / "vault"), gv.ROWS)
    write_in_parts(spark, location, "v_move_statuses", [[(1, 1, 1)]])
    read = workflow.overdue_alerts(load_vault(spark, location), AS_OF).inputFiles()
    assert any("v_documents" in file for file in read)
    assert not any("v_transitions" in file or "v_move_statuses" in file for file in read)
