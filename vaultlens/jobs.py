"""Every report as a job over a vault location: ``job(spark, location) -> DataFrame``.

``location`` is a folder holding the vault tables as ``v_<table>.parquet``. Jobs that
depend on the run time take ``as_of`` (default :data:`vaultlens.settings.RUN_AS_OF`; pass
``None`` for the session clock). Jobs that write (exports, history, clean load, streams)
write under the session's checkpoint folder unless given an ``output`` path.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from vaultlens.plans import (
    backlog,
    corrections,
    documents,
    drawings,
    episodes,
    hierarchy,
    history,
    people,
    quality,
    risk,
    rollup,
    stays,
    tasks,
    words,
    workflow,
)
from vaultlens.settings import GRACE_DAYS, RUN_AS_OF
from vaultlens.sources import sinks
from vaultlens.sources.vault import load_vault, stream_table, table_bytes
from vaultlens.sources.workspace import enough_partitions, materialize, session_settings, work_path
from vaultlens.streaming import incremental

# Run dates of the weekly comparison and history jobs.
PREVIOUS_RUN_AS_OF = "2026-09-24 09:00:00"


def _place(location: str) -> str:
    """A short stable name for a vault location, to keep outputs of different vaults apart."""
    return hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:12]


# --- the two reports -----------------------------------------------------------------


def overdue_corrections(spark: SparkSession, location: str, as_of=RUN_AS_OF, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Live files in a correction status for more than ``grace_days`` days, per folder link
    and project, ordered by delay and designer."""
    return corrections.overdue_corrections(load_vault(spark, location), as_of=as_of, grace_days=grace_days)


def outdated_drawings(spark: SparkSession, location: str, as_of=RUN_AS_OF) -> DataFrame:
    """Companion documents revised after (or undated against) their newest assembly
    drawing, with the drawing's age, ordered by that age."""
    return drawings.outdated_drawings(load_vault(spark, location), as_of=as_of)


# --- overdue-corrections details and summaries ----------------------------------------


def report_projection(spark: SparkSession, location: str, as_of=RUN_AS_OF, grace_days: int = GRACE_DAYS) -> DataFrame:
    """The overdue report's columns for every joined row, before duplicates are removed."""
    return corrections.overdue_rows(load_vault(spark, location), as_of=as_of, grace_days=grace_days)


def distinct_report_rows(spark: SparkSession, location: str, as_of=RUN_AS_OF, grace_days: int = GRACE_DAYS) -> DataFrame:
    """The overdue report's joined rows with repeats removed, in no particular order."""
    return corrections.overdue_unordered(load_vault(spark, location), as_of=as_of, grace_days=grace_days)


def report_order(spark: SparkSession, location: str, as_of=RUN_AS_OF, grace_days: int = GRACE_DAYS) -> DataFrame:
    """The overdue report with each row's position in the report order."""
    return corrections.overdue_with_position(load_vault(spark, location), as_of=as_of, grace_days=grace_days)


def overdue_grace_curve(spark: SparkSession, location: str, as_of=RUN_AS_OF) -> DataFrame:
    """Report rows and distinct documents for grace periods 0 to 30 days."""
    return backlog.overdue_grace_curve(load_vault(spark, location), as_of=as_of)


def overdue_changes(spark: SparkSession, location: str, before=PREVIOUS_RUN_AS_OF, after=RUN_AS_OF) -> DataFrame:
    """Report rows that appeared (``new``) or disappeared (``cleared``) between two runs."""
    return backlog.overdue_changes(load_vault(spark, location), before, after)


def overdue_by_project(spark: SparkSession, location: str, as_of=RUN_AS_OF) -> DataFrame:
    """Overdue totals per project."""
    return backlog.overdue_by_project(load_vault(spark, location), as_of=as_of)


def overdue_by_folder(spark: SparkSession, location: str, as_of=RUN_AS_OF) -> DataFrame:
    """Overdue totals per linked folder and its project."""
    return backlog.overdue_by_folder(load_vault(spark, location), as_of=as_of)


def overdue_by_status(spark: SparkSession, location: str, as_of=RUN_AS_OF) -> DataFrame:
    """Overdue totals per workflow status of the overdue files."""
    return backlog.overdue_by_status(load_vault(spark, location), as_of=as_of)


def overdue_by_designer(spark: SparkSession, location: str, as_of=RUN_AS_OF) -> DataFrame:
    """Overdue totals per designer."""
    return backlog.overdue_by_designer(load_vault(spark, location), as_of=as_of)


def approx_overdue_per_project(spark: SparkSession, location: str, as_of=RUN_AS_OF) -> DataFrame:
    """Estimated distinct overdue documents per project, for dashboards over large vaults."""
    return backlog.approx_overdue_per_project(load_vault(spark, location), as_of=as_of)


def approx_delay_quantiles(spark: SparkSession, location: str, as_of=RUN_AS_OF) -> DataFrame:
    """Approximate median and 90th percentile of overdue delays per project."""
    return backlog.approx_delay_quantiles(load_vault(spark, location), as_of=as_of)


def correction_backlog_ageing(spark: SparkSession, location: str, as_of=RUN_AS_OF) -> DataFrame:
    """Overdue documents per age band of their delay."""
    return backlog.correction_backlog_ageing(load_vault(spark, location), as_of=as_of)


def designer_workload(spark: SparkSession, location: str, as_of=RUN_AS_OF) -> DataFrame:
    """Per designer: live files, files in correction and overdue files."""
    return backlog.designer_workload(load_vault(spark, location), as_of=as_of)


def overdue_risk_model(spark: SparkSession, location: str, as_of=RUN_AS_OF, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Files in correction that are not yet overdue, with the probability (from a model
    fitted on the vault's finished stays) that they will become overdue."""
    return risk.overdue_risk(load_vault(spark, location), as_of=as_of, grace_days=grace_days)


def overdue_risk_by_project(spark: SparkSession, location: str, as_of=RUN_AS_OF, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Per project: files in correction not yet overdue and how many are expected to be."""
    return risk.overdue_risk_by_project(load_vault(spark, location), as_of=as_of, grace_days=grace_days)


def workflow_stay_lengths(spark: SparkSession, location: str, as_of=RUN_AS_OF) -> DataFrame:
    """Days each file stayed at each workflow move before reaching the next number."""
    return stays.workflow_stay_lengths(load_vault(spark, location), as_of=as_of)


def designer_turnaround(spark: SparkSession, location: str, as_of=RUN_AS_OF) -> DataFrame:
    """Approximate median and 90th percentile of finished workflow stays per designer."""
    return stays.designer_turnaround(load_vault(spark, location), as_of=as_of)


def workflow_dwell_by_project(spark: SparkSession, location: str, as_of=RUN_AS_OF) -> DataFrame:
    """Approximate median and 90th percentile of finished workflow stays per project."""
    return stays.workflow_dwell_by_project(load_vault(spark, location), as_of=as_of)


# --- outdated-drawings details and summaries ------------------------------------------


def staged_candidates(spark: SparkSession, location: str) -> DataFrame:
    """The outdated-drawings staging rows before drawing dates are filled, checked against
    the staging widths (the job fails on any violation)."""
    return materialize(drawings.staged_candidates(load_vault(spark, location)))


def drawing_date_update(spark: SparkSession, location: str) -> DataFrame:
    """The staging rows with the newest drawing date merged in."""
    return drawings.filled_candidates(load_vault(spark, location))


def newest_matching_drawing(spark: SparkSession, location: str) -> DataFrame:
    """Per designation, the number of live drawings and their newest revision date."""
    return drawings.newest_matching_drawing(load_vault(spark, location))


def stale_dependency(spark: SparkSession, location: str) -> DataFrame:
    """Live companions newer than (or undated against) their newest drawing, regardless of
    folder or author."""
    return drawings.stale_dependency(load_vault(spark, location))


def drawing_lag_days(spark: SparkSession, location: str) -> DataFrame:
    """Day lag of each staged companion behind its newest drawing, with the stale flag."""
    return drawings.drawing_lag_days(load_vault(spark, location))


def outdated_drawings_order(spark: SparkSession, location: str, as_of=RUN_AS_OF) -> DataFrame:
    """The outdated-drawings report with each row's position in the report order."""
    return drawings.outdated_with_position(load_vault(spark, location), as_of=as_of)


def outdated_drawings_by_project(spark: SparkSession, location: str, as_of=RUN_AS_OF) -> DataFrame:
    """Outdated-drawings totals per project name."""
    return drawings.outdated_by_project(load_vault(spark, location), as_of=as_of)


def outdated_drawings_by_project_age(spark: SparkSession, location: str, as_of=RUN_AS_OF) -> DataFrame:
    """Outdated-drawings rows per project name and age band of the drawing."""
    return drawings.outdated_by_project_age(load_vault(spark, location), as_of=as_of)


def outdated_drawings_by_designer(spark: SparkSession, location: str, as_of=RUN_AS_OF) -> DataFrame:
    """Outdated-drawings totals per designer: what each designer has to bring up to date."""
    return drawings.outdated_by_designer(load_vault(spark, location), as_of=as_of)


def drawings_ahead_of_companions(spark: SparkSession, location: str, min_days: int = 0) -> DataFrame:
    """Staged companions whose newest drawing was revised on a later day than they were."""
    return drawings.drawings_ahead_of_companions(load_vault(spark, location), min_days=min_days)


def companions_without_drawing(spark: SparkSession, location: str) -> DataFrame:
    """Staged companions that get no drawing date, and why."""
    return drawings.companions_without_drawing(load_vault(spark, location))


def drawings_without_companion(spark: SparkSession, location: str) -> DataFrame:
    """Drawing designations no live companion refers to."""
    return drawings.drawings_without_companion(load_vault(spark, location))


def designation_summary(spark: SparkSession, location: str) -> DataFrame:
    """Per designation: live companions and drawings and their newest dates."""
    return drawings.designation_summary(load_vault(spark, location))


def outdated_drawings_by_suffix(
    spark: SparkSession, location: str, suffixes: tuple[str, ...] = tasks.DRAWING_SUFFIXES, as_of=RUN_AS_OF
) -> DataFrame:
    """The outdated-drawings report for each kind of drawing named by its suffix."""
    return tasks.outdated_drawings_by_suffix(load_vault(spark, location), suffixes, as_of)


def outdated_drawing_revisers(spark: SparkSession, location: str) -> DataFrame:
    """Who revised each companion after its outdated drawing, to ask them for an update."""
    return tasks.outdated_drawing_revisers(load_vault(spark, location))


def lookalike_filenames(spark: SparkSession, location: str) -> DataFrame:
    """Files the drawings report misses because of Latin letters in their names, with the right name."""
    return tasks.lookalike_filenames(load_vault(spark, location))


def designer_task_list(spark: SparkSession, location: str, as_of=RUN_AS_OF) -> DataFrame:
    """Each designer's files to correct and drawings to update, longest delay first."""
    return tasks.designer_task_list(load_vault(spark, location), as_of)


# --- corrections through time ----------------------------------------------------------


def correction_episodes(spark: SparkSession, location: str, as_of=RUN_AS_OF) -> DataFrame:
    """Every correction a file went through, with its begin, end and length in days."""
    return episodes.correction_episodes(load_vault(spark, location), as_of)


def correction_reentries(spark: SparkSession, location: str) -> DataFrame:
    """Live files that returned to a correction status after leaving it."""
    return episodes.correction_reentries(load_vault(spark, location))


def status_at_revision(spark: SparkSession, location: str) -> DataFrame:
    """The workflow status of each file at each of its dated revisions, to find files changed after approval."""
    return workflow.status_at_revision(load_vault(spark, location))


def workflow_map(spark: SparkSession, location: str) -> DataFrame:
    """Steps between workflow statuses with their number and median days, to see where work loops or stalls."""
    return workflow.workflow_map(load_vault(spark, location))


def peak_correction_load(spark: SparkSession, location: str, as_of=RUN_AS_OF) -> DataFrame:
    """The most files each project ever had in correction at one moment, and when."""
    return workflow.peak_correction_load(load_vault(spark, location), as_of)


def correction_survival(spark: SparkSession, location: str, as_of=RUN_AS_OF) -> DataFrame:
    """The chance that a correction lasts longer than each number of days, per project and over all."""
    return workflow.correction_survival(load_vault(spark, location), as_of)


def folder_rollup(spark: SparkSession, location: str, as_of=RUN_AS_OF) -> DataFrame:
    """Files, overdue corrections and outdated drawings of every folder with all its subfolders."""
    return rollup.folder_rollup(load_vault(spark, location), as_of)


def misspelt_designations(spark: SparkSession, location: str) -> DataFrame:
    """Companion documents that miss their drawing by one typing slip, with the designation probably meant."""
    return words.misspelt_designations(load_vault(spark, location))


def correction_reason_words(spark: SparkSession, location: str) -> DataFrame:
    """Words of revision comments that go with files returning to correction."""
    return words.correction_reason_words(load_vault(spark, location))


def revision_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Working sessions of every user: runs of revisions without a long pause."""
    return people.revision_sessions(load_vault(spark, location))


def key_reviewers(spark: SparkSession, location: str) -> DataFrame:
    """The people through whose hands most files pass, to see whose absence would hold up the work."""
    return people.key_reviewers(load_vault(spark, location))


def correction_backlog_history(spark: SparkSession, location: str) -> DataFrame:
    """Files in correction and overdue per project at the start of every month."""
    return episodes.correction_backlog_history(load_vault(spark, location))


# --- documents, names, folders and attributes ----------------------------------------


def live_documents(spark: SparkSession, location: str) -> DataFrame:
    """Documents not marked deleted."""
    return documents.live_documents(load_vault(spark, location))


def name_match(spark: SparkSession, location: str) -> DataFrame:
    """Documents whose name is LIKE '%сб%.slddrw' (case-insensitive)."""
    return documents.name_match(load_vault(spark, location))


def filename_exclusions(spark: SparkSession, location: str) -> DataFrame:
    """Documents surviving the overdue report's file-name exclusions."""
    return documents.filename_exclusions(load_vault(spark, location))


def filename_template(spark: SparkSession, location: str) -> DataFrame:
    """Documents fitting the companion-document template, with their designation."""
    return documents.filename_template(load_vault(spark, location))


def designation_key(spark: SparkSession, location: str) -> DataFrame:
    """Every document's 21-character designation prefix."""
    return documents.designation_keys(load_vault(spark, location))


def drawing_pattern(spark: SparkSession, location: str) -> DataFrame:
    """The drawing-name pattern of every document fitting the companion template."""
    return documents.drawing_patterns(load_vault(spark, location))


def status_semi_join(spark: SparkSession, location: str) -> DataFrame:
    """Documents whose current status is an enabled correction status."""
    return documents.status_semi_join(load_vault(spark, location))


def document_folders(spark: SparkSession, location: str) -> DataFrame:
    """Every folder link of every existing document."""
    return documents.document_folders(load_vault(spark, location))


def ancestor_at_level(spark: SparkSession, location: str) -> DataFrame:
    """Every folder link rolled up to its project."""
    return documents.ancestor_at_level(load_vault(spark, location))


def attribute_id_lookup(spark: SparkSession, location: str) -> DataFrame:
    """The designer attribute's id."""
    return documents.attribute_id_lookup(load_vault(spark, location))


def project_level(spark: SparkSession, location: str) -> DataFrame:
    """The folder level at which projects sit."""
    return documents.project_level_lookup(load_vault(spark, location))


def document_attribute(spark: SparkSession, location: str) -> DataFrame:
    """Every document's designer."""
    return documents.document_attribute(load_vault(spark, location))


def document_attributes_wide(spark: SparkSession, location: str) -> DataFrame:
    """Designer, checker and title of every document side by side."""
    return documents.document_attributes_wide(load_vault(spark, location))


def documents_without_folder(spark: SparkSession, location: str) -> DataFrame:
    """Live documents that no folder shows."""
    return documents.documents_without_folder(load_vault(spark, location))


def documents_outside_projects(spark: SparkSession, location: str) -> DataFrame:
    """Live linked documents that never reach a project."""
    return documents.documents_outside_projects(load_vault(spark, location))


def duplicate_filenames(spark: SparkSession, location: str) -> DataFrame:
    """Live documents whose names coincide ignoring case and trailing spaces."""
    return documents.duplicate_filenames(load_vault(spark, location))


def staging_violations(spark: SparkSession, location: str) -> DataFrame:
    """Documents whose designer or name is too long for the drawings staging table."""
    return documents.staging_violations(load_vault(spark, location))


def status_counts_by_project(spark: SparkSession, location: str) -> DataFrame:
    """Live documents per project and workflow status."""
    return documents.status_counts_by_project(load_vault(spark, location))


def project_file_counts(spark: SparkSession, location: str) -> DataFrame:
    """Files and links per project."""
    return documents.project_file_counts(load_vault(spark, location))


def folder_paths(spark: SparkSession, location: str) -> DataFrame:
    """Full path and depth of every folder, from its parent links."""
    return hierarchy.folder_paths(load_vault(spark, location))


def folder_tree_closure(spark: SparkSession, location: str) -> DataFrame:
    """The folder ancestry derived from parent links."""
    return hierarchy.folder_tree_closure(load_vault(spark, location))


def folder_tree_consistency(spark: SparkSession, location: str) -> DataFrame:
    """Differences between the stored and the derived folder ancestry."""
    return hierarchy.folder_tree_consistency(load_vault(spark, location))


# --- history ---------------------------------------------------------------------------


def last_revision_date(spark: SparkSession, location: str) -> DataFrame:
    """Latest dated revision and revision count per document."""
    return history.last_revision_date(load_vault(spark, location))


def documents_last_revised(spark: SparkSession, location: str) -> DataFrame:
    """Every document with its latest revision date."""
    return history.documents_last_revised(load_vault(spark, location))


def day_difference(spark: SparkSession, location: str, as_of=RUN_AS_OF) -> DataFrame:
    """Calendar days from each workflow move to the run date."""
    return history.day_difference(load_vault(spark, location), as_of=as_of)


def date_label(spark: SparkSession, location: str) -> DataFrame:
    """The report's day label of each workflow move."""
    return history.date_labels(load_vault(spark, location))


def delay_case(spark: SparkSession, location: str, as_of=RUN_AS_OF) -> DataFrame:
    """The overdue delay formula over every dated latest move."""
    return history.delay_case(load_vault(spark, location), as_of=as_of)


def transitions_distinct(spark: SparkSession, location: str) -> DataFrame:
    """Workflow history without repeated rows."""
    return history.transitions_distinct(load_vault(spark, location))


def age_threshold(spark: SparkSession, location: str, as_of=RUN_AS_OF) -> DataFrame:
    """Workflow moves more than one calendar day before the run date."""
    return history.age_threshold(load_vault(spark, location), as_of=as_of)


def future_dated_history(spark: SparkSession, location: str, as_of=RUN_AS_OF) -> DataFrame:
    """History rows stamped after the run time."""
    return history.future_dated_history(load_vault(spark, location), as_of=as_of)


def latest_transition(spark: SparkSession, location: str) -> DataFrame:
    """Each document's moves with its highest transition number."""
    return history.latest_transition(load_vault(spark, location))


def transition_ties(spark: SparkSession, location: str) -> DataFrame:
    """Documents whose highest transition number occurs more than once."""
    return history.transition_ties(load_vault(spark, location))


def out_of_order_transitions(spark: SparkSession, location: str) -> DataFrame:
    """Moves stamped earlier than a lower-numbered move of the same document."""
    return history.out_of_order_transitions(load_vault(spark, location))


def current_document_state(spark: SparkSession, location: str, as_of=RUN_AS_OF) -> DataFrame:
    """Each document's latest move, status and age."""
    return history.current_document_state(load_vault(spark, location), as_of=as_of)


def first_revision_by_known_user(spark: SparkSession, location: str) -> DataFrame:
    """Documents whose first revision was made by a known user."""
    return history.first_revision_by_known_user(load_vault(spark, location))


def unknown_author_revisions(spark: SparkSession, location: str) -> DataFrame:
    """Revisions by users missing from the directory."""
    return history.unknown_author_revisions(load_vault(spark, location))


def missing_first_revision(spark: SparkSession, location: str) -> DataFrame:
    """Documents without a first revision."""
    return history.missing_first_revision(load_vault(spark, location))


def revision_activity_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Dated revision activity per calendar month."""
    return history.revision_activity_monthly(load_vault(spark, location))


def user_activity(spark: SparkSession, location: str) -> DataFrame:
    """Revisions and workflow moves per user."""
    return history.user_activity(load_vault(spark, location))


# --- quality, loads and exports --------------------------------------------------------


def vault_scan(spark: SparkSession, location: str) -> DataFrame:
    """Rows held by each vault table, read with its declared schema."""
    return quality.vault_scan(load_vault(spark, location))


def vault_integrity_check(spark: SparkSession, location: str) -> DataFrame:
    """Rows referring to unknown documents, folders, users or statuses, per check."""
    return quality.vault_integrity_check(load_vault(spark, location))


def vault_clean_load(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Write clean and quarantined copies of the vault tables; return the row counts."""
    output = output or work_path(spark, "clean_load", _place(location))
    return quality.clean_load(load_vault(spark, location), output)


def report_export(spark: SparkSession, location: str, output: str | None = None, as_of=RUN_AS_OF) -> DataFrame:
    """Write the overdue report to a Parquet folder (replacing it) and read it back."""
    output = output or work_path(spark, "exports", _place(location), "overdue_corrections")
    report = corrections.overdue_corrections(load_vault(spark, location), as_of=as_of)
    return sinks.export_report(report, output)


def outdated_drawings_export(spark: SparkSession, location: str, output: str | None = None, as_of=RUN_AS_OF) -> DataFrame:
    """Write the outdated-drawings report to a Parquet folder (replacing it) and read it back."""
    output = output or work_path(spark, "exports", _place(location), "outdated_drawings")
    report = drawings.outdated_drawings(load_vault(spark, location), as_of=as_of)
    return sinks.export_report(report, output)


def overdue_history_append(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    run_dates=(PREVIOUS_RUN_AS_OF, RUN_AS_OF),
) -> DataFrame:
    """Upsert the overdue report of each run date into a dated history table (a rerun of
    a date replaces that date) and return the whole table."""
    output = output or work_path(spark, "history", _place(location), "overdue_corrections")
    vault = load_vault(spark, location)
    schema = None
    for as_of in run_dates:
        report = sinks.with_run_date(corrections.overdue_unordered(vault, as_of=as_of), as_of)
        schema = report.schema
        sinks.replace_date(report, output, as_of)
    return sinks.read_history(spark, output, schema)


def project_backlog_trend(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    run_dates=(PREVIOUS_RUN_AS_OF, RUN_AS_OF),
) -> DataFrame:
    """Overdue totals per project for every run date in the dated report history, after
    upserting the reports of ``run_dates`` into it."""
    return backlog.backlog_trend(overdue_history_append(spark, location, output, run_dates))


# --- streams ---------------------------------------------------------------------------
# Each run processes every file that arrived since the last one. ``files_per_batch``
# bounds a micro-batch; the state table is rewritten once per batch, so the default takes
# all new files in one batch.


def _checkpoint(spark: SparkSession, location: str, name: str) -> str:
    return work_path(spark, "streams", _place(location), name, "query")


def latest_transition_stream(spark: SparkSession, location: str, files_per_batch: int | None = None) -> DataFrame:
    """Latest moves per document, kept from workflow moves arriving as a stream."""
    moves = stream_table(spark, location, "v_transitions", files_per_batch)
    return incremental.maintain_latest_transitions(moves, _checkpoint(spark, location, "latest_moves"), table_bytes(spark, location, "v_transitions"))


def last_revision_stream(spark: SparkSession, location: str, files_per_batch: int | None = None) -> DataFrame:
    """Latest revision date and count per document, kept from a stream of revisions."""
    revs = stream_table(spark, location, "v_user_revs", files_per_batch)
    return incremental.maintain_last_revisions(revs, _checkpoint(spark, location, "revision_dates"), table_bytes(spark, location, "v_user_revs"))


def overdue_corrections_stream(spark: SparkSession, location: str, as_of=RUN_AS_OF, files_per_batch: int | None = None) -> DataFrame:
    """The overdue report over the latest-move state kept from a stream of moves."""
    latest = latest_transition_stream(spark, location, files_per_batch)
    vault = load_vault(spark, location).replace(transitions=latest)
    return corrections.overdue_corrections(vault, as_of=as_of)


def outdated_drawings_stream(spark: SparkSession, location: str, as_of=RUN_AS_OF, files_per_batch: int | None = None) -> DataFrame:
    """The outdated-drawings report over the last-revision state kept from a stream of
    dated revisions."""
    last = last_revision_stream(spark, location, files_per_batch)
    vault = load_vault(spark, location).replace(user_revs=last.selectExpr("document_id", "last_ts AS ts"))
    return drawings.outdated_drawings(vault, as_of=as_of)


def overdue_alert_stream(spark: SparkSession, location: str, as_of=RUN_AS_OF, files_per_batch: int | None = None) -> DataFrame:
    """One alert for each file in correction that became overdue by ``as_of``, from workflow moves arriving as
    a stream. Time alone raises alerts: a later ``as_of`` finds more of them without new moves."""
    moves = stream_table(spark, location, "v_transitions", files_per_batch)
    size = table_bytes(spark, location, "v_transitions")
    first = incremental.maintain_first_moves(moves, _checkpoint(spark, location, "first_moves"), size)
    vault = load_vault(spark, location).replace(transitions=first)
    with session_settings(spark, enough_partitions(spark, size)):
        return materialize(workflow.overdue_alerts(vault, as_of))
