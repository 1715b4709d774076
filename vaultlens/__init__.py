"""Reports over an engineering document vault, built on Spark DataFrames.

The package answers two recurring questions about a vault of CAD files, drawings and
Word documents kept in a folder tree with workflow and revision history:

* which files have sat in a correction status for longer than a grace period
  (:func:`vaultlens.plans.corrections.overdue_corrections`), and
* which companion documents were revised after their newest assembly drawing
  (:func:`vaultlens.plans.drawings.outdated_drawings`).

Both are composed from reusable DataFrame operators in :mod:`vaultlens.operators` and
column helpers in :mod:`vaultlens.functions`; :mod:`vaultlens.jobs` exposes every report
as a ``(spark, location)`` job.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "jobs"]
