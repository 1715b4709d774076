"""Where jobs keep intermediate and output tables.

Jobs that cut lineage, keep streaming state or write report folders need a shared folder
every executor can reach. That folder is the session's checkpoint directory
(``spark.checkpoint.dir``). Only in local mode, where driver and executors share one
machine, is a fresh temporary folder taken when the setting is absent.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession


# Parquet bytes of a table whose rows one task can sort and group in little memory.
_TASK_BYTES = 8 << 20

# Where materialize() stored each table it returned.
_stored: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    This is the ``spark.checkpoint.dir`` setting when present: it stays the same from one
    application to the next, so streaming state, report histories and exports written
    under it are found again after a restart. (The context's own checkpoint directory is
    a fresh subfolder per application; it is set from the setting when missing and used
    for lineage-cutting checkpoints.) Without the setting the context's directory is used;
    when neither exists, a local-mode session gets a new temporary folder, and a cluster
    session raises, because a machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors "
            "(such as one on HDFS or object storage)"
        )
    root = tempfile.mkdtemp(prefix="vaultlens-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the checkpoint folder, for job outputs and streaming state."""
    return "/".join([checkpoint_root(spark), "vaultlens", *parts])


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """Like :func:`work_path`, with a new unique last component for each call."""
    return work_path(spark, *parts[:-1], f"{parts[-1] if parts else 'run'}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, fully, and return a DataFrame over the computed rows.

    Every row and column is evaluated (so checks embedded in the columns fire). The rows are
    stored as Parquet under the checkpoint folder, which also cuts the lineage: when an executor
    is lost, its tasks read the stored rows again instead of repeating the joins before.
    """
    path = fresh_work_path(df.sparkSession, "tables", "step")
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _stored[table] = path
    return table


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and ``path`` as its own kind of path."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), place


def release(table: DataFrame) -> None:
    """Delete the files of a table that :func:`materialize` returned, once nothing reads it."""
    files, folder = file_system(table.sparkSession, _stored.pop(table))
    files.delete(folder, True)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Let the session have ``settings`` for what runs inside the block."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def enough_partitions(spark: SparkSession, table_bytes: int) -> dict[str, str]:
    """The setting that keeps a task's share small when a table of ``table_bytes`` is shuffled; never fewer
    partitions than the session has."""
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-table_bytes // _TASK_BYTES))
    return {"spark.sql.shuffle.partitions": str(partitions)}
