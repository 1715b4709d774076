"""What the reports need of the history, kept in the state of streaming queries.

Workflow moves and dated revisions arrive as new Parquet files. Spark's own streaming state holds, for each
file, what the reports need of them; its checkpoint also remembers which files were read, so a restart neither
loses nor doubles a row. Each call reads what has arrived since the last one, stops, and returns the state as a
table. The reports can be computed from it and the other vault tables at any time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType

from vaultlens.operators.history import latest_transitions
from vaultlens.sources.workspace import enough_partitions, session_settings

# Documents are dealt into so many groups, as a call of Python for each document would take far longer than its
# moves. A document with very many moves is kept in blocks of so many move numbers, each in a group of its own.
# Kept state is found by these numbers.
_GROUPS = 4096
_BLOCK = 4096


# State lies on the executors' disks, and only a bounded part of it in their memory.
_STORE = "spark.sql.streaming.stateStore"
_ON_DISK = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}

def advance(updates: DataFrame, checkpoint: str, arrived_bytes: int = 0) -> DataFrame | None:
    """Let the streaming query behind ``updates`` read all that has arrived, then return its state as key and value.

    None when nothing has ever arrived. Spark keeps the store and the number of partitions with which a stream
    began, so that number follows ``arrived_bytes``, the size of the stream's files, if the session's is smaller.
    """
    spark = updates.sparkSession
    with session_settings(spark, _ON_DISK | enough_partitions(spark, arrived_bytes)):
        query = updates.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
        return read_state(spark, checkpoint)


def read_state(spark: SparkSession, checkpoint: str) -> DataFrame | None:
    try:
        return spark.read.format("statestore").load(checkpoint)
    except PySparkException as error:
        if error.getCondition() != "STDS_COMMITTED_BATCH_UNAVAILABLE":
            raise
        return None


def _table(spark: SparkSession, state: DataFrame | None, schema: StructType) -> DataFrame:
    """The key and value columns of a state under the names of ``schema``."""
    if state is None:
        return spark.createDataFrame([], schema)
    return state.select("key.*", "value.*").toDF(*schema.names)


def maintain_last_revisions(stream: DataFrame, checkpoint: str, arrived_bytes: int = 0) -> DataFrame:
    """Each document's latest revision date and number of revisions (``document_id, last_ts, revisions``)."""
    held = stream.groupBy("document_id").agg(F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("revisions"))
    schema = StructType([stream.schema["document_id"], StructField("last_ts", stream.schema["ts"].dataType), StructField("revisions", LongType())])
    return _table(stream.sparkSession, advance(held, checkpoint, arrived_bytes), schema)


def maintain_first_moves(stream: DataFrame, checkpoint: str, arrived_bytes: int = 0) -> DataFrame:
    """When each document first reached each move number (``document_id, transition_nr, ts``)."""
    held = stream.where("transition_nr IS NOT NULL").groupBy("document_id", "transition_nr").agg(F.min("ts").alias("ts"))
    schema = StructType([stream.schema[name] for name in ("document_id", "transition_nr", "ts")])
    return _table(stream.sparkSession, advance(held, checkpoint, arrived_bytes), schema)


def maintain_latest_transitions(stream: DataFrame, checkpoint: str, arrived_bytes: int = 0) -> DataFrame:
    """Each document's moves with its highest transition number, with the columns of ``stream``.

    Ties are kept, and repeated rows as often as they arrived.
    """
    names = stream.columns

    def keep_latest(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """Keep each document's rows with its highest number: a higher one replaces them, an equal one adds to them."""
        parts = [pd.DataFrame(dict(zip(names, state.get)), dtype=object)] if state.exists else []
        for batch in batches:
            rows = pd.concat([*parts, batch[names]])
            number = rows["transition_nr"].astype("int64")
            parts = [rows[number == number.groupby(rows["document_id"].astype("int64").to_numpy()).transform("max")]]
        state.update(tuple(parts[0][name].tolist() for name in names))
        yield from ()

    # Other columns as text, since pandas would turn numbers with gaps into floating-point ones.
    kinds = {name: {"document_id": "long", "transition_nr": "int"}.get(name, "string") for name in names}
    moves = stream.where("document_id IS NOT NULL AND transition_nr IS NOT NULL").select(
        *(F.col(name).cast(kind) for name, kind in kinds.items()),
        F.pmod(F.xxhash64("document_id"), F.lit(_GROUPS)).alias("documents"),
        F.floor(F.col("transition_nr") / _BLOCK).alias("block"),
    )
    held = moves.groupBy("documents", "block").applyInPandasWithState(
        keep_latest, "document_id long", ", ".join(f"{name} array<{kind}>" for name, kind in kinds.items()), "update", GroupStateTimeout.NoTimeout
    )
    state = advance(held, checkpoint, arrived_bytes)
    if state is None:
        return stream.sparkSession.createDataFrame([], stream.schema)
    rows = state.select(F.inline(F.arrays_zip(*(F.col(f"value.groupState.{name}") for name in names)))).toDF(*names)
    return latest_transitions(rows.select([F.col(field.name).cast(field.dataType) for field in stream.schema]))
