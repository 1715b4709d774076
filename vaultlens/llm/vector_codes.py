"""Compress vectors to a few bytes each: every part of a vector becomes the number of a codebook entry.

The codebooks are fitted by Lloyd's algorithm in whole numbers, so every run gives the same codes on any
cluster. After the first round, a part whose entry stayed where it was is only compared with the entries
that moved; its distance to its own entry is stored with it. Only codebooks and their sums reach the
Spark driver: entries times components numbers, however many vectors there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultlens.sources.workspace import materialize, release

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024

# Scaled components beyond this count as it, so that all distances fit in 64 bits.
LARGEST = 1 << 26

_BLOCK_ROWS = 2048


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """Each component times ``scale``, rounded down; NULL where the vector or a component is NULL or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    scaled = F.transform(vector, lambda x: F.floor(F.greatest(F.lit(-1.0 * LARGEST), F.least(F.lit(1.0 * LARGEST), x.cast("double") * scale))).cast("int"))
    return F.when(finite, scaled)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of ``width``, zeros at the end of shorter lists."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(-1, width)
    rows = np.zeros((len(column), width), values.dtype)
    rows[np.arange(width) < lengths[:, None]] = values
    return rows


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all parts to all entries, in the smallest type that holds every step."""
    largest = int(max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0)))
    bound = 4 * parts.shape[1] * largest**2
    kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
    x, c = parts.astype(kind), entries.astype(kind)
    return x @ (-2 * c.T) + (x * x).sum(1)[:, None] + (c * c).sum(1)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the lower of two equally near ones, and its distance."""
    found = distances(parts, entries)
    code = found.argmin(1)
    return code, found[np.arange(len(code)), code].astype(np.int64)


def nearest_again(
    parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, code: np.ndarray, distance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """What :func:`nearest` gives, from the codes and distances to the entries before some of them moved."""
    code, distance = code.astype(np.int64), distance.copy()
    lost = moved[code]
    if lost.any():
        code[lost], distance[lost] = nearest(parts[lost], entries)
    rest, active = np.flatnonzero(~lost), np.flatnonzero(moved)
    if len(rest) and len(active):
        other, near = nearest(parts[rest], entries[active])
        other = active[other]
        better = (near < distance[rest]) | ((near == distance[rest]) & (other < code[rest]))
        code[rest[better]], distance[rest[better]] = other[better], near[better]
    return code, distance


def _assign(table: DataFrame, codebooks: np.ndarray, moved: np.ndarray | None) -> DataFrame:
    """Each vector with its codes and their distances; ``moved`` marks the entries that changed since the last call."""
    parts, _, width = codebooks.shape
    sent = table.sparkSession.sparkContext.broadcast((codebooks, moved))

    def assign(batches):
        codebooks, moved = sent.value
        for batch in batches:
            vectors = _matrix(batch.column("vector"), parts * width)
            codes, errors = np.zeros((len(vectors), parts), np.int32), np.zeros((len(vectors), parts), np.int64)
            if moved is not None:
                before = _matrix(batch.column("codes"), parts), _matrix(batch.column("distances"), parts)
            for first in range(0, len(vectors), _BLOCK_ROWS):
                rows = slice(first, first + _BLOCK_ROWS)
                for p in range(parts):
                    part = vectors[rows, p * width : (p + 1) * width]
                    if moved is None:
                        codes[rows, p], errors[rows, p] = nearest(part, codebooks[p])
                    else:
                        codes[rows, p], errors[rows, p] = nearest_again(part, codebooks[p], moved[p], before[0][rows, p], before[1][rows, p])
            places = pa.array(np.arange(0, codes.size + 1, parts, dtype=np.int32))
            lists = [pa.ListArray.from_arrays(places, pa.array(values.reshape(-1))) for values in (codes, errors)]
            kept = [batch.column(name) for name in ("id", "label", "vector")]
            yield pa.RecordBatch.from_arrays([*kept, *lists], ["id", "label", "vector", "codes", "distances"])

    types = {f.name: f.dataType.simpleString() for f in table.schema}
    return table.mapInArrow(assign, f"id {types['id']}, label {types['label']}, vector array<int>, codes array<int>, distances array<long>")


def _moved_entries(assigned: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry at the mean of its parts, rounded down."""
    parts, entries, width = codebooks.shape

    def add(batches):
        # For each entry the sums of its parts' components, then their number.
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            vectors, codes = _matrix(batch.column("vector"), parts * width), _matrix(batch.column("codes"), parts)
            for p in range(parts):
                totals[p, :, width] += np.bincount(codes[:, p], minlength=entries)
                for i in range(width):
                    totals[p, :, i] += np.bincount(codes[:, p], vectors[:, p * width + i], entries).astype(np.int64)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals.reshape(-1)[used])], ["place", "total"])

    sums = assigned.select("vector", "codes").mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    totals = np.zeros(parts * entries * (width + 1), np.int64)
    for place, total in sums.collect():
        totals[place] = total
    totals = totals.reshape(parts, entries, width + 1)
    count = totals[:, :, width:]
    return np.where(count > 0, totals[:, :, :width] // np.maximum(count, 1), codebooks)


def compress(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors and the codebooks that they refer to, as parts x entries x components.

    Vectors become whole numbers (times ``scale``, rounded down) and are cut into ``parts`` equal parts.
    Each part position has a codebook, which starts with that part of the vectors with the smallest ids
    and is refined in ``rounds`` rounds. The table has id, label, codes (one entry number per part) and
    error (the squared distance between the vector and its entries).

    Vectors that are NULL or have NULL or non-finite components are left out. Repeated rows count each
    time; of equal ids the smaller vector comes first, and NULL ids come last. Vectors shorter than the
    longest one, or whose length isn't a multiple of ``parts``, end in zeros. An empty table gives no
    rows and codebooks without entries.
    """
    label = F.col(label_column) if label_column else F.lit(0)
    numbers = vectors.select(F.col(id_column).alias("id"), label.alias("label"), whole_numbers(F.col(vector_column), scale).alias("vector"))
    current = materialize(numbers.where("vector is not null"))
    length = current.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-length // parts)
    first = [r["vector"] for r in current.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).select("vector").collect()]
    seeds = np.zeros((len(first), parts * width), np.int64)
    for row, vector in zip(seeds, first):
        row[: len(vector)] = vector
    codebooks, moved = seeds.reshape(len(first), parts, width).transpose(1, 0, 2), None
    if first:
        for _ in range(rounds):
            assigned = materialize(_assign(current, codebooks, moved))
            release(current)
            current, before = assigned, codebooks
            codebooks = _moved_entries(current, before)
            moved = (codebooks != before).any(2)
        assigned = _assign(current, codebooks, moved)
    else:
        assigned = current.withColumns({"codes": F.lit(None).cast("array<int>"), "distances": F.lit(None).cast("array<long>")})
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda total, x: total + x)
    names = [F.col("id").alias(id_column), *([F.col("label").alias(label_column)] if label_column else [])]
    coded = materialize(assigned.select(*names, "codes", error.alias("error")))
    release(current)
    return coded, codebooks


def with_group_error(coded: DataFrame, label_column: str) -> DataFrame:
    """Adds label_error: the errors of all vectors with the same label together; NULL labels are one group.

    The sums are stored before they are joined, so that Spark can split a label that most vectors have. A
    sum beyond 64 bits counts as the largest 64-bit number.
    """
    total = F.least(F.sum(F.col("error").cast("decimal(20,0)")), F.lit((1 << 63) - 1).cast("decimal(20,0)")).cast("long")
    sums = materialize(coded.groupBy(F.col(label_column).alias("_label")).agg(total.alias("label_error")))
    return coded.join(sums, coded[label_column].eqNullSafe(sums["_label"])).drop("_label")
