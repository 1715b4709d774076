"""Shared ground of the two substring operators: bring together what can repeat.

Texts are sequences of units (bytes or words). A window is a run of a fixed number of units. Each
window is filed under the run of a few units (a gram) in it that has the smallest hash, so equal
windows are filed alike wherever they stand. Neighbouring windows with one gram form a segment.
Only segments whose gram occurs elsewhere are looked at further, equal segments once.

Segments are compared in shards of bounded size. A gram usually stays in one shard. One with more
text than that is spread over many, and the windows found there are then merged across shards.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultlens.llm.words import mixed, text_blocks
from vaultlens.sources.workspace import materialize, release

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_LOW = np.uint64(2**32 - 1)

# Units of segment text that one task compares at a time.
SHARD_UNITS = 1_000_000

_KEYS = ["gram", "content"]


@dataclass(frozen=True)
class Units:
    """How to read texts: ``split`` gives a block's units and where each text's begin, ``grams`` the
    hash of ``gram`` consecutive units from each place on. ``length`` is the size of a window."""

    length: int
    gram: int
    split: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    grams: Callable[[np.ndarray], np.ndarray]


def cut_segments(units: Units, grams: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Segments of a block: text (its row), start, windows (their number), gram and content hash."""
    total = int(bounds[-1]) - units.length + 1
    if total <= 0:
        none = np.zeros(0, np.int64)
        return dict.fromkeys(("text", "start", "windows", *_KEYS), none)
    reach = units.length - units.gram + 1  # grams in a window
    keys = np.full(-(-(len(grams) + 1) // reach) * reach, np.uint64(2**64 - 1))
    keys[: len(grams)] = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64)
    table = keys.reshape(-1, reach)
    # The least of a window lies in the end of one row or the beginning of the next.
    ends = np.minimum.accumulate(table[:, ::-1], 1)[:, ::-1].ravel()
    begins = np.minimum.accumulate(table, 1).ravel()
    place = (np.minimum(ends[:total], begins[reach - 1 : reach - 1 + total]) & _LOW).astype(np.int64)

    lengths = np.diff(bounds)
    long = lengths >= units.length
    change = np.zeros(int(bounds[-1]) + 1, np.int8)
    np.add.at(change, bounds[:-1][long], 1)
    np.add.at(change, bounds[1:][long] - units.length + 1, -1)
    inside = np.flatnonzero(np.cumsum(change[:total], dtype=np.int8))
    text_of = np.repeat(np.arange(len(lengths))[long], (lengths - units.length + 1)[long])
    new = np.ones(len(inside), bool)
    new[1:] = (place[inside[1:]] != place[inside[:-1]]) | (text_of[1:] != text_of[:-1])
    first = np.flatnonzero(new)
    windows = np.diff(np.append(first, len(inside)))
    start = inside[first]

    powers = np.full(len(grams) + 1, _BASE)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(grams * powers[:-1], dtype=np.uint64)])
    back = np.full(len(grams) + 1, _INVERSE)
    back[0] = 1
    back = np.cumprod(back, dtype=np.uint64)
    content = (sums[start + windows - 1 + reach] - sums[start]) * back[start]
    text = text_of[first]
    return {
        "text": text,
        "start": start - bounds[text],
        "windows": windows,
        "gram": grams[place[start]].view(np.int64),
        "content": mixed(content + windows.astype(np.uint64)).view(np.int64),
    }


def packed(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def mark_repeats(documents: DataFrame, units: Units, classify: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray], keep_first: bool) -> DataFrame:
    """Find the windows of each text that occur elsewhere, same text included.

    ``documents`` has id (long, not NULL) and text. ``classify(units of all segments, where each
    window starts, where the segment of each window ends)`` numbers the windows so that equal ones
    have equal numbers. With ``keep_first``, the first occurrence (smallest id, then start) isn't
    marked. Returns id, text and marks, an array of start, windows and flags (a bit for each
    window, NULL where all are marked).
    """
    texts = documents.select("id", F.xxhash64("text").alias("key"), "text")

    def segments_of(batches):
        for rows, data, offsets in text_blocks(batches):
            parts, bounds = units.split(data, offsets)
            found = cut_segments(units, units.grams(parts), bounds)
            text = pa.array(found.pop("text"))
            arrays = [rows.column("id").take(text), rows.column("key").take(text), *(pa.array(a) for a in found.values())]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "key", *found])

    segments = materialize(texts.mapInArrow(segments_of, "id long, key long, start long, windows long, gram long, content long"))
    # Windows of one segment never equal each other, as their gram lies at another place in each. So where all
    # segments of a gram are copies of one, every window repeats, and nothing needs to be compared.
    copies = F.lit(False) if keep_first else F.min("content") == F.max("content")
    shared = materialize(segments.groupBy("gram").agg(F.count("*").alias("n"), copies.alias("copies")).where("n > 1").select("gram", "copies"))
    candidates = materialize(segments.join(shared, "gram"))
    release(segments)
    whole, candidates = candidates.where("copies"), candidates.where("not copies")
    place = F.struct("id", "start", "key", "windows")
    different = materialize(candidates.groupBy(*_KEYS).agg(F.min(place).alias("first"), F.count("*").alias("n")))
    sizes = different.groupBy("gram").agg(F.sum(F.col("first.windows") + units.length).alias("size"))
    spread = materialize(sizes.where(F.col("size") > SHARD_UNITS).select("gram", F.lit(True).alias("spread")))

    # Fetch each different segment's units from the text of its first occurrence.
    fields = [*_KEYS, "n", F.coalesce("spread", F.lit(False)).alias("spread"), F.col("first.start").alias("start"), F.col("first.windows").alias("windows")]
    wanted = different.join(spread, "gram", "left").groupBy(F.col("first.id").alias("id"), F.col("first.key").alias("key")).agg(
        F.collect_list(F.struct(*fields)).alias("wanted")
    )

    def fetch(batches):
        for rows, data, offsets in text_blocks(batches):
            parts, bounds = units.split(data, offsets)
            lists = rows.column("wanted")
            flat = lists.flatten()
            begin = np.repeat(bounds[:-1], pa.compute.list_value_length(lists).to_numpy())
            start, windows = (flat.field(c).to_numpy() for c in ("start", "windows"))
            size = windows + units.length - 1
            ends = np.cumsum(size)
            at = np.arange(ends[-1]) + np.repeat(begin + start - ends + size, size)
            binary = binaries(parts[at], size * parts.dtype.itemsize)
            ids = pa.array(np.repeat(rows.column("id").to_numpy(), pa.compute.list_value_length(lists).to_numpy()))
            names = [*_KEYS, "n", "spread", "start", "windows"]
            yield pa.RecordBatch.from_arrays([ids, *(flat.field(c) for c in names), binary], ["id", *names, "units"])

    columns = "id long, gram long, content long, n long, spread boolean, start long, windows long, units binary"
    fetched = texts.join(wanted, ["id", "key"]).dropDuplicates(["id", "key"]).mapInArrow(fetch, columns)
    width = int(different.agg(F.sum(F.col("first.windows") + units.length)).first()[0] or 0)
    shards = 1 + width // SHARD_UNITS
    kind = units.split(np.zeros(0, np.uint8), np.zeros(1, np.int64))[0].dtype

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["id", "start"], ignore_index=True)
        text = np.frombuffer(b"".join(group["units"]), kind)
        windows = group["windows"].to_numpy()
        size = windows + units.length - 1
        ends, stops = np.cumsum(size), np.cumsum(windows)
        within = np.arange(stops[-1]) - np.repeat(stops - windows, windows)
        starts = within + np.repeat(ends - size, windows)
        number = classify(text, starts, np.repeat(ends, windows))
        if keep_first:
            # Segments are in order of their first occurrence, but neighbours can overlap.
            order = np.lexsort((within + np.repeat(group["start"].to_numpy(), windows), np.repeat(group["id"].to_numpy(), windows), number))
            again = np.ones(len(number), bool)
            again[order[np.flatnonzero(np.diff(number[order], prepend=-1))]] = False
        else:
            again = np.bincount(number, np.repeat(group["n"].to_numpy(), windows))[number] > 1
        group["flags"] = [packed(part) for part in np.split(again, stops[:-1])]
        # For other shards, one window stands for all that are equal: the first, where that one is kept.
        heads = np.flatnonzero(np.repeat(group["spread"].to_numpy(), windows))
        heads = heads[~again[heads]] if keep_first else np.sort(heads[np.unique(number[heads], return_index=True)[1]])
        cuts = np.searchsorted(heads, stops[:-1])
        group["heads"] = np.split(within[heads], cuts) if len(cuts) else [within[heads]]
        digests = [blake2b(text[at : at + units.length], digest_size=16).digest() for at in starts[heads].tolist()]
        group["digests"] = [b"".join(digests[a:b]) for a, b in zip([0, *cuts], [*cuts, len(heads)])]
        useful = np.logical_or.reduceat(again, stops - windows) | (group["n"] > 1) | group["spread"]
        return group.loc[useful, ["id", "start", *_KEYS, "flags", "heads", "digests"]]

    shard = F.pmod(F.when(F.col("spread"), F.hash(*_KEYS)).otherwise(F.hash("gram")), F.lit(shards))
    columns = "id long, start long, gram long, content long, flags binary, heads array<long>, digests binary"
    shards_found = materialize(fetched.groupBy(shard).applyInPandas(compare, columns))
    compared = shards_found.select(*_KEYS, "flags").join(_met_elsewhere(shards_found, keep_first), _KEYS, "left")
    compared = compared.join(different.select(*_KEYS, "first"), _KEYS) if keep_first else compared
    # Stored, so that Spark can split the next join where one segment has very many copies.
    compared = materialize(compared)
    release(shards_found)
    release(different)
    found = candidates.join(compared, _KEYS)
    if keep_first:
        is_first = (F.col("first.id") == F.col("id")) & (F.col("first.start") == F.col("start")) & (F.col("first.key") == F.col("key"))
        found = found.withColumn("flags", F.when(is_first, F.col("flags")))
    one = F.lit(1).cast("long")
    single = F.transform("elsewhere", lambda w: F.struct((F.col("start") + w).alias("start"), one.alias("windows"), F.lit(None).cast("binary").alias("flags")))
    mark = F.array(F.struct("start", "windows", "flags"))
    mark = F.when(F.col("elsewhere").isNull(), mark).otherwise(F.concat(mark, single))
    all_marked = F.array(F.struct("start", "windows", F.lit(None).cast("binary").alias("flags")))
    found = found.select("id", "key", mark.alias("mark")).union(whole.select("id", "key", all_marked))
    marks = found.groupBy("id", "key").agg(F.flatten(F.collect_list("mark")).alias("marks"))
    return texts.join(marks, ["id", "key"], "left").select("id", "text", "marks")


def _met_elsewhere(compared: DataFrame, keep_first: bool) -> DataFrame:
    """Windows of spread grams that other shards have too, as an array ``elsewhere`` for each segment.

    With ``keep_first``, the first of all equal windows isn't among them.
    """
    heads = compared.select("id", "start", *_KEYS, "digests", F.posexplode("heads").alias("i", "window"))
    # Segments of one place can differ where several texts share an id.
    place = F.struct("id", (F.col("start") + F.col("window")).alias("start"), "content")
    heads = heads.select(*_KEYS, "window", place.alias("place"), F.expr("substring(digests, 16 * i + 1, 16)").alias("digest"))
    met = heads.groupBy("digest").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    again = heads.join(met, "digest")
    again = again.where("place != first") if keep_first else again
    return again.groupBy(*_KEYS).agg(F.collect_list("window").alias("elsewhere"))


def covered(bounds: np.ndarray, length: int, marks: pa.ListArray) -> np.ndarray:
    """Which units of a block of texts (beginning at ``bounds``) lie in a marked window."""
    change = np.zeros(int(bounds[-1]) + 1, np.int32)
    flat = marks.flatten()
    first = np.repeat(bounds[:-1], marks.value_lengths().fill_null(0).to_numpy()) + flat.field("start").to_numpy()
    windows, flags = flat.field("windows").to_numpy(), flat.field("flags")
    whole = flags.is_null().to_numpy(zero_copy_only=False)
    np.add.at(change, first[whole], 1)
    np.add.at(change, (first + windows)[whole] + length - 1, -1)
    first, windows, flags = first[~whole], windows[~whole], flags.drop_null().cast(pa.large_binary())
    if len(first):
        _, offsets, data = flags.buffers()
        begin = 8 * np.frombuffer(offsets, np.int64)[flags.offset : flags.offset + len(first)]
        ends = np.cumsum(windows)
        within = np.arange(ends[-1]) - np.repeat(ends - windows, windows)
        set_bits = np.unpackbits(np.frombuffer(data, np.uint8))[np.repeat(begin, windows) + within] > 0
        place = (np.repeat(first, windows) + within)[set_bits]
        np.add.at(change, place, 1)
        np.add.at(change, place + length, -1)
    return np.cumsum(change[:-1]) > 0


def counts_between(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set from each bound to the next."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])


def binaries(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Cut a byte array into consecutive values of the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes())]).cast(pa.binary())
